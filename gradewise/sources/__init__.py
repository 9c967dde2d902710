"""Readers and writers: raw tables, delimited exports, saved pages, catalog JSON, sitemap XML."""
