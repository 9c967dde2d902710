"""Whole jobs built from the operators: catalog, views, search, links, sitemap, roster, ingest."""
