"""DataFrame-to-DataFrame operators over grades, surveys, tiers and fetch responses."""
