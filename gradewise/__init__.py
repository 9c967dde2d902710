"""gradewise: course-grade and student-survey analytics on Spark.

The library turns raw grade-distribution exports and student survey exports into a ranked
catalog of departments, courses and instructors, and serves search, leaderboards, drill-down
views, JSON and sitemap exports from it. Every step is a DataFrame or Structured Streaming job.

Layout:

- ``functions``: column expressions (numerals, names, departments, display formats, URLs, CSV text).
- ``sources``: table loading, delimited export parsing, HTML extraction, catalog JSON and XML I/O.
- ``operators``: grade and survey cleaning and aggregation, percentile tiers, fetch outcomes.
- ``plans``: the catalog build, views, search, links, sitemap and roster jobs.
- ``streaming``: incremental ingest of landed files and fetched responses.
- ``jobs``: one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
