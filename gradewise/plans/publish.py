"""Public URLs of the catalog: export links, page links, the sitemap and seen-link resolution.

Sitemap order: the home page, then each department followed by its courses in catalog order,
then the surveyed instructors by name. Sitemap files hold consecutive URLs, at most 50,000
each, as a ``urlset`` in the sitemaps.org namespace with a weekly ``changefreq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.urls import course_url, department_url, export_url, instructor_url
from gradewise.operators.ordering import number_rows

SITEMAP_NAMESPACE = "http://www.sitemaps.org/schemas/sitemap/0.9"
SITEMAP_LIMIT = 50_000
CHANGEFREQ = "weekly"


def page_links(courses: DataFrame, instructors: DataFrame, base_url: str) -> DataFrame:
    """(kind, key, url) for every department, course and surveyed instructor page.

    ``courses`` has department and course; ``instructors`` has instructor.
    """
    depts = courses.select("department").distinct().select(
        F.lit("department").alias("kind"), F.col("department").alias("key"),
        department_url(base_url, "department").alias("url"))
    cs = courses.select("course").distinct().select(
        F.lit("course").alias("kind"), F.col("course").alias("key"),
        course_url(base_url, "course").alias("url"))
    people = instructors.select(
        F.lit("instructor").alias("kind"), F.col("instructor").alias("key"),
        instructor_url(base_url, "instructor").alias("url"))
    return depts.unionByName(cs).unionByName(people)


def export_links(roster: DataFrame, export_base: str) -> DataFrame:
    """(kind 'export', key, url) for every distinct roster name."""
    return roster.select("name").distinct().select(
        F.lit("export").alias("kind"), F.col("name").alias("key"),
        export_url(export_base, "name").alias("url"))


def sitemap_urls(courses: DataFrame, instructors: DataFrame, base_url: str) -> DataFrame:
    """(position, loc) in sitemap order.

    ``courses``: department, department_position, course, course_position (1-based and
    consecutive within each department). ``instructors``: instructor.
    Department offsets come from one window over the department table (bounded by the code
    pattern); instructor positions from the distributed numbering of ``number_rows``.
    """
    blocks = courses.groupBy("department", "department_position").agg(
        (F.count(F.lit(1)) + 1).alias("_block"))
    before = Window.orderBy("department_position").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_start",
                               F.coalesce(F.sum("_block").over(before), F.lit(0)) + 2)
    home = courses.sparkSession.range(1).select(F.lit(1).cast("bigint").alias("position"),
                                                F.lit(base_url).alias("loc"))
    dept_urls = blocks.select(F.col("_start").cast("bigint").alias("position"),
                              department_url(base_url, "department").alias("loc"))
    course_urls = courses.join(blocks.select("department", "_start"), "department").select(
        (F.col("_start") + F.col("course_position")).cast("bigint").alias("position"),
        course_url(base_url, "course").alias("loc"))
    total = blocks.agg((F.coalesce(F.sum("_block"), F.lit(0)) + 1).alias("_base"))
    people = (number_rows(instructors.select("instructor"), ["instructor"], "_rank")
              .crossJoin(F.broadcast(total))
              .select((F.col("_base") + F.col("_rank")).cast("bigint").alias("position"),
                      instructor_url(base_url, "instructor").alias("loc")))
    return home.unionByName(dept_urls).unionByName(course_urls).unionByName(people)


def write_sitemap(urls: DataFrame, path: str, limit: int = SITEMAP_LIMIT) -> None:
    """Write (position, loc) as sitemap XML: file ``n`` holds the ``n``-th ``limit`` URLs.

    Each file lies in a folder ``file_number=<n>``, written by one task.
    """
    number = F.expr(f"(position - 1) div {limit} + 1")
    (urls.select("position", "loc", F.lit(CHANGEFREQ).alias("changefreq"),
                 number.alias("file_number"))
     .repartition("file_number").sortWithinPartitions("file_number", "position")
     .select("loc", "changefreq", "file_number")
     .write.format("xml")
     .option("rootTag", f'urlset xmlns="{SITEMAP_NAMESPACE}"')
     .option("rowTag", "url")
     .option("declaration", 'version="1.0" encoding="UTF-8"')
     .mode("errorifexists")
     .partitionBy("file_number")
     .save(path))


def read_sitemap(spark: SparkSession, path: str, limit: int = SITEMAP_LIMIT) -> DataFrame:
    """Written sitemap files read back: file_number, position, loc, changefreq.

    ``limit`` is the one they were written with. Positions count the rows of each file, with a
    window per file (at most ``limit`` rows).
    """
    rows = (spark.read.format("xml").option("rowTag", "url")
            .schema("loc STRING, changefreq STRING, file_number BIGINT").load(path)
            .select("loc", "changefreq", "file_number",
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_row")))
    in_file = F.row_number().over(Window.partitionBy("file_number").orderBy("_block", "_row"))
    return rows.select("file_number",
                       ((F.col("file_number") - 1) * limit + in_file).alias("position"),
                       "loc", "changefreq")


# -- seen links ----------------------------------------------------------------------------

def _form_decode(c: F.Column) -> F.Column:
    """Form decoding: '+' is a space, %XX are UTF-8 bytes; malformed escapes stay as written."""
    escaped = F.regexp_replace(c, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(escaped), c)


def parse_links(site_links: DataFrame) -> DataFrame:
    """(url, kind, key) per distinct URL: prof beats course beats dept; first pair wins."""
    urls = site_links.select("url").distinct()
    query = F.regexp_extract("url", "^[^#?]*\\?([^#]*)", 1)
    pairs = F.transform(
        F.filter(F.split(query, "&"), lambda p: p != ""),
        lambda p: F.struct(_form_decode(F.substring_index(p, "=", 1)).alias("n"),
                           _form_decode(F.when(F.instr(p, "=") > 0,
                                               F.substr(p, F.instr(p, "=") + 1))
                                        .otherwise(F.lit(""))).alias("v")))
    parsed = urls.withColumn("_pairs", pairs)

    def first(name: str) -> F.Column:
        return F.get(F.filter("_pairs", lambda x: x["n"] == name), 0)["v"]

    def has(name: str) -> F.Column:
        return F.exists("_pairs", lambda x: x["n"] == name)

    kind = (F.when(has("prof"), "prof").when(has("course"), "course")
            .when(has("dept"), "dept"))
    key = (F.when(has("prof"), first("prof")).when(has("course"), first("course"))
           .when(has("dept"), first("dept")))
    # A generated row: filters on kind and key stay behind the distinct URLs, so that each is parsed
    # once and not every visit.
    return parsed.select("url", F.inline(F.array(F.struct(kind.alias("kind"), key.alias("key")))))


def resolve_links(parsed: DataFrame, keys: DataFrame) -> DataFrame:
    """Seen URLs whose requested page exists: (url, kind, department, course, instructor).

    ``keys`` is the hierarchy (department, course, instructor). Matching is exact; a course
    key is compared with the course code with all spaces removed.
    """
    null = F.lit(None).cast("string")
    people = keys.select("instructor").distinct().select(
        F.lit("prof").alias("kind"), F.col("instructor").alias("key"), null.alias("department"),
        null.alias("course"), "instructor")
    courses = keys.select("department", "course").distinct().select(
        F.lit("course").alias("kind"), F.replace(F.col("course"), F.lit(" "), F.lit("")).alias("key"),
        "department", "course", null.alias("instructor"))
    depts = keys.select("department").distinct().select(
        F.lit("dept").alias("kind"), F.col("department").alias("key"), "department",
        null.alias("course"), null.alias("instructor"))
    pages = people.unionByName(courses).unionByName(depts)
    return parsed.join(pages, ["kind", "key"]).select("url", "kind", "department", "course",
                                                      "instructor")


def page_traffic(site_links: DataFrame, keys: DataFrame) -> DataFrame:
    """Visits per catalog page and calendar month (UTC).

    Repeated rows are one visit. Visits are counted per URL and month before URLs are resolved, so
    a popular page is a few rows in the joins. Months come from whole days since 1970, which no
    time zone setting changes.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("seen_at") / 86_400_000_000).cast("int"))
    visits = (site_links.select("url", "seen_at", "source").distinct()
              .groupBy("url", F.trunc(day, "MM").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    page = ["kind", "department", "course", "instructor"]
    return (visits.join(resolve_links(parse_links(site_links), keys), "url")
            .groupBy("month", *page).agg(F.sum("n").alias("visits")))
