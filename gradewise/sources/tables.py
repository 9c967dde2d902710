"""Loading the raw input tables.

Each input is one Parquet dataset ``<tables_dir>/<name>.parquet``. Every text column is loaded as
the raw string that was exported; nothing is trimmed or typed here. An absent source loads as an
empty table with the expected schema, so a build can go on with one side missing; a present
source that lacks a required column is malformed and raises.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "grade_measures": (
        "seq BIGINT, academic_year STRING, semester STRING, course_listing STRING, "
        "professor STRING, measure_names STRING, measure_values STRING"),
    "survey_rows": (
        "seq BIGINT, term STRING, subject_catalog STRING, course_name STRING, "
        "instructor_name STRING, excellent STRING, very_good STRING, good STRING, fair STRING, "
        "poor STRING, respondents STRING"),
    "roster_pages": "page_id BIGINT, saved_at TIMESTAMP, file_name STRING, html STRING",
    "roster_lines": "seq BIGINT, line STRING",
    "fetch_responses": (
        "seq BIGINT, batch_id BIGINT, item_number BIGINT, instructor STRING, "
        "requested_at TIMESTAMP, status INT, body STRING"),
    "landing_files": (
        "path STRING, folder STRING, modified_at TIMESTAMP, size_bytes BIGINT, content BINARY"),
    "export_files": "file_id BIGINT, path STRING, kind STRING, content BINARY",
    "site_links": "url STRING, seen_at TIMESTAMP, source STRING",
    "search_terms": "session_id BIGINT, typed_at TIMESTAMP, search_text STRING",
}


class MalformedSourceError(ValueError):
    """A source exists but does not have the columns a job needs."""


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one raw table with its expected columns, in schema order.

    A missing path gives an empty table; a table without a required column raises
    :class:`MalformedSourceError`.
    """
    schema = schema_of(name)
    try:
        df = spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_table(spark, name)
        raise
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MalformedSourceError(f"{name} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """The raw tables of one data folder, loaded on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
