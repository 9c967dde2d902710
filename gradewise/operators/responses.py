"""Fetched export responses: outcomes, per-run counts and the grade rows they carry.

Within a fetch run (batch_id), in seq order, a login page ends the run: rows after the first
login row are 'not_run'. Otherwise: a status other than 200 (or none) is 'failed'; a 200 whose
first 20 characters contain '<html' in any case is 'login'; an empty body (or only line
breaks) is 'skipped'; a body whose records have more fields than its header line is 'failed';
anything else, even a lone header, is 'success'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions import csv_text as C

LOGIN_MARK = "<html"
LOGIN_WINDOW = 20
OUTCOMES = ("success", "skipped", "failed", "login", "not_run")
EXPORT_FIELDS = {
    "academic_year": "Academic Year",
    "course_listing": "Course Listing",
    "measure_names": "Measure Names",
    "measure_values": "Measure Values",
}


def is_login(status: Column, body: Column) -> Column:
    head = F.lower(F.substr(body, F.lit(1), F.lit(LOGIN_WINDOW)))
    return F.coalesce((status == 200) & head.contains(LOGIN_MARK), F.lit(False))


def login_cutoffs(responses: DataFrame) -> DataFrame:
    """(batch_id, _cutoff): the seq of each run's first login row."""
    login = is_login(F.col("status"), F.col("body"))
    return (responses.where(login).groupBy("batch_id")
            .agg(F.min("seq").alias("_cutoff")))


def _too_wide(recs: Column, width: Column) -> Column:
    return F.exists(F.slice(recs, 2, F.size(recs)),
                    lambda r: F.size(C.raw_fields(r, ",")) > width)


def outcome_expr(after_cutoff: Column, recs: Column | None = None,
                 width: Column | None = None) -> Column:
    """The outcome rule; ``recs`` and ``width`` may be precomputed columns of the body's
    records and header width."""
    status, body = F.col("status"), F.col("body")
    if recs is None:
        recs = C.records(body)
    if width is None:
        width = F.size(C.raw_fields(F.get(recs, 0), ","))
    empty = body.isNull() | body.rlike("^[\\r\\n]*\\z")
    return (F.when(after_cutoff, F.lit("not_run"))
            .when(status.isNull() | (status != 200), F.lit("failed"))
            .when(is_login(status, body), F.lit("login"))
            .when(empty, F.lit("skipped"))
            .when(_too_wide(recs, width), F.lit("failed"))
            .otherwise(F.lit("success")))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with its outcome (and body, for later parsing)."""
    cut = login_cutoffs(responses)
    joined = responses.join(cut, "batch_id", "left")
    after = F.coalesce(F.col("seq") > F.col("_cutoff"), F.lit(False))
    staged = (joined.withColumn("_recs", C.records("body"))
              .withColumn("_width", F.size(C.raw_fields(F.get(F.col("_recs"), 0), ","))))
    return (staged.withColumn("outcome", outcome_expr(after, F.col("_recs"), F.col("_width")))
            .drop("_cutoff", "_recs", "_width"))


def run_counts(classified: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return classified.groupBy("batch_id").agg(
        F.count_if(o == "success").alias("success"),
        F.count_if(o == "skipped").alias("skipped"),
        F.count_if(o == "failed").alias("failed"),
        F.bool_or(o == "login").alias("stopped"))


def export_rows(successful: DataFrame) -> DataFrame:
    """One row per data record of each successful body: (response_seq, record, grade fields,
    professor = the request's instructor). Missing columns and short records give null; NA
    tokens become null."""
    recs = successful.select(
        F.col("seq").alias("response_seq"), "instructor",
        C.records("body").alias("_recs"))
    header = C.fields(F.get(F.col("_recs"), 0), ",")
    rows = recs.select(
        "response_seq", "instructor", header.alias("_header"),
        F.posexplode(F.slice("_recs", 2, F.size("_recs"))).alias("_i", "_rec"))
    fields = C.fields(F.col("_rec"), ",")

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name))
        return C.na_field(F.when(pos > 0, F.get(fields, (pos - 1).cast("int"))))

    return rows.select(
        "response_seq", (F.col("_i") + 1).cast("bigint").alias("record"),
        field(EXPORT_FIELDS["academic_year"]).alias("academic_year"),
        field(EXPORT_FIELDS["course_listing"]).alias("course_listing"),
        F.col("instructor").alias("professor"),
        field(EXPORT_FIELDS["measure_names"]).alias("measure_names"),
        field(EXPORT_FIELDS["measure_values"]).alias("measure_values"))


def acquire_rows(responses: DataFrame) -> DataFrame:
    classified = classify_responses(responses)
    return export_rows(classified.where(F.col("outcome") == "success"))
