"""Quarantine of raw export rows that the catalog loses or misreads, each with its first reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.text import (department_of, is_missing, na_to_null, parse_numeral,
                                      strip_ascii)
from gradewise.operators.grades import DEDUP_KEY, LETTER_MEASURES
from gradewise.operators.surveys import SHARES


def faulty_grades(grade_measures: DataFrame) -> DataFrame:
    """(source, seq, reason, kept_seq) of grade rows without a value, repeated or in conflict with
    an earlier row, without a key, or with a letter count that is no number.

    The first row of each key comes from an aggregation that is partly done before the shuffle, and
    is joined back, so a key that very many rows share stays divisible.
    """
    rows = grade_measures.select("seq", *DEDUP_KEY, is_missing("measure_values").alias("missing"),
                                 parse_numeral("measure_values").alias("value"))
    first = (rows.where(~F.col("missing")).groupBy(*DEDUP_KEY)
             .agg(F.min(F.struct("seq", "value")).alias("first")))
    own, kept = rows.alias("own"), first.alias("kept")
    same_key = reduce(lambda a, b: a & b, [
        F.col(f"own.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in DEDUP_KEY])
    later = ~F.col("missing") & (F.col("own.seq") != F.col("first.seq"))
    reason = (F.when(F.col("missing"), "missing value")
              .when(later & F.col("value").eqNullSafe(F.col("first.value")), "repeat")
              .when(later, "conflict")
              .when(F.col("own.course_listing").isNull() | F.col("own.professor").isNull()
                    | department_of("own.course_listing").isNull(), "no key")
              .when(F.col("own.measure_names").isin(*LETTER_MEASURES.values())
                    & F.col("value").isNull(), "not a number"))
    return (own.join(kept, same_key, "left")
            .select(F.lit("grades").alias("source"), F.col("own.seq").alias("seq"),
                    reason.alias("reason"), F.when(later, F.col("first.seq")).alias("kept_seq"))
            .where(F.col("reason").isNotNull()))


def faulty_surveys(survey_rows: DataFrame) -> DataFrame:
    """(source, seq, reason, kept_seq) of survey rows without a course or department, or without
    any share that can be read."""
    read = [parse_numeral(strip_ascii(F.regexp_replace(s, "%", ""))).isNotNull() for s in SHARES]
    course = na_to_null("subject_catalog")
    reason = (F.when(course.isNull() | department_of("subject_catalog").isNull(), "no key")
              .when(~reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in read]),
                    "no rating"))
    return survey_rows.select(
        F.lit("surveys").alias("source"), "seq", reason.alias("reason"),
        F.lit(None).cast("bigint").alias("kept_seq")).where(F.col("reason").isNotNull())


def reason_counts(faulty: DataFrame) -> DataFrame:
    return faulty.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
