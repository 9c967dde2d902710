"""A catalog build that mends miswritten course codes and instructor names first.

``abc1234`` and ``ABC 1234`` are one course, and ``DOE, JAN`` and ``Jan Doe`` one instructor of it.
Without the repair, their grades and ratings are split over several entries or lost.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.text import UNICODE_WS, flip_name, na_to_null, strip_unicode
from gradewise.operators import grades as G
from gradewise.operators import surveys as S
from gradewise.operators.matching import name_key
from gradewise.plans.catalog import Catalog
from gradewise.session import stored

_SMALL, _LARGE = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repair_code(code: str) -> Column:
    """``' abc1234l'`` as ``'ABC 1234L'``: a code of three or four letters and a digit, whatever its
    case and white space. Any other code stays as it is."""
    close = F.translate(F.regexp_replace(code, f"(?U){UNICODE_WS}+", ""), _SMALL, _LARGE)
    return F.when(close.rlike("^[A-Z]{3,4}[0-9]"),
                  F.regexp_replace(close, "^([A-Z]{3,4})", "$1 ")).otherwise(F.col(code))


def _tidy(name: str) -> Column:
    return strip_unicode(F.regexp_replace(flip_name(name), f"(?U){UNICODE_WS}+", " "))


def _keyed(rows: DataFrame, code: str, name: str) -> DataFrame:
    """The rows with mended codes, and the course and the words of the name as join keys."""
    return (rows.withColumn(code, repair_code(code)).withColumn("_course", na_to_null(code))
            .withColumn("_key", name_key(name)))


class RepairedCatalog(Catalog):
    """The catalog of both exports after the repair.

    Names of one course with the same words are one instructor, written as on the first grade row
    or, without grades, on the first survey row. Rows that are written alike are combined first, so
    each spelling is mended once and not on every row.
    """

    def __init__(self, grade_measures: DataFrame, survey_rows: DataFrame):
        super().__init__(grade_measures, survey_rows)
        self._grades = _keyed(stored(G.first_values(grade_measures), "written-grades"),
                              "course_listing", "professor")
        self._surveys = _keyed(stored(S.written_sums(survey_rows), "written-surveys"),
                               "subject_catalog", "instructor_name")
        # One row per course and instructor, which is small next to the exports.
        self._names = stored(
            self._grades.select("_course", "_key", F.struct(
                F.lit(0).alias("source"), "seq", F.col("professor").alias("name")).alias("first"))
            .unionByName(self._surveys.select("_course", "_key", F.struct(
                F.lit(1).alias("source"), F.col("_first_seq").alias("seq"),
                F.col("instructor_name").alias("name")).alias("first")))
            .where(F.col("_course").isNotNull() & F.col("_key").isNotNull())
            .groupBy("_course", "_key").agg(F.min("first").alias("first"))
            .select("_course", "_key", _tidy("first.name").alias("_name")), "instructor-names")

    @cached_property
    def offering_grades(self) -> DataFrame:
        named = (self._grades.join(self._names, ["_course", "_key"], "left")
                 .withColumn("professor", F.coalesce("_name", "professor")))
        return G.instructor_course_gpa(G.merged_counts(named))

    @cached_property
    def survey_levels(self) -> DataFrame:
        """All survey aggregates; repaired names are taken as they are, not turned round again."""
        named = self._surveys.join(self._names, ["_course", "_key"], "left")
        return S.levels_of(named, F.coalesce("_name", flip_name("instructor_name")))
