"""How many of all raw rows each course and instructor holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.text import flip_name
from gradewise.session import stored


def row_shares(grade_measures: DataFrame, survey_rows: DataFrame) -> DataFrame:
    """Rows and shares of both tables per course, per instructor and per pair.

    Both tables are counted together in one grouping-sets pass, whose grand total gives the
    shares. The counts are combined before the shuffle, so the largest groups cost no more than
    the others.
    """
    rows = (grade_measures.select(F.col("course_listing").alias("course"),
                                  F.col("professor").alias("instructor"),
                                  F.lit(1).alias("grade"), F.lit(0).alias("survey"))
            .unionByName(survey_rows.select(
                F.col("subject_catalog").alias("course"),
                flip_name("instructor_name").alias("instructor"),
                F.lit(0).alias("grade"), F.lit(1).alias("survey"))))
    counted = stored(
        rows.groupingSets([["course", "instructor"], ["course"], ["instructor"], []],
                          "course", "instructor")
        .agg(F.sum("grade").alias("grade_rows"), F.sum("survey").alias("survey_rows"),
             F.grouping_id().alias("level")), "row-counts")
    total = counted.where("level = 3").select(
        F.col("grade_rows").alias("all_grades"), F.col("survey_rows").alias("all_surveys"))
    level = (F.when(F.col("level") == 0, "course_instructor").when(F.col("level") == 1, "course")
             .when(F.col("level") == 2, "instructor"))

    def share(part: str, whole: str) -> F.Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    # The grand total is one row.
    return (counted.where("level < 3").crossJoin(F.broadcast(total))
            .select(level.alias("level"), "course", "instructor", "grade_rows", "survey_rows",
                    share("grade_rows", "all_grades").alias("grade_share"),
                    share("survey_rows", "all_surveys").alias("survey_share")))
