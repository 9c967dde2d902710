"""Grade instructors behind survey names that are written with other words in front or between."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.text import department_of, flip_name, is_missing, na_to_null

# What stands between the words of a name: white space, commas and full stops.
BETWEEN_WORDS = "(?U)[\\p{IsWhite_Space}\\x1C-\\x1F,.]+"


def name_key(name: Column | str) -> Column:
    """The words of a name in lower case and sorted, repeated words included; null without words.

    Names with equal keys have the same words equally often. Accents count.
    """
    words = F.filter(F.split(F.lower(name), BETWEEN_WORDS), lambda w: w != "")
    return F.when(~is_missing(name) & (F.size(words) > 0), F.array_join(F.array_sort(words), " "))


def match_instructors(survey_rows: DataFrame, offerings: DataFrame) -> DataFrame:
    """(course, survey_name, grade_name, n_rows): survey names without grades of their own, and the
    graded instructors of the same course whose names have the same words.

    Survey rows are counted per course and written name first, so what is joined grows with the
    names, not with the rows.
    """
    graded = offerings.select("course", "instructor")
    written = (survey_rows.select(na_to_null("subject_catalog").alias("course"),
                                  department_of("subject_catalog").alias("department"),
                                  F.col("instructor_name").alias("survey_name"))
               .where(F.col("course").isNotNull() & F.col("department").isNotNull())
               .groupBy("course", "survey_name").agg(F.count(F.lit(1)).alias("n_rows"))
               .withColumn("instructor", flip_name("survey_name")))
    unmatched = written.join(graded, ["course", "instructor"], "left_anti").select(
        "course", "survey_name", "n_rows", name_key("survey_name").alias("key"))
    names = graded.select("course", F.col("instructor").alias("grade_name"),
                          name_key("instructor").alias("key"))
    return (unmatched.join(names, ["course", "key"])
            .select("course", "survey_name", "grade_name", "n_rows"))
