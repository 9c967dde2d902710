"""Grade exports: clean, deduplicate, pivot and roll up letter-grade counts.

The raw export has one row per (academic year, course, instructor, measure). The first row in
file order (lowest ``seq``) wins for each such key after missing values are dropped; the five
letter-grade measures are then summed over years into per-instructor, per-course and
per-department totals and GPAs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.functions.text import department_of, is_missing, is_numeral, parse_numeral, strip_ascii

# Measure names of the five letter grades, and the columns they fill.
LETTER_MEASURES = {
    "a_grades": "A Grades",
    "b_grades": "B Grades",
    "c_grades": "C Grades",
    "d_grades": "D Grades",
    "f_grades": "F Grades",
}
LETTERS = list(LETTER_MEASURES)
# Grade points of A, B, C, D and F.
POINTS = {"a_grades": 4, "b_grades": 3, "c_grades": 2, "d_grades": 1, "f_grades": 0}

DEDUP_KEY = ["academic_year", "course_listing", "measure_names", "professor"]
TRIPLE_KEY = ["academic_year", "course_listing", "professor"]
OFFERING_KEY = ["department", "course", "instructor"]


def clean_measures(grade_measures: DataFrame) -> DataFrame:
    """Drop rows whose value cell is missing, then read the values as numbers.

    Non-numeric text (``1,234``, ``-``) gives a null value but keeps the row.
    """
    return (grade_measures
            .where(~is_missing("measure_values"))
            .withColumn("_text", strip_ascii("measure_values"))
            .select("seq", "academic_year", "course_listing", "professor", "measure_names",
                    F.when(is_numeral("_text"), F.col("_text").try_cast("double")).alias("value")))


def dedup_grades(clean: DataFrame) -> DataFrame:
    """Keep the lowest-seq row per (year, course, measure, instructor); nulls group together.

    A single hash aggregate with map-side partial aggregation, so a hot key is combined before
    the shuffle instead of being sent whole to one task.
    """
    first = F.min(F.struct("seq", "value")).alias("first")
    return (clean.groupBy(*DEDUP_KEY).agg(first)
            .select("first.seq", "academic_year", "course_listing", "professor",
                    "measure_names", "first.value"))


def pivot_measures(deduped: DataFrame) -> DataFrame:
    """One row per (year, course, instructor) with a map from measure name to value."""
    entry = F.when(F.col("measure_names").isNotNull(), F.struct("measure_names", "value"))
    return (deduped.groupBy(*TRIPLE_KEY)
            .agg(F.map_from_entries(F.collect_list(entry)).alias("measures")))


def fill_grades(pivoted: DataFrame) -> DataFrame:
    """The five letter-grade counts of each wide row; absent or null entries are 0."""
    counts = [F.coalesce(F.try_element_at("measures", F.lit(name)), F.lit(0.0)).alias(c)
              for c, name in LETTER_MEASURES.items()]
    return pivoted.select(*TRIPLE_KEY, *counts)


def letter_counts(clean: DataFrame, measures: dict[str, str] | None = None) -> DataFrame:
    """Deduplicate, pivot and zero-fill in one aggregation.

    ``measures`` maps further columns to the names of the measures that fill them.

    Equal to ``fill_grades(pivot_measures(dedup_grades(clean)))``: for each letter the value of
    the lowest-seq row carrying that measure, else 0. The catalog build uses this form because
    it shuffles the raw rows once, after map-side combining.
    """
    counts = [
        F.coalesce(F.min_by("value", F.when(F.col("measure_names") == name, F.col("seq"))),
                   F.lit(0.0)).alias(c)
        for c, name in {**LETTER_MEASURES, **(measures or {})}.items()]
    return clean.groupBy(*TRIPLE_KEY).agg(*counts)


def first_values(grade_measures: DataFrame) -> DataFrame:
    """The raw rows with the same year, course and instructor as one row, from which
    :func:`merged_counts` can still put groups together.

    ``seq`` is the lowest of the group and ``filled`` tells if any of its values is not missing.
    Each letter grade has the value of its first row, and the ``seq`` of that row.
    """
    filled = ~is_missing("measure_values")
    aggs = [F.min("seq").alias("seq"), F.max("_filled").alias("filled")]
    for c, name in LETTER_MEASURES.items():
        at = F.when(F.col("_filled") & (F.col("measure_names") == name), F.col("seq"))
        aggs += [F.min_by("value", at).alias(c), F.min(at).alias(f"{c}_seq")]
    return (grade_measures.select("seq", *TRIPLE_KEY, "measure_names", filled.alias("_filled"),
                                  parse_numeral("measure_values").alias("value"))
            .groupBy(*TRIPLE_KEY).agg(*aggs))


def merged_counts(firsts: DataFrame) -> DataFrame:
    """The table of :func:`letter_counts` from :func:`first_values`, whose courses and instructors
    may have been renamed since."""
    return firsts.where("filled").groupBy(*TRIPLE_KEY).agg(*[
        F.coalesce(F.min_by(c, f"{c}_seq"), F.lit(0.0)).alias(c) for c in LETTERS])


def graded_expr() -> F.Column:
    return sum((F.col(c) for c in LETTERS[1:]), F.col(LETTERS[0]))


def points_expr() -> F.Column:
    terms = [F.col(c) * F.lit(float(p)) for c, p in POINTS.items() if p]
    return sum(terms[1:], terms[0])


def grade_points(filled: DataFrame) -> DataFrame:
    """Graded count (A to F) and grade points (4A + 3B + 2C + D) per wide row."""
    return filled.select(*TRIPLE_KEY, graded_expr().alias("graded"),
                         points_expr().alias("points"))


def ratio(points: str = "points", graded: str = "graded") -> F.Column:
    """Points by graded; null without grades, and where both are too large for a number."""
    return F.when(F.col(graded) > 0, F.nanvl(F.col(points) / F.col(graded), F.lit(None)))


def keyed(filled: DataFrame) -> DataFrame:
    """The rows that belong to an offering, with its department, course and instructor."""
    return (filled
            .withColumn("department", department_of("course_listing"))
            .where(F.col("course_listing").isNotNull() & F.col("professor").isNotNull()
                   & F.col("department").isNotNull())
            .withColumnsRenamed({"course_listing": "course", "professor": "instructor"}))


def instructor_course_gpa(filled: DataFrame) -> DataFrame:
    """Letter counts summed over all years per department, course and instructor, with GPA.

    Rows without a course, an instructor or a department are dropped; a null year is kept.
    """
    summed = keyed(filled).groupBy(*OFFERING_KEY).agg(*[F.sum(c).alias(c) for c in LETTERS])
    return (summed
            .withColumn("graded", graded_expr())
            .withColumn("points", points_expr())
            .withColumn("gpa", ratio()))


def course_gpa(offerings: DataFrame) -> DataFrame:
    """Ratio of summed points to summed graded per course (not a mean of GPAs)."""
    return (offerings.groupBy("department", "course")
            .agg(F.sum("graded").alias("graded"), F.sum("points").alias("points"))
            .withColumn("gpa", ratio()))


def department_gpa(courses: DataFrame) -> DataFrame:
    """Ratio of summed points to summed graded per department."""
    return (courses.groupBy("department")
            .agg(F.sum("graded").alias("graded"), F.sum("points").alias("points"))
            .withColumn("gpa", ratio()))


def grade_rollup(offerings: DataFrame) -> DataFrame:
    """Offering, course and department totals in one rollup, without the grand total."""
    rolled = (offerings.rollup("department", "course", "instructor")
              .agg(F.sum("graded").alias("graded"), F.sum("points").alias("points"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "offering").when(F.col("_gid") == 1, "course")
             .when(F.col("_gid") == 3, "department"))
    return (rolled.where(F.col("_gid") != 7)
            .select(level.alias("level"), "department", "course", "instructor", "graded",
                    "points", ratio().alias("gpa")))


def grade_shares(offerings: DataFrame, *more: str) -> DataFrame:
    """Graded total and the A and B shares in percent; all null when nothing is graded.

    A total beyond 64-bit integers is null, and so is the share of an infinite count. The columns
    named in ``more`` are kept.
    """
    graded = F.col("graded")
    return offerings.select(
        *OFFERING_KEY, *more,
        F.when(graded > 0, graded.try_cast("bigint")).alias("total_graded"),
        (ratio("a_grades") * 100).alias("a_pct"),
        (ratio("b_grades") * 100).alias("b_pct"))


def gpa_by_year(filled: DataFrame) -> DataFrame:
    """Letter counts, graded, points and GPA per academic year, department, course and
    instructor: the offering totals before the years are summed away."""
    return (keyed(filled).select("academic_year", *OFFERING_KEY, *LETTERS)
            .withColumn("graded", graded_expr())
            .withColumn("points", points_expr())
            .withColumn("gpa", ratio()))


def offering_grades(grade_measures: DataFrame) -> DataFrame:
    """Per-offering letter sums, graded, points and GPA straight from the raw export."""
    return instructor_course_gpa(letter_counts(clean_measures(grade_measures)))
