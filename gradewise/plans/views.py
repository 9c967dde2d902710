"""Drill-down views over a catalog build, for every department, course and instructor at once.

Each view is a filter-free join of the stored result tables, so a page request is a partition
filter on its key. Leaderboards sort on the displayed values: 3.121 and 3.124 both show 3.12
and tie, so the survey score decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.display import MISSING, display_key
from gradewise.operators.ordering import number_rows
from gradewise.plans.catalog import COURSE_KEY, OFFERING_KEY, Catalog

# Badge classes and the tier values that map to them (letters and the older word forms).
BADGES = {"A": ("A", "Excellent"), "B": ("B", "Good"), "C": ("C", "Needs Improvement")}


def department_view(cat: Catalog) -> DataFrame:
    return (cat.course_display
            .join(cat.course_keys.select(*COURSE_KEY, "course_position"), COURSE_KEY)
            .join(cat.department_display, "department")
            .select("department", "department_gpa", F.col("course_position").alias("position"),
                    "course", F.col("course_name").alias("title"), "historic_gpa",
                    F.col("course_stats_rank").alias("stats_rank"),
                    F.col("course_spot_score").alias("spot_score"),
                    F.col("course_spot_rank").alias("spot_rank")))


def parse_display(cat: Catalog) -> DataFrame:
    return cat.offering_display.select(*OFFERING_KEY,
                                       display_key("overall_gpa").alias("gpa_key"),
                                       display_key("spot_score").alias("survey_key"))


def leaderboard(cat: Catalog) -> DataFrame:
    """Every offering as displayed, with its ``position`` in the course and the ``divider`` mark.

    All offerings are numbered together in (course, display) order and each course then counts
    from its own first number, so a course with very many instructors is no single task. Rows with
    a GPA come first, so the first one without follows their count.
    """
    keyed = cat.offering_display.drop("gpa", "survey").withColumns(
        {"_gpa": display_key("overall_gpa"), "_survey": display_key("spot_score")})
    board = number_rows(keyed, [*COURSE_KEY, F.col("_gpa").desc(), F.col("_survey").desc(),
                                "instructor"], "_n").drop("_gpa", "_survey")
    graded = F.col("overall_gpa") != F.lit(MISSING)
    courses = board.groupBy(*COURSE_KEY).agg(F.min("_n").alias("_start"),
                                             F.count_if(graded).alias("_graded"))
    position = F.col("_n") - F.col("_start") + 1
    return (board.join(courses, COURSE_KEY)
            .withColumns({"position": position, "divider": (F.col("_graded") > 0)
                          & (position == F.col("_graded") + 1)})
            .drop("_n", "_start", "_graded"))


def course_leaderboard(cat: Catalog) -> DataFrame:
    return leaderboard(cat).select(*COURSE_KEY, "position", "instructor", "overall_gpa",
                                   "spot_score")


def ungraded_divider(cat: Catalog) -> DataFrame:
    """The first leaderboard row without a GPA, in courses where some row has one."""
    return leaderboard(cat).where("divider").select(*COURSE_KEY, "position", "instructor")


def course_view(cat: Catalog) -> DataFrame:
    return (leaderboard(cat).join(cat.course_display, COURSE_KEY)
            .select("department", "course", "course_name", "historic_gpa", "course_stats_rank",
                    "course_spot_score", "course_spot_rank", "position", "instructor",
                    "overall_gpa", "stats_rank", "spot_score", "spot_rank", "total_graded",
                    "a_pct", "b_pct", "divider"))


def _badge(rank: F.Column) -> tuple[F.Column, F.Column]:
    cls = F.lit("NA")
    for badge, values in reversed(list(BADGES.items())):
        cls = F.when(rank.isin(*values), F.lit(badge)).otherwise(cls)
    text = F.when(cls != F.lit("NA"), F.concat(F.lit("Rank: "), rank)).otherwise(F.lit("Rank N/A"))
    return cls, text


def tier_labels(cat: Catalog) -> DataFrame:
    rows = cat.rows()
    gpa_cls, gpa_txt = _badge(F.col("stats_rank"))
    spot_cls, spot_txt = _badge(F.col("spot_rank"))
    return rows.select(*OFFERING_KEY, gpa_cls.alias("gpa_badge"), gpa_txt.alias("gpa_badge_text"),
                       spot_cls.alias("spot_badge"), spot_txt.alias("spot_badge_text"))


def instructor_view(cat: Catalog) -> DataFrame:
    """Every instructor's courses in catalog order, with the global survey score and tier."""
    order = Window.partitionBy("instructor").orderBy("department_position", "course_position")
    glob = cat.instructor_display.withColumnRenamed("spot_rank", "global_rank")
    return (cat.positioned_rows()
            .join(glob, "instructor", "left")
            .select("instructor",
                    F.coalesce("global_spot", F.lit(MISSING)).alias("global_spot"),
                    F.coalesce("global_rank", F.lit(MISSING)).alias("global_rank"),
                    F.row_number().over(order).cast("bigint").alias("position"),
                    "department", "course", "course_name", "overall_gpa", "stats_rank",
                    "spot_score", "spot_rank", "total_graded", "a_pct", "b_pct"))


def page_metadata(cat: Catalog, org: str, org_full: str, site: str) -> DataFrame:
    """Title and description of every department, course and instructor page.

    ``org`` is the short name of the institution, ``org_full`` its full name and ``site`` the
    site name appended to every title.
    """
    suffix = F.lit(f" | {site}")
    depts = cat.keys.select(F.col("department").alias("key")).distinct().select(
        F.lit("department").alias("page_type"), "key",
        F.concat(F.lit(f"{org} "), F.col("key"), F.lit(" Classes"), suffix).alias("title"),
        F.concat(F.lit(f"Historic GPA and survey ratings for {org}'s "), F.col("key"),
                 F.lit(" department.")).alias("description"))
    courses = cat.merged_courses.select(
        F.lit("course").alias("page_type"), F.col("course").alias("key"),
        F.concat(F.lit(f"{org} "), F.col("course"),
                 F.when(F.col("title") != "", F.concat(F.lit(" - "), F.col("title")))
                 .otherwise(F.lit("")), suffix).alias("title"),
        F.concat(F.lit("Average historic GPA and professor ratings for "), F.col("course"),
                 F.lit(f" at {org_full}.")).alias("description"))
    people = cat.keys.select(F.col("instructor").alias("key")).distinct().select(
        F.lit("instructor").alias("page_type"), "key",
        F.concat(F.col("key"), F.lit(f" - {org} Ratings"), suffix).alias("title"),
        F.concat(F.lit("View GPA and survey score distributions for courses taught by "),
                 F.col("key"), F.lit(f" at {org}.")).alias("description"))
    return depts.unionByName(courses).unionByName(people)
