"""How students end their courses, and which grade figures are safe to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.operators import grades as G
from gradewise.session import stored

COURSE_KEY = ["department", "course"]


def dfw_rates(grade_measures: DataFrame) -> DataFrame:
    """Per offering: withdrawals, students, and the share that ended with a D, an F or a withdrawal,
    next to the same share of the whole course. Shares are null where there are no students."""
    counts = G.letter_counts(G.clean_measures(grade_measures), {"withdrawals": "Withdrawals"})
    offerings = stored(
        G.keyed(counts).groupBy(*G.OFFERING_KEY)
        .agg(*[F.sum(c).alias(c) for c in [*G.LETTERS, "withdrawals"]])
        .select(*G.OFFERING_KEY, "withdrawals",
                (G.graded_expr() + F.col("withdrawals")).alias("students"),
                (F.col("d_grades") + F.col("f_grades") + F.col("withdrawals")).alias("dfw")),
        "course-outcomes")
    courses = offerings.groupBy(*COURSE_KEY).agg(
        F.sum("students").alias("all_students"), F.sum("dfw").alias("all_dfw"))
    return offerings.join(courses, COURSE_KEY).select(
        *G.OFFERING_KEY, "withdrawals", "students", G.ratio("dfw", "students").alias("dfw_share"),
        G.ratio("all_dfw", "all_students").alias("course_dfw_share"))


def _hide_members(members: DataFrame, groups: DataFrame, key: list[str], name: str,
                  min_graded: float) -> DataFrame:
    """``members`` with ``hidden``, given the ``hidden`` of the groups that they add up to.

    Small members are hidden. If they add up to less than ``min_graded``, the group's total would
    still give them away, so its next larger member is hidden with them.
    """
    small = F.col("graded") < min_graded
    place = F.struct("graded", name)
    rule = members.groupBy(*key).agg(F.sum(F.when(small, F.col("graded"))).alias("small_total"),
                                     F.min(F.when(~small, place)).alias("next"))
    cover = (F.col("small_total") < min_graded) & (place == F.col("next"))
    return (members.join(rule, key)
            .join(groups.select(*key, F.col("hidden").alias("group_hidden")), key, "left")
            .withColumn("hidden", small | F.coalesce(cover, F.lit(False))
                        | F.coalesce("group_hidden", F.lit(True)))
            .drop("small_total", "next", "group_hidden"))


def hide_small_groups(rollup: DataFrame, min_graded: float = 10) -> DataFrame:
    """The rows of ``rollup`` with grades; ``graded`` and ``gpa`` are null where ``hidden``.

    Hidden are all groups with fewer than ``min_graded`` grades, everything within a hidden group,
    and as many more as it takes that nobody can subtract the published members from a total and
    learn the grades of fewer students than that.
    """
    rows = stored(rollup.where("graded > 0").drop("points"), "grade-levels")
    departments, courses, offerings = (
        rows.where(F.col("level") == level) for level in ("department", "course", "offering"))
    departments = departments.withColumn("hidden", F.col("graded") < min_graded)
    courses = stored(_hide_members(courses, departments, ["department"], "course", min_graded),
                     "shown-courses")
    offerings = _hide_members(offerings, courses, COURSE_KEY, "instructor", min_graded)
    return departments.unionByName(courses).unionByName(offerings).select(
        "level", *G.OFFERING_KEY, "hidden",
        *[F.when(~F.col("hidden"), F.col(c)).alias(c) for c in ("graded", "gpa")])
