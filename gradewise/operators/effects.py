"""Comparable instructor GPAs: instructor effects freed of how high each course is graded.

Every course and every instructor gets an effect, and together with the overall mean the two
should give the GPA of each offering. The effects minimise the weighted squared errors plus a
penalty on their size, which keeps effects small where there are few grades.

The instructors are solved for directly and the courses by conjugate gradients. One step sends a
value per course to its offerings, sums by instructor, and sums back by course, so each step is
two joins and two aggregations over the offerings, and only sums reach the driver.
"""

from __future__ import annotations

from math import isfinite, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.session import stored

PENALTY = 20.0
_MOST_STEPS = 10_000


def adjusted_gpa(offerings: DataFrame, penalty: float = PENALTY,
                 tolerance: float = 1e-4) -> DataFrame:
    """Per instructor: graded total, GPA, and the GPA adjusted for the courses taught.

    ``offerings`` has course, instructor, graded, points and gpa; those without grades, or with an
    infinite number of them, take no part. Every adjusted GPA is within ``tolerance`` of the one at
    the minimum: an error of the effects is at most the length of the remaining gradient divided
    by ``penalty``.
    """
    rows = offerings.where((F.col("graded") > 0) & (F.col("graded") < float("inf"))).select(
        "course", "instructor", "graded", "points", "gpa")
    mean = rows.agg(F.sum(F.col("graded") * F.col("gpa")) / F.sum("graded")).first()[0]
    people = rows.groupBy("instructor").agg(
        F.sum("graded").alias("total"), F.sum("points").alias("points"))
    # ``share`` is the part that an offering's error has in its instructor's effect.
    rows = stored(
        rows.join(people.select("instructor", "total"), "instructor").select(
            "course", "instructor", "graded", (F.col("gpa") - F.lit(mean)).alias("above"),
            (F.col("graded") / (F.col("total") + penalty)).alias("share")), "weighed-offerings")

    def by_instructor(value: F.Column, frame: DataFrame) -> DataFrame:
        return frame.groupBy("instructor").agg(F.sum(F.col("share") * value).alias("effect"))

    def back_to_courses(effects: DataFrame) -> DataFrame:
        return (rows.join(effects, "instructor").groupBy("course")
                .agg(F.sum(F.col("graded") * F.col("effect")).alias("back")))

    start = rows.groupBy("course").agg(
        (F.sum("graded") + penalty).alias("weight"),
        F.sum(F.col("graded") * F.col("above")).alias("gradient"))
    rest = F.col("gradient") - F.col("back")
    state = stored(
        start.join(back_to_courses(by_instructor(F.col("above"), rows)), "course").select(
            "course", "weight", F.lit(0.0).alias("effect"), rest.alias("rest"),
            (rest / F.col("weight")).alias("step")), "course-effects")
    length, left = state.agg(F.sum(F.col("rest") * F.col("step")),
                             F.sum(F.col("rest") * F.col("rest"))).first()
    for _ in range(_MOST_STEPS):
        if not left or sqrt(max(left, 0.0)) <= tolerance * penalty:
            break
        moved = by_instructor(F.col("step"), rows.join(state.select("course", "step"), "course"))
        pushed = F.col("weight") * F.col("step") - F.col("back")
        state = stored(state.join(back_to_courses(moved), "course").select(
            "course", "weight", "effect", "rest", "step", pushed.alias("pushed")), "course-effects")
        curve = state.agg(F.sum(F.col("step") * F.col("pushed"))).first()[0]
        far = length / curve
        ahead = F.col("rest") - F.lit(far) * F.col("pushed")
        following, left = state.agg(F.sum(ahead * ahead / F.col("weight")),
                                    F.sum(ahead * ahead)).first()
        if not isfinite(left):
            raise ArithmeticError("the GPAs or weights are too large to be compared")
        state = state.select(
            "course", "weight", (F.col("effect") + F.lit(far) * F.col("step")).alias("effect"),
            ahead.alias("rest"),
            (ahead / F.col("weight") + F.lit(following / length) * F.col("step")).alias("step"))
        length = following
    courses = state.select("course", F.col("effect").alias("course_effect"))
    effects = by_instructor(F.col("above") - F.col("course_effect"), rows.join(courses, "course"))
    return people.join(effects, "instructor").select(
        "instructor", F.col("total").alias("graded"), (F.col("points") / F.col("total")).alias("gpa"),
        (F.lit(mean) + F.col("effect")).alias("adjusted_gpa"))
