"""What changed between two builds of the catalog, value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.plans.catalog import COURSE_KEY, OFFERING_KEY, Catalog

_FIELDS = {
    "department_display": ("department_gpa",),
    "course_display": ("course_name", "historic_gpa", "course_stats_rank", "course_spot_score",
                       "course_spot_rank"),
    "offering_display": ("overall_gpa", "stats_rank", "spot_score", "spot_rank", "total_graded",
                         "a_pct", "b_pct"),
}
_KEYS = {"department_display": ["department"], "course_display": COURSE_KEY,
         "offering_display": OFFERING_KEY}


def changed_values(old: Catalog, new: Catalog) -> DataFrame:
    """(department, course, instructor, field, old_value, new_value) per displayed value that
    differs. An entry that one catalog lacks differs in all its fields and is null there."""
    levels = []
    for table, fields in _FIELDS.items():
        keys = _KEYS[table]
        before, after = (getattr(c, table).select(
            *keys, F.struct(*fields).alias(side)) for c, side in ((old, "old"), (new, "new")))
        values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"),
                                    F.col(f"new.{f}").alias("new_value")) for f in fields])
        absent = [F.lit(None).cast("string").alias(k) for k in OFFERING_KEY if k not in keys]
        levels.append(before.join(after, keys, "full_outer")
                      .select(*keys, *absent, F.inline(values))
                      .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
    return levels[0].unionByName(levels[1]).unionByName(levels[2])
