"""Display formats of the catalog and the sort keys read back from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewise.functions.text import col

MISSING = "N/A"


def fixed(c: Column | str, digits: int) -> Column:
    """A double with exactly ``digits`` decimals, rounded half to even on its exact binary
    value, without thousands separators; null stays null."""
    return F.replace(F.format_number(col(c).cast("double"), digits), F.lit(","), F.lit(""))


def gpa_text(c: Column | str) -> Column:
    return F.coalesce(fixed(c, 2), F.lit(MISSING))


def percent_text(c: Column | str) -> Column:
    return F.coalesce(F.concat(fixed(c, 1), F.lit("%")), F.lit(MISSING))


def count_text(c: Column | str) -> Column:
    return F.coalesce(col(c).cast("string"), F.lit(MISSING))


def tier_text(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(MISSING))


def display_key(c: Column | str) -> Column:
    """A displayed number ('3.12', '95.0%') read back as a sort key; 'N/A' and other text is -1."""
    t = F.replace(col(c), F.lit("%"), F.lit(""))
    return F.coalesce(F.when(t.rlike("^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)\\z"),
                             t.try_cast("double")), F.lit(-1.0))
