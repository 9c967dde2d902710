"""Text cleaning expressions: missing-value tokens, numerals, names and department codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the exports' spreadsheet loader reads as a missing value (the default
# missing-value list of pandas' CSV reader). 'Null' is not on the list; matching is exact.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WS = " \t\n\x0b\f\r"
# Unicode white space as Python's str.strip() sees it: Unicode White_Space plus the
# information separators U+001C to U+001F.
UNICODE_WS = "[\\p{IsWhite_Space}\\x1C-\\x1F]"
UNICODE_WS_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
# A decimal numeral: optional sign, digits with at most one point and at least one digit,
# optional exponent.
NUMERAL = "^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z"
# A department code: the leading run of three or four capitals of a course code.
DEPARTMENT = "^[A-Z]{3,4}"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True for null and for the exact missing-value tokens."""
    c = col(c)
    return c.isNull() | c.isin(*NA_TOKENS)


def na_to_null(c: Column | str) -> Column:
    """The value, or null when it is missing."""
    c = col(c)
    return F.when(~is_missing(c), c)


def strip_ascii(c: Column | str) -> Column:
    return F.btrim(col(c), F.lit(ASCII_WS))


def strip_unicode(c: Column | str) -> Column:
    return F.btrim(col(c), F.lit(UNICODE_WS_CHARS))


def is_numeral(t: Column | str) -> Column:
    """Whether a text without white space around it is a decimal numeral, if a cast to double or
    decimal accepts it.

    The casts also accept 'inf', 'nan', '12d', '0x1p3', digits of other scripts and control
    characters around a number. These are told by their first and last character, an x or their
    bytes, which is faster than a regular expression.
    """
    t = col(t)
    return ((t >= F.lit("+")) & F.substring(t, -1, 1).between(".", "9")
            & (F.octet_length(t) == F.char_length(t)) & ~t.contains("x") & ~t.contains("X"))


def numeral_text(c: Column | str) -> Column:
    """The text, trimmed of ASCII white space, when it is a decimal numeral, else null."""
    t = strip_ascii(c)
    return F.when(t.rlike(NUMERAL), t)


def parse_numeral(c: Column | str, to: str = "double") -> Column:
    """The text, trimmed of ASCII white space, read as a number when it is a decimal numeral.

    Anything else ('1,234', '-', '12d', 'inf', 'nan') is null. The regular expression guards
    the cast because Spark's own cast also accepts suffixes and special values.
    """
    return numeral_text(c).try_cast(to)


def department_of(course: Column | str) -> Column:
    """The department code of a course code, or null (missing-value tokens count as null)."""
    return F.regexp_substr(na_to_null(course), F.lit(DEPARTMENT))


def flip_name(name: Column | str) -> Column:
    """'Last, First' to 'First Last'.

    Missing names become the text 'nan'. The name is trimmed; with a comma, the first two
    comma-separated parts are swapped and trimmed, and later parts are dropped.
    """
    name = col(name)
    trimmed = strip_unicode(name)
    parts = F.split(trimmed, ",", -1)
    flipped = F.concat(strip_unicode(F.get(parts, 1)), F.lit(" "), strip_unicode(F.get(parts, 0)))
    return (F.when(is_missing(name), F.lit("nan"))
            .when(trimmed.contains(","), flipped)
            .otherwise(trimmed))


def share_text(c: Column | str) -> Column:
    """The numeral of a rating share such as '41.5%', or null."""
    return numeral_text(F.replace(col(c), F.lit("%"), F.lit("")))


def parse_share(c: Column | str, to: str = "decimal(20,4)") -> Column:
    """A rating share such as '41.5%' as a number; anything unreadable is 0."""
    return F.coalesce(share_text(c).try_cast(to), F.lit(0).cast(to))
