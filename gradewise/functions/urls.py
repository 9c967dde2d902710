"""URL building and parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradewise.functions.text import col


def _java_form_to(c: Column, space: str) -> Column:
    """Spark's ``url_encode`` (form encoding) adjusted to RFC 3986 unreserved characters:
    '~' stays and '*' is escaped. ``space`` replaces the form encoder's '+'."""
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    if space != "+":
        enc = F.replace(enc, F.lit("+"), F.lit(space))
    return enc


def path_encode(c: Column | str) -> Column:
    """Percent-encode keeping letters, digits, '_.-~' and '/'; a space is %20."""
    return F.replace(_java_form_to(col(c), "%20"), F.lit("%2F"), F.lit("/"))


def form_encode(c: Column | str) -> Column:
    """Form-encode keeping letters, digits and '_.-~'; a space is '+', '/' is %2F."""
    return _java_form_to(col(c), "+")


def export_url(export_base: str, name: Column | str) -> Column:
    return F.concat(F.lit(f"{export_base}?Instructor%20Name="), path_encode(name))


def department_url(base_url: str, department: Column | str) -> Column:
    return F.concat(F.lit(f"{base_url}?dept="), col(department))


def course_url(base_url: str, course: Column | str) -> Column:
    return F.concat(F.lit(f"{base_url}?course="), F.replace(col(course), F.lit(" "), F.lit("")))


def instructor_url(base_url: str, name: Column | str) -> Column:
    return F.concat(F.lit(f"{base_url}?prof="), form_encode(name))
