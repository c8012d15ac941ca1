"""Strict text-date parsing.

A value parses only when the whole text, untrimmed, has the exact form and names a real
calendar day; anything else gives NULL (never a silent partial parse, never an error).
The parse is ``try_to_date``, so it cannot raise under ANSI mode whatever the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateForm:
    """One candidate text form: regex of the whole value and the matching Spark pattern."""

    name: str
    regex: str
    spark_pattern: str


# Candidate order-date forms, in the order they are tried by the format probe:
# 1-2 digit month and day with a 2-digit year (Spark's "yy" reads 2000..2099), the same
# with a 4-digit year, and ISO year-month-day.
MDY2 = DateForm("M/D/YY", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z", "M/d/yy")
MDY4 = DateForm("M/D/YYYY", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy")
ISO = DateForm("YYYY-MM-DD", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd")
CANDIDATE_FORMS = (MDY2, MDY4, ISO)


def parse_strict(text: Column, form: DateForm = MDY2) -> Column:
    """Date of ``text`` under ``form``, or NULL when the text is not exactly such a day.

    The regex pins the whole text (no spaces, no extra digits); the strict datetime parser
    then rejects impossible days such as 2/30 or 13/45."""
    return F.when(text.rlike(form.regex), F.try_to_date(text, form.spark_pattern))
