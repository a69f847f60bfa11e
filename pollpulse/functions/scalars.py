"""Column expressions used across the jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Retention day-range edges: a user-day with offset d falls in the smallest edge >= d.
RETENTION_EDGES = (0, 3, 7, 14, 30, 90, 180)

# Grammar of one list cell of the raw dump: a bracketed, comma-separated list whose
# elements are quoted ISO dates (attendance) or integers (id lists); None is a null element.
# Elements are tested one by one: a pattern for a whole list would recurse once per element.
DATE_ELEMENT = r"^\s*(?:'\d{4}-\d{2}-\d{2}'|\"\d{4}-\d{2}-\d{2}\"|None)\s*$"
INT_ELEMENT = r"^\s*(?:-?\d+|None)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_elements(text: str | Column) -> Column:
    """Split list text such as ``[1, 2]`` or ``['2023-05-01', None]`` into trimmed element strings.

    ``[]`` gives an empty array, a null cell gives null; quotes are removed and ``None``
    becomes a null element.
    """
    t = F.trim(_col(text))
    inner = F.regexp_replace(t, r"^\[|\]$", "")
    parts = F.when(F.trim(inner) == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, ",")
    )
    return F.when(t.isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.transform(
            parts,
            lambda x: F.when(F.trim(x) == "None", F.lit(None).cast("string")).otherwise(
                F.regexp_replace(F.trim(x), r"^['\"]|['\"]$", "")
            ),
        )
    )


def parse_list(text: str | Column, element_type: str = "bigint") -> Column:
    """List text to a typed array; an element that does not parse becomes null."""
    elements = list_elements(text)
    if element_type == "date":
        return F.transform(elements, lambda x: F.try_to_date(x, "yyyy-MM-dd"))
    return F.transform(elements, lambda x: x.try_cast(element_type))


def is_valid_list(text: str | Column, kind: str) -> Column:
    """True when list text follows the dump's grammar (``kind`` is 'date' or 'int').

    Dates must also be real calendar dates. A null cell is valid (it stays null).
    """
    c = _col(text)
    t = F.trim(c)
    inner = F.substring(t, F.lit(2), F.greatest(F.length(t) - 2, F.lit(0)))
    pattern = DATE_ELEMENT if kind == "date" else INT_ELEMENT
    shape = t.startswith("[") & t.endswith("]") & (
        (F.trim(inner) == "") | F.forall(F.split(inner, ","), lambda x: x.rlike(pattern)))
    if kind == "date":
        elements = list_elements(c)
        dates_ok = F.forall(
            elements, lambda x: x.isNull() | F.try_to_date(x, "yyyy-MM-dd").isNotNull()
        )
        return c.isNull() | (shape & dates_ok)
    ints_ok = F.forall(
        list_elements(c), lambda x: x.isNull() | x.try_cast("bigint").isNotNull()
    )
    return c.isNull() | (shape & ints_ok)


def list_length(arr: str | Column) -> Column:
    """Number of elements, repeats and null elements included; a null list counts 0."""
    return F.coalesce(F.array_size(_col(arr)), F.lit(0)).cast("bigint")


def list_text_length(text: str | Column) -> Column:
    """``list_length(parse_list(text))`` without making the list: its commas are counted."""
    t = F.trim(_col(text))
    commas = F.length(t) - F.length(F.replace(t, F.lit(","), F.lit("")))
    blank = t.isNull() | (F.trim(F.regexp_replace(t, r"^\[|\]$", "")) == "")
    return F.when(blank, 0).otherwise(commas + 1).cast("bigint")


def day_of(c: str | Column) -> Column:
    """Calendar day of a zone-free timestamp, as written (no zone shift)."""
    return F.to_date(_col(c))


def micros_of(c: str | Column) -> Column:
    """Microseconds from 1970 to a zone-free timestamp, as written (no zone shift)."""
    x = _col(c)
    seconds = F.hour(x) * 3600 + F.minute(x) * 60 + F.extract(F.lit("SECOND"), x)
    return F.unix_date(F.to_date(x)) * F.lit(MICROS_PER_DAY) + (seconds * 1_000_000).cast("bigint")


def week_start(c: str | Column) -> Column:
    """Monday of the Monday-to-Sunday week containing the day."""
    return F.date_trunc("week", _col(c)).cast("date")


def month_start(c: str | Column) -> Column:
    """First day of the month containing the day."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_label(c: str | Column) -> Column:
    """The month of a day as 'yyyy-MM' text."""
    return F.date_format(_col(c), "yyyy-MM")


def day_diff(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later``."""
    return F.datediff(_col(later), _col(earlier))


def ceil_bucket(c: str | Column, edges: Sequence[int] = RETENTION_EDGES) -> Column:
    """Smallest edge not below the value; null above the last edge."""
    x = _col(c)
    expr = None
    for e in sorted(edges):
        expr = F.when(x <= e, F.lit(e)) if expr is None else expr.when(x <= e, F.lit(e))
    return expr.otherwise(F.lit(None)).cast("int")


def extract_int(c: str | Column, pattern: str = r"(\d+)", group: int = 1) -> Column:
    """Regex group as a bigint; null when the text has no match."""
    return F.regexp_extract(_col(c), pattern, group).try_cast("bigint")


def round_half_even(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals with ties to even (Spark's ``round`` sends ties away from 0)."""
    return F.bround(_col(c), places)
