"""Safe parsers for text columns.

Every parser returns NULL for text that does not have the expected shape
instead of failing the job, so one bad value rejects one row, not the load.
A regular expression guards each cast because Spark's own casts accept more
than the stated formats (surrounding blanks, ``nan``, a ``d`` suffix).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z, since $ also matches before a final line break.
# A whole base-10 integer: optional sign, digits only.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Year-month-day with a 4-digit year and 1- or 2-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(c: Column | str) -> Column:
    """Text as a 64-bit integer, or NULL when it is not a whole number or overflows."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("long"))


def parse_decimal(c: Column | str) -> Column:
    """Text as a double, or NULL unless it is a plain decimal number.

    ``nan``, ``Infinity``, ``1,000`` and ``$5`` all give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def parse_date_prefix(c: Column | str, width: int = 10) -> Column:
    """The first ``width`` characters as a real calendar date (years 0001-9999), else NULL.

    A time of day or zone after the prefix is ignored; impossible dates such as
    ``2021-02-30`` give NULL.
    """
    head = F.substring(_col(c), 1, width)
    # Once the shape is checked, Spark's string-to-date cast (which takes 1- or
    # 2-digit month and day) is exact and cheaper than a formatter. Years run
    # from 0001 to 9999, as SQL dates do; year 0000 is not a date.
    return F.when(head.rlike(DATE_TEXT) & (F.substring(head, 1, 4) != "0000"), head.try_cast("date"))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset as a timestamp instant, NULL when unreadable."""
    return _col(c).try_cast("timestamp")


def run_date(c: Column | str) -> Column:
    """The date named by the first 10 characters of an ingestion stamp."""
    return parse_date_prefix(c)
