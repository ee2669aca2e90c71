"""Text cleansing expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII punctuation and control white space, deleted by a character map first.
_ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\t\n\r"


def clean_text(c: Column | str) -> Column:
    """Lower-case, delete every character outside ``a-z``, ``0-9`` and space, trim.

    Accented letters and punctuation are deleted rather than replaced, inner runs
    of spaces are kept and NULL stays NULL. ASCII punctuation goes first through
    ``translate`` (a character map); a match test then skips the regular
    expression replacement, several times dearer, for the values left clean.
    """
    low = F.translate(F.lower(_col(c)), _ASCII_PUNCTUATION, "")
    kept = F.when(low.rlike(r"^[a-z0-9 ]*\z"), low).otherwise(F.regexp_replace(low, "[^a-z0-9 ]+", ""))
    return F.trim(kept)


def default_category(c: Column | str, default: str = "unspecified",
                     null_tokens: tuple[str, ...] = ()) -> Column:
    """NULL becomes ``default``; then spaces are trimmed and the text lower-cased.

    Empty text stays empty and punctuation is kept. Texts listed in
    ``null_tokens`` (such as ``nan`` or ``None`` written by a loader for missing
    values) count as NULL.
    """
    col = _col(c)
    if null_tokens:
        col = F.when(~col.isin(*null_tokens), col)
    return F.lower(F.trim(F.coalesce(col, F.lit(default))))


_NOT_ALNUM = re.compile(r"[^a-z0-9]+")
# White space stripped from the ends of a key: Unicode's, the same in Python and in
# the JVM's regular expressions.
_BLANKS = " \t\n\r\f\v\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def normalize_key(key: str) -> str:
    """A record key as a column name: stripped, lower-cased, non-alphanumeric runs to ``_``."""
    return _NOT_ALNUM.sub("_", key.strip(_BLANKS).lower())


def normalize_key_column(c: Column | str) -> Column:
    """The same normalisation as :func:`normalize_key`, as a column expression."""
    stripped = F.regexp_replace(_col(c), f"^[{_BLANKS}]+|[{_BLANKS}]+\\z", "")
    return F.regexp_replace(F.lower(stripped), "[^a-z0-9]+", "_")
