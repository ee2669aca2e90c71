"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension of this many rows of a few short strings stays well under the
# usual broadcast budget of executors.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof is a bounded count (it stops reading at ``max_rows + 1`` rows). A
    larger side is returned unchanged, so the planner falls back to a shuffled
    join and adaptive execution may still broadcast it from runtime sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Equality on ``cols`` with NULL equal to NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def exact_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Plain equality on ``cols``; a NULL on either side matches nothing."""
    cond = None
    for c in cols:
        term = left[c] == right[c]
        cond = term if cond is None else cond & term
    return cond
