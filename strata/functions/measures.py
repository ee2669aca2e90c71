"""Rounding and the standard dashboard measures.

Means are computed exactly: each value is taken at its decimal form (up to
``MEAN_SCALE`` places) as an integer, the integers are summed as decimals, and
the mean is rounded half away from zero with integer division after the
aggregation. A plain floating-point mean can land a hair below a tie such as
0.685 and round the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEAN_SCALE = 6
# Output name -> measured column of the standard dashboard measures.
STANDARD_MEANS = [("avg_assessed_value", "assessed_value"), ("avg_sale_amount", "sale_amount"),
                  ("avg_sales_ratio", "sales_ratio")]


def round_half_away(c: Column | str, places: int) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Spark's ``round`` on a double rounds the decimal text of the value with
    HALF_UP, so ``1.005`` gives ``1.01`` as a reader of the number expects.
    """
    return F.round(F.col(c) if isinstance(c, str) else c, places)


def mean_parts(c: Column | str, tag: str) -> list[Column]:
    """Aggregates from which :func:`exact_mean` rounds: the scaled integer sum and count."""
    col = F.col(c) if isinstance(c, str) else c
    unscaled = (col.cast(f"decimal({18 + MEAN_SCALE},{MEAN_SCALE})") * F.lit(10 ** MEAN_SCALE)
                ).cast("decimal(38,0)")
    return [F.sum(unscaled).alias(f"_k_{tag}"), F.count(col).alias(f"_n_{tag}")]


def exact_mean(tag: str, places: int = 2) -> Column:
    """The mean of the parts named ``tag``, rounded half away from zero; NULL without values."""
    k, n = f"`_k_{tag}`", f"`_n_{tag}`"
    half = 10 ** MEAN_SCALE
    q = F.expr(f"(abs({k}) * {2 * 10 ** places} + CAST({n} AS DECIMAL(38,0)) * {half}) "
               f"div (CAST({n} AS DECIMAL(38,0)) * {2 * half})")
    return F.when(F.col(f"_n_{tag}") > 0, F.signum(F.col(f"_k_{tag}")) * q / F.lit(10 ** places))


def mean_measures(count_name: str) -> list[Column]:
    """Aggregates for a row count and the standard means (finish with :func:`finish_measures`)."""
    out = [F.count(F.lit(1)).alias(count_name)]
    for i, (_, src) in enumerate(STANDARD_MEANS):
        out += mean_parts(src, str(i))
    return out


def finish_measures(df: DataFrame, keep: list[str], count_name: str, places: int = 2) -> DataFrame:
    """Project aggregated parts to ``keep`` columns, the count and the rounded means."""
    means = [exact_mean(str(i), places).cast("double").alias(name)
             for i, (name, _) in enumerate(STANDARD_MEANS)]
    return df.select(*keep, F.col(count_name).cast("long").alias(count_name), *means)
