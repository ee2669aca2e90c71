"""Points on the globe and what lies near them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    lift = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    turn = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(lift + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * turn)))


def neighbours_within(points: DataFrame, same: list[str], value: str, radius_km: float) -> DataFrame:
    """Every row of ``points`` with ``neighbours``, the other rows at most ``radius_km`` away, and their mean ``value`` as ``mean``.

    Points lie at ``longitude`` and ``latitude`` in degrees; only rows that agree in
    ``same`` are neighbours. Without neighbours the mean is null.

    The grid divides space, not degrees, into cubes, so it has no seams at the poles or the date
    line. A point is looked up in the cubes that its radius touches. Rows at one point are
    one place of the grid, however many they are.
    """
    place = [*same, "longitude", "latitude"]
    spots = points.groupBy(*place).agg(F.count("*").alias("n"), F.sum(F.col(value).cast("decimal(28,6)")).alias("total"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    side, reach = 2 * radius_km, radius_km * (1 + 1e-9) + 1e-6
    homes = spots.select(*place, "n", "total", *[F.floor(EARTH_KM * v / side).alias(a) for a, v in axes.items()]).alias("b")
    looking = spots.select(*place)
    for a, v in axes.items():
        looking = looking.withColumn(a, F.explode(F.sequence(F.floor((EARTH_KM * v - reach) / side), F.floor((EARTH_KM * v + reach) / side))))
    looking = looking.alias("a")
    match = distance_km(*[F.col(f"{t}.{c}") for t in "ab" for c in ("longitude", "latitude")]) <= radius_km
    for c in [*same, *axes]:
        match = match & (F.col(f"a.{c}") == F.col(f"b.{c}"))
    near = (looking.join(homes, match).groupBy(*[F.col(f"a.{c}").alias(f"_{c}") for c in place])
            .agg(F.sum("b.n").alias("_n"), F.sum("b.total").alias("_total")))
    on = F.lit(True)
    for c in place:
        on = on & (F.col(c) == F.col(f"_{c}"))
    others = F.col("_total").cast("double") - F.col(value).cast("decimal(28,6)").cast("double")
    return (points.join(near, on).withColumn("neighbours", F.col("_n") - 1)
            .withColumn("mean", F.when(F.col("neighbours") > 0, others / F.col("neighbours")))
            .drop(*[f"_{c}" for c in place], "_n", "_total"))
