"""Venues that were probably entered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.operators.quality import coordinate_issue

EARTH_RADIUS_M = 6_371_000.0


def nearby_venues(detail: DataFrame, metres: float = 100.0) -> DataFrame:
    """Pairs of different venue ids with positions at most ``metres`` apart.

    ``detail`` has ``venue_id``, ``lat`` and ``lon``. Positions become points on a
    sphere in space, sorted into cubes of that edge length. Two close points lie in
    the same cube or in neighbouring ones, across the 180th meridian and around the
    poles too, so each point meets only the points of its 27 cubes.
    """
    known = detail.where(F.col("venue_id").isNotNull() & coordinate_issue(F.col("lat"), F.col("lon")).isNull())
    lat, lon = F.radians(F.col("lat").cast("double")), F.radians(F.col("lon").cast("double"))
    places = known.select("venue_id", lat.alias("lat"), lon.alias("lon")).distinct().select(
        "venue_id", (F.cos("lat") * F.cos("lon") * EARTH_RADIUS_M).alias("x"), (F.cos("lat") * F.sin("lon") * EARTH_RADIUS_M).alias("y"),
        (F.sin("lat") * EARTH_RADIUS_M).alias("z"))
    edge = metres * 1.001
    cube = [F.floor(F.col(c) / edge).alias(f"c{c}") for c in "xyz"]
    here = places.select(F.col("venue_id").alias("venue_a"), F.struct("x", "y", "z").alias("a"), *cube)
    steps = F.array(*(F.struct(*(F.lit(s).alias(f"s{c}") for s, c in zip((i, j, k), "xyz", strict=True)))
                      for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    around = places.select(F.col("venue_id").alias("venue_b"), F.struct("x", "y", "z").alias("b"), *cube, F.explode(steps).alias("s")).select(
        "venue_b", "b", *((F.col(f"c{c}") + F.col(f"s.s{c}")).alias(f"c{c}") for c in "xyz"))
    chord = F.sqrt(sum(((F.col(f"a.{c}") - F.col(f"b.{c}")) ** 2 for c in "xyz"), F.lit(0.0)))
    distance = F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0))) * (2 * EARTH_RADIUS_M)
    pairs = here.join(around, ["cx", "cy", "cz"]).where("venue_a < venue_b").select("venue_a", "venue_b", distance.alias("distance_m"))
    return pairs.where(F.col("distance_m") <= metres).groupBy("venue_a", "venue_b").agg(F.min("distance_m").alias("distance_m"))
