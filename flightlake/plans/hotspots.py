"""Accident hot spots: how many other events lie near each located event."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.plans.schema import SILVER_TABLE
from flightlake.sources import tables

EARTH_RADIUS_KM = 6371.0
#: The coarsest cells are as wide as the search distance; each finer level cuts a side in five.
LEVELS = 4
SPLIT = 5
AXES = ("x", "y", "z")
#: Kilometres by which rounding may move a cell; cells this close to the limit are looked into.
SLACK = 1e-6


def _on_sphere(df: DataFrame) -> DataFrame:
    """Add the place's position in kilometres from the Earth's centre."""
    lat, lon = (F.radians(F.col(c).cast("double")) for c in ("latitude", "longitude"))
    return df.withColumns({
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat)})


def _distance(to: dict[str, Column]) -> Column:
    return F.sqrt(sum((F.col(axis) - to[axis]) ** 2 for axis in AXES))


def within_reach(searched: DataFrame, side: float, chord: float) -> DataFrame:
    """Rows whose ``parent`` cell may hold a place near theirs: the surface crosses it, within the distance."""
    centre = {a: (F.col(f"parent.{a}") + 0.5) * side for a in AXES}
    reach = side * math.sqrt(3) / 2 + SLACK
    height = F.sqrt(sum(c * c for c in centre.values())) - EARTH_RADIUS_KM
    return searched.where((F.abs(height) <= reach) & (_distance(centre) <= chord + reach))


def nearby_events(silver: DataFrame, within_km: float = 20.0) -> DataFrame:
    """Per located event: how many other events lie at most ``within_km`` away, and deaths in them.

    Events at one place are counted together first. Places are then compared with cubic cells of
    space, coarse ones first, so that the date line and the poles need no care. A cell that lies
    wholly within the distance adds its totals at once, and one wholly beyond it is dropped; only
    cells on the limit are opened. Thus a crowded region costs no comparison of all its pairs.
    Events without a latitude or longitude are left out; repeated rows count as often as they occur.
    """
    located = (silver.where("latitude IS NOT NULL AND longitude IS NOT NULL")
               .select("event_id", "latitude", "longitude", F.coalesce("total_fatal_injuries", F.lit(0)).cast("long").alias("own_deaths")))
    finest = within_km / SPLIT ** (LEVELS - 1)
    places = _on_sphere(located.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("events"), F.sum("own_deaths").alias("deaths")))

    def cell(level: int, shift: dict[str, Column] | None = None) -> Column:
        ratio = float(SPLIT ** (LEVELS - 1 - level))
        return F.struct(*[(F.floor(F.floor(F.col(a) / finest) / ratio) + (shift[a] if shift else 0)).cast("long").alias(a) for a in AXES])

    chord = 2 * EARTH_RADIUS_KM * math.sin(within_km / (2 * EARTH_RADIUS_KM))
    steps = F.array(*[F.struct(*[F.lit(n // 3 ** k % 3 - 1).alias(a) for k, a in enumerate(AXES)]) for n in range(27)])
    around = F.transform(steps, lambda s: cell(0, {a: s[a] for a in AXES}))
    searched = within_reach(places.select("latitude", "longitude", *AXES, F.explode(around).alias("parent")), within_km, chord).drop(*AXES)
    found = []
    for level in range(LEVELS):
        cells = (places.groupBy(cell(level).alias("cell"), cell(max(level - 1, 0)).alias("parent"))
                 .agg(F.sum("events").alias("events"), F.sum("deaths").alias("deaths")))
        side = within_km / SPLIT ** level
        reach = side * math.sqrt(3) / 2 + SLACK
        met = _on_sphere(searched.join(cells, "parent")).withColumn(  # positions are cheaper to work out again than to send
            "distance", _distance({a: (F.col(f"cell.{a}") + 0.5) * side for a in AXES}))
        found.append(met.where(F.col("distance") <= chord - reach).select("latitude", "longitude", "events", "deaths"))
        on_limit = (F.col("distance") > chord - reach) & (F.col("distance") <= chord + reach)
        searched = met.where(on_limit).select("latitude", "longitude", F.col("cell").alias("parent"))
    others = places.select(cell(LEVELS - 1).alias("parent"), F.struct(*AXES).alias("other"), "events", "deaths")
    near = _on_sphere(searched.join(others, "parent")).where(_distance({a: F.col(f"other.{a}") for a in AXES}) <= chord)
    totals = near.select("latitude", "longitude", "events", "deaths")
    for part in found:
        totals = totals.unionByName(part)
    totals = totals.groupBy("latitude", "longitude").agg(F.sum("events").alias("events"), F.sum("deaths").alias("deaths"))
    return located.join(totals, ["latitude", "longitude"]).select(
        "event_id", (F.col("events") - 1).alias("nearby_events"), (F.col("deaths") - F.col("own_deaths")).alias("nearby_deaths"))


EVENT_HOTSPOTS_SQL = """
WITH e AS (SELECT row_number() OVER () AS n, event_id, coalesce(total_fatal_injuries, 0) AS deaths,
                  radians(CAST(latitude AS DOUBLE)) AS lat, radians(CAST(longitude AS DOUBLE)) AS lon
           FROM accident_events WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT any_value(a.event_id) AS event_id, CAST(count(b.n) AS BIGINT) AS nearby_events,
       CAST(coalesce(sum(b.deaths), 0) AS BIGINT) AS nearby_deaths
FROM e a LEFT JOIN e b ON a.n <> b.n AND abs(a.lat - b.lat) < 0.0032
 AND 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 20
GROUP BY a.n
"""


def run_event_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Events and deaths within 20 km of each located event of the folder."""
    return nearby_events(tables.read_table(spark, folder, SILVER_TABLE))
