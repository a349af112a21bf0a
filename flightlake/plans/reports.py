"""Warehouse reports over the star, and the two named views over silver.

Each report is a function of the tables it reads, returning a lazy
DataFrame. Facts join their dimensions with inner joins on surrogate keys, so
a fact whose key is missing from a dimension drops out; repeated event ids
count as separate facts. Top-k cuts break ties by the smaller key in binary
string order.

Each report also has a DuckDB statement of the same result (``*_SQL``),
written independently of the Spark code, which the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions.dates import day_name, day_no, day_type, month_name, month_no
from flightlake.functions.labels import restrict_domain
from flightlake.functions.numbers import percent, rounded_ratio, round_half_up
from flightlake.functions.text import UNKNOWN, concat_label
from flightlake.operators.aggregates import dense_rank_top, top_k
from flightlake.operators.relational import (
    filter_known, filter_non_empty, having_min_count, keep_top_groups,
)
from flightlake.sources import tables
from flightlake.sources.tables import register_view



def _null_id():
    """The placeholder event id of aggregated reports: a null string."""
    return F.lit(None).cast("string").alias("event_id")


def _people(fact: DataFrame):
    return (F.col("fatal_injuries").cast("long") + F.col("serious_injuries").cast("long")
            + F.col("minor_injuries").cast("long") + F.col("uninjured").cast("long"))


def event_map(fact: DataFrame, geography: DataFrame, severity: DataFrame, time: DataFrame,
              aircraft: DataFrame) -> DataFrame:
    """Events placed by location and country, for a map."""
    places = filter_non_empty(geography.select("geography_key", "location", "country"),
                              ["location", "country"])
    joined = (fact.select("event_id", "geography_key", "severity_key", "time_key", "aircraft_key",
                          "fatal_injuries")
              .join(places, "geography_key")
              .join(severity.select("severity_key", "injury_severity"), "severity_key")
              .join(time.select("time_key", "event_date"), "time_key")
              .join(aircraft.select("aircraft_key", "make", "model"), "aircraft_key"))
    return joined.select(
        "event_id",
        concat_label("location", F.lit(", "), "country").alias("map_label"),
        F.col("location").alias("city"), "country", "event_date",
        concat_label("make", F.lit(" "), "model").alias("aircraft"),
        F.col("injury_severity").alias("severity"),
        F.col("fatal_injuries").cast("int").alias("deaths"))


EVENT_MAP_SQL = """
SELECT f.event_id, g.location || ', ' || g.country AS map_label, g.location AS city, g.country,
       t.event_date, coalesce(a.make, '') || ' ' || coalesce(a.model, '') AS aircraft,
       s.injury_severity AS severity, CAST(f.fatal_injuries AS INTEGER) AS deaths
FROM fact_accident f
JOIN dim_geography g ON f.geography_key = g.geography_key
JOIN dim_severity s ON f.severity_key = s.severity_key
JOIN dim_time t ON f.time_key = t.time_key
JOIN dim_aircraft a ON f.aircraft_key = a.aircraft_key
WHERE g.location IS NOT NULL AND g.location <> '' AND g.country IS NOT NULL AND g.country <> ''
"""


def event_lethality(fact: DataFrame) -> DataFrame:
    """Per fact: people involved, deaths and lethality percentage (no join)."""
    people = _people(fact)
    return fact.select("event_id", F.lit(1).alias("events"), people.alias("people"),
                       F.col("fatal_injuries").cast("int").alias("deaths"),
                       percent(F.col("fatal_injuries"), people).alias("lethality_pct"))


EVENT_LETHALITY_SQL = """
SELECT event_id, 1 AS events,
       CAST(fatal_injuries + serious_injuries + minor_injuries + uninjured AS BIGINT) AS people,
       CAST(fatal_injuries AS INTEGER) AS deaths,
       CAST((20000 * CAST(fatal_injuries AS BIGINT)
             + NULLIF(fatal_injuries + serious_injuries + minor_injuries + uninjured, 0))
            // (2 * NULLIF(fatal_injuries + serious_injuries + minor_injuries + uninjured, 0))
            AS DOUBLE) / 100.0 AS lethality_pct
FROM fact_accident
"""


def modern_events(fact: DataFrame, time: DataFrame, since: int = 1982) -> DataFrame:
    """Event-level rows from ``since`` on, with their year.

    The year filter compares the raw date with a literal so that it can be
    pushed into the dimension scan.
    """
    dated = time.select("time_key", "event_date").where(
        F.col("event_date") >= F.lit(f"{since}-01-01").cast("date"))
    return (fact.select("event_id", "time_key", "fatal_injuries").join(dated, "time_key")
            .select("event_id", F.year("event_date").alias("year"), F.lit(1).alias("events"),
                    F.col("fatal_injuries").cast("int").alias("deaths")))


MODERN_EVENTS_SQL = """
SELECT f.event_id, CAST(year(t.event_date) AS INTEGER) AS year, 1 AS events,
       CAST(f.fatal_injuries AS INTEGER) AS deaths
FROM fact_accident f JOIN dim_time t ON f.time_key = t.time_key
WHERE year(t.event_date) >= 1982
"""


def critical_phases(fact: DataFrame, phase: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known flight phases with most events, with their deaths."""
    known = filter_known(phase.select("phase_key", "broad_phase_of_flight"), "broad_phase_of_flight")
    grouped = (fact.select("phase_key", "fatal_injuries").join(known, "phase_key")
               .groupBy(F.col("broad_phase_of_flight").alias("phase"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.sum(F.col("fatal_injuries").cast("long")).alias("deaths")))
    return top_k(grouped, "events", "phase", k).select(_null_id(), "phase", "events", "deaths")


CRITICAL_PHASES_SQL = """
SELECT CAST(NULL AS VARCHAR) AS event_id, p.broad_phase_of_flight AS phase,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(f.fatal_injuries) AS BIGINT) AS deaths
FROM fact_accident f JOIN dim_phase p ON f.phase_key = p.phase_key
WHERE p.broad_phase_of_flight IS NOT NULL AND p.broad_phase_of_flight <> 'UNKNOWN'
GROUP BY p.broad_phase_of_flight
ORDER BY events DESC, phase ASC
LIMIT 10
"""


def top_makers(fact: DataFrame, aircraft: DataFrame, k: int = 10) -> DataFrame:
    """Makers whose event count is among the ``k`` highest distinct counts."""
    grouped = (fact.select("aircraft_key").join(aircraft.select("aircraft_key", "make"), "aircraft_key")
               .where(F.col("make").isNotNull())
               .groupBy("make").agg(F.count(F.lit(1)).alias("events")))
    return dense_rank_top(grouped, "events", k).select(_null_id(), "make", "events")


TOP_MAKERS_SQL = """
WITH m AS (
  SELECT a.make, CAST(count(*) AS BIGINT) AS events
  FROM fact_accident f JOIN dim_aircraft a ON f.aircraft_key = a.aircraft_key
  WHERE a.make IS NOT NULL GROUP BY a.make),
r AS (SELECT make, events, dense_rank() OVER (ORDER BY events DESC) AS rk FROM m)
SELECT CAST(NULL AS VARCHAR) AS event_id, make, events FROM r WHERE rk <= 10
"""


def monthly_totals(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Events per calendar month, all years pooled."""
    joined = fact.select("time_key").join(time.select("time_key", "event_date"), "time_key")
    return (joined.groupBy(month_no("event_date").alias("month_no"),
                           month_name("event_date").alias("month_name"))
            .agg(F.count(F.lit(1)).alias("events")))


MONTHLY_TOTALS_SQL = """
SELECT strftime(t.event_date, '%m') AS month_no, strftime(t.event_date, '%B') AS month_name,
       CAST(count(*) AS BIGINT) AS events
FROM fact_accident f JOIN dim_time t ON f.time_key = t.time_key
GROUP BY 1, 2
"""


def event_months(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Per fact: two-digit month number and full month name."""
    return (fact.select("event_id", "time_key").join(time.select("time_key", "event_date"), "time_key")
            .select("event_id", month_no("event_date").alias("month_no"),
                    month_name("event_date").alias("month_name")))


EVENT_MONTHS_SQL = """
SELECT f.event_id, strftime(t.event_date, '%m') AS month_no, strftime(t.event_date, '%B') AS month_name
FROM fact_accident f JOIN dim_time t ON f.time_key = t.time_key
"""


def weekday_profile(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Events and mean deaths per weekday, with a weekend label."""
    joined = (fact.select("time_key", "fatal_injuries")
              .join(time.select("time_key", "event_date"), "time_key"))
    grouped = (joined.groupBy(day_name("event_date").alias("day_name"),
                              day_no("event_date").alias("day_no"),
                              day_type("event_date").alias("day_type"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.sum(F.col("fatal_injuries").cast("long")).alias("_deaths")))
    return grouped.select("day_name", "day_no", "day_type", "events",
                          rounded_ratio(F.col("_deaths"), F.col("events")).alias("mean_deaths"))


WEEKDAY_PROFILE_SQL = """
SELECT strftime(t.event_date, '%A') AS day_name, CAST(dayofweek(t.event_date) + 1 AS INTEGER) AS day_no,
       CASE WHEN dayofweek(t.event_date) IN (0, 6) THEN 'Fim de Semana' ELSE 'Dia de Semana' END AS day_type,
       CAST(count(*) AS BIGINT) AS events,
       CAST((200 * sum(f.fatal_injuries) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS mean_deaths
FROM fact_accident f JOIN dim_time t ON f.time_key = t.time_key
GROUP BY 1, 2, 3
"""


def event_weather(fact: DataFrame, time: DataFrame, weather: DataFrame) -> DataFrame:
    """Per fact: year and weather class (IMC, VMC, else UNKNOWN; case-sensitive)."""
    joined = (fact.select("event_id", "time_key", "weather_key")
              .join(time.select("time_key", "event_date"), "time_key")
              .join(weather.select("weather_key", "weather_condition"), "weather_key"))
    return joined.select("event_id", F.year("event_date").alias("year"),
                         restrict_domain("weather_condition", ["IMC", "VMC", UNKNOWN], UNKNOWN)
                         .alias("weather"))


EVENT_WEATHER_SQL = """
SELECT f.event_id, CAST(year(t.event_date) AS INTEGER) AS year,
       CASE WHEN w.weather_condition IN ('IMC', 'VMC', 'UNKNOWN') THEN w.weather_condition
            ELSE 'UNKNOWN' END AS weather
FROM fact_accident f JOIN dim_time t ON f.time_key = t.time_key
JOIN dim_weather w ON f.weather_key = w.weather_key
"""


def category_risk(fact: DataFrame, aircraft: DataFrame, min_events: int = 50) -> DataFrame:
    """Known categories with more than ``min_events`` events, and mean lethality.

    The lethality is the mean of per-event percentages over events with at
    least one person recorded, rounded once at the end.
    """
    known = filter_known(aircraft.select("aircraft_key", "aircraft_category"), "aircraft_category")
    people = _people(fact)
    rate = F.try_divide(F.col("fatal_injuries").cast("double") * F.lit(100.0), people.cast("double"))
    grouped = (fact.select("aircraft_key", "fatal_injuries", people.alias("_people"),
                           F.when(people > 0, rate).alias("_rate"))
               .join(known, "aircraft_key")
               .groupBy(F.col("aircraft_category").alias("category"))
               .agg(F.count(F.lit(1)).alias("events"),
                    F.sum(F.col("fatal_injuries").cast("long")).alias("deaths"),
                    F.avg("_rate").alias("_mean")))
    return having_min_count(grouped, "events", min_events).select(
        _null_id(), "category", "events", "deaths", round_half_up(F.col("_mean")).alias("lethality_pct"))


CATEGORY_RISK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS event_id, a.aircraft_category AS category,
       CAST(count(*) AS BIGINT) AS events, CAST(sum(f.fatal_injuries) AS BIGINT) AS deaths,
       round(avg(CASE WHEN f.fatal_injuries + f.serious_injuries + f.minor_injuries + f.uninjured > 0
                      THEN f.fatal_injuries * 100.0
                           / (f.fatal_injuries + f.serious_injuries + f.minor_injuries + f.uninjured)
                 END)::DOUBLE, 2) AS lethality_pct
FROM fact_accident f JOIN dim_aircraft a ON f.aircraft_key = a.aircraft_key
WHERE a.aircraft_category IS NOT NULL AND a.aircraft_category <> 'UNKNOWN'
GROUP BY a.aircraft_category
HAVING count(*) > 50
"""


def top_purpose_events(fact: DataFrame, operation: DataFrame, time: DataFrame, k: int = 10) -> DataFrame:
    """Per fact in the ``k`` most frequent known purposes: year, weekday, purpose."""
    known = filter_known(operation.select("operation_key", "purpose_of_flight"), "purpose_of_flight")
    with_purpose = (fact.select("event_id", "operation_key", "time_key").join(known, "operation_key")
                    .withColumnRenamed("purpose_of_flight", "purpose"))
    kept = keep_top_groups(with_purpose, "purpose", k)
    return (kept.join(time.select("time_key", "event_date"), "time_key")
            .select("event_id", F.year("event_date").alias("year"),
                    day_name("event_date").alias("day_name"), "purpose"))


TOP_PURPOSE_EVENTS_SQL = """
WITH fo AS (
  SELECT f.event_id, f.time_key, o.purpose_of_flight AS purpose
  FROM fact_accident f JOIN dim_operation o ON f.operation_key = o.operation_key
  WHERE o.purpose_of_flight IS NOT NULL AND o.purpose_of_flight <> 'UNKNOWN'),
top AS (SELECT purpose FROM fo GROUP BY purpose ORDER BY count(*) DESC, purpose ASC LIMIT 10)
SELECT fo.event_id, CAST(year(t.event_date) AS INTEGER) AS year,
       strftime(t.event_date, '%A') AS day_name, fo.purpose
FROM fo JOIN top ON fo.purpose = top.purpose JOIN dim_time t ON fo.time_key = t.time_key
"""


def fatal_rows(silver: DataFrame) -> DataFrame:
    """Events with at least one death: id, date, aircraft, country, deaths, phase, weather."""
    return (silver.where(F.col("total_fatal_injuries") > 0)
            .select("event_id", "event_date", "make", "model", "country",
                    F.col("total_fatal_injuries").cast("int").alias("deaths"),
                    F.col("broad_phase_of_flight").alias("phase"),
                    F.col("weather_condition").alias("weather")))


def fatal_events(silver: DataFrame) -> DataFrame:
    """Events with at least one death, most deaths first (then by id)."""
    return fatal_rows(silver).orderBy(F.col("deaths").desc(), F.col("event_id").asc())


FATAL_EVENTS_SQL = """
SELECT event_id, event_date, make, model, country, CAST(total_fatal_injuries AS INTEGER) AS deaths,
       broad_phase_of_flight AS phase, weather_condition AS weather
FROM accident_events WHERE total_fatal_injuries > 0
ORDER BY deaths DESC, event_id ASC
"""


def maker_stats(silver: DataFrame, excluded: str = "Unknown") -> DataFrame:
    """Events, deaths and destroyed aircraft per maker, most events first."""
    return (filter_known(silver, "make", excluded)
            .groupBy("make")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(F.col("total_fatal_injuries").cast("long")).alias("deaths"),
                 F.count_if(F.col("aircraft_damage") == F.lit("Destroyed")).alias("destroyed"))
            .orderBy(F.col("events").desc(), F.col("make").asc()))


MAKER_STATS_SQL = """
SELECT make, CAST(count(*) AS BIGINT) AS events, CAST(sum(total_fatal_injuries) AS BIGINT) AS deaths,
       CAST(count(*) FILTER (WHERE aircraft_damage = 'Destroyed') AS BIGINT) AS destroyed
FROM accident_events WHERE make IS NOT NULL AND make <> 'Unknown'
GROUP BY make ORDER BY events DESC, make ASC
"""


# ---------------------------------------------------------------- runners


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


def run_event_map(spark: SparkSession, folder: str) -> DataFrame:
    return event_map(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_geography"),
                     _t(spark, folder, "dim_severity"), _t(spark, folder, "dim_time"),
                     _t(spark, folder, "dim_aircraft"))


def run_event_lethality(spark: SparkSession, folder: str) -> DataFrame:
    return event_lethality(_t(spark, folder, "fact_accident"))


def run_modern_events(spark: SparkSession, folder: str) -> DataFrame:
    return modern_events(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_time"))


def run_critical_phases(spark: SparkSession, folder: str) -> DataFrame:
    return critical_phases(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_phase"))


def run_top_makers(spark: SparkSession, folder: str) -> DataFrame:
    return top_makers(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_aircraft"))


def run_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_totals(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_time"))


def run_event_months(spark: SparkSession, folder: str) -> DataFrame:
    return event_months(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_time"))


def run_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_profile(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_time"))


def run_event_weather(spark: SparkSession, folder: str) -> DataFrame:
    return event_weather(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_time"),
                         _t(spark, folder, "dim_weather"))


def run_category_risk(spark: SparkSession, folder: str) -> DataFrame:
    return category_risk(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_aircraft"))


def run_top_purpose_events(spark: SparkSession, folder: str) -> DataFrame:
    return top_purpose_events(_t(spark, folder, "fact_accident"), _t(spark, folder, "dim_operation"),
                              _t(spark, folder, "dim_time"))


def run_fatal_events(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the fatal-events view over the folder's event table."""
    return register_view(fatal_events(_t(spark, folder, "accident_events")), "fatal_events")


def run_maker_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the per-maker view over the folder's event table."""
    return register_view(maker_stats(_t(spark, folder, "accident_events")), "maker_stats")
