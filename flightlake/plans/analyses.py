"""Exploratory analyses: the tables behind the charts of the clean and raw layers.

Functions named without a prefix read the clean event table (each row one
event, values compared exactly as stored). ``raw_*`` functions read the raw
extract as delivered: every record counts, repeats included; missing-value
tokens are left out and text is not trimmed or re-cased.

Each analysis has a DuckDB statement of the same result (``*_SQL``), written
independently of the Spark code, which the tests compare against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.functions.dates import decade, month_name, parse_date
from flightlake.functions.labels import map_labels
from flightlake.functions.numbers import coerce_double
from flightlake.functions.text import PROFILE_MISSING_TOKENS, UNICODE_WHITESPACE, null_missing
from flightlake.operators.aggregates import (
    box_stats, correlation_matrix, crosstab, linear_trend, mean_group_size, measure_totals, peak_flag,
    top_k,
    value_counts, with_share,
)
from flightlake.plans.schema import INJURY_COLUMNS, RAW_TABLE, SILVER_TABLE
from flightlake.sources import tables

CORRELATION_COLUMNS = ("year", "number_of_engines", *INJURY_COLUMNS)
SEVERITY_CLASSES = {"fatal": "Fatal", "non_fatal": "Non-Fatal"}
# Display labels of the known schedule codes; other codes keep their text.
SCHEDULE_LABELS = {"NSCH": "Não Regular (NSCH)", "SCHD": "Regular (SCHD)", "UNK": "Desconhecido"}


# ---------------------------------------------------------------- SQL helpers

_WS = UNICODE_WHITESPACE.replace("'", "''")
_MISSING = ", ".join("'" + t + "'" for t in PROFILE_MISSING_TOKENS)


def _sql_present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN ({_MISSING}))"


def _sql_date(col: str) -> str:
    return (f"CAST(coalesce(try_strptime({col}, '%Y-%m-%d'), try_strptime({col}, '%d-%m-%Y'), "
            f"try_strptime({col}, '%d/%m/%Y')) AS DATE)")


def _sql_number(col: str) -> str:
    t = f"trim({col}, '{_WS}')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


# ---------------------------------------------------------------- counts and shares


def counts_of(df: DataFrame, col: str) -> DataFrame:
    """Events per distinct value of ``col`` (all values, no limit)."""
    return value_counts(df, col, col)


def top_counts(df: DataFrame, col: Column | str, name: str, k: int, count_name: str = "events") -> DataFrame:
    """The ``k`` most frequent values; ties at the cut go to the smaller value."""
    return top_k(value_counts(df, col, name, count_name), count_name, name, k)


def phase_counts(silver: DataFrame) -> DataFrame:
    return counts_of(silver, "broad_phase_of_flight")


PHASE_COUNTS_SQL = """
SELECT broad_phase_of_flight, CAST(count(*) AS BIGINT) AS events FROM accident_events GROUP BY 1
"""


def purpose_counts(silver: DataFrame) -> DataFrame:
    return counts_of(silver, "purpose_of_flight")


PURPOSE_COUNTS_SQL = """
SELECT purpose_of_flight, CAST(count(*) AS BIGINT) AS events FROM accident_events GROUP BY 1
"""


def weather_shares(silver: DataFrame) -> DataFrame:
    """Events and share of all events per upper-cased weather condition."""
    counts = value_counts(silver, F.upper("weather_condition"), "weather")
    return with_share(counts, "events", base=silver)


WEATHER_SHARES_SQL = """
SELECT upper(weather_condition) AS weather, CAST(count(*) AS BIGINT) AS events,
       CAST((20000 * count(*) + (SELECT count(*) FROM accident_events))
            // (2 * (SELECT count(*) FROM accident_events)) AS DOUBLE) / 100.0 AS share_pct
FROM accident_events GROUP BY 1
"""


def schedule_counts(silver: DataFrame, labels: dict[str, str] = SCHEDULE_LABELS) -> DataFrame:
    """Events per schedule code, with display labels for the known codes."""
    return (counts_of(silver, "schedule")
            .select("schedule", map_labels("schedule", labels).alias("label"), "events"))


SCHEDULE_COUNTS_SQL = """
SELECT schedule,
       CASE schedule WHEN 'NSCH' THEN 'Não Regular (NSCH)' WHEN 'SCHD' THEN 'Regular (SCHD)'
                     WHEN 'UNK' THEN 'Desconhecido' ELSE schedule END AS label,
       CAST(count(*) AS BIGINT) AS events
FROM accident_events GROUP BY schedule
"""


def phase_risk_matrix(silver: DataFrame, k: int = 10) -> DataFrame:
    """Fatal and non-fatal events of the ``k`` most frequent phases, ranked.

    The top phases are chosen over all events, before the severity filter;
    a top phase without either severity still appears, with zeros.
    """
    ranked = top_counts(silver, "broad_phase_of_flight", "phase", k, "_n")
    cells = (silver.join(F.broadcast(ranked.select("phase").withColumnRenamed("phase", "broad_phase_of_flight")),
                         "broad_phase_of_flight", "left_semi")
             .groupBy(F.col("broad_phase_of_flight").alias("phase"))
             .agg(*[F.count_if(F.col("injury_severity") == F.lit(v)).alias(n)
                    for n, v in SEVERITY_CLASSES.items()]))
    # The window ranks at most k rows (a top-k result), so its single partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("_n").desc(), F.col("phase").asc()))
    return (ranked.join(cells, "phase", "left")
            .select("phase", rank.cast("int").alias("phase_rank"),
                    *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in SEVERITY_CLASSES]))


PHASE_RISK_MATRIX_SQL = """
WITH top AS (
  SELECT broad_phase_of_flight AS phase, count(*) AS n FROM accident_events
  GROUP BY 1 ORDER BY n DESC, phase ASC LIMIT 10)
SELECT top.phase, CAST(row_number() OVER (ORDER BY top.n DESC, top.phase ASC) AS INTEGER) AS phase_rank,
       CAST(count(*) FILTER (WHERE e.injury_severity = 'Fatal') AS BIGINT) AS fatal,
       CAST(count(*) FILTER (WHERE e.injury_severity = 'Non-Fatal') AS BIGINT) AS non_fatal
FROM top JOIN accident_events e ON e.broad_phase_of_flight = top.phase
GROUP BY top.phase, top.n
"""


def damage_ranking(silver: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` damage levels, each as a share of all events."""
    top = top_counts(silver, "aircraft_damage", "aircraft_damage", k)
    return with_share(top, "events", base=silver, name="pct_of_all")


DAMAGE_RANKING_SQL = """
SELECT aircraft_damage, CAST(count(*) AS BIGINT) AS events,
       CAST((20000 * count(*) + (SELECT count(*) FROM accident_events))
            // (2 * (SELECT count(*) FROM accident_events)) AS DOUBLE) / 100.0 AS pct_of_all
FROM accident_events GROUP BY 1 ORDER BY events DESC, aircraft_damage ASC LIMIT 5
"""


def shares_of_top(df: DataFrame, col: str, k: int, count_name: str = "events") -> DataFrame:
    """Top ``k`` values with their share among those ``k`` (pie charts)."""
    return with_share(top_counts(df, col, col, k, count_name), count_name)


def severity_shares(silver: DataFrame) -> DataFrame:
    return shares_of_top(silver, "injury_severity", 5)


def damage_shares(silver: DataFrame) -> DataFrame:
    return shares_of_top(silver, "aircraft_damage", 5)


def _shares_sql(col: str, table: str, count_name: str, where: str = "TRUE") -> str:
    return f"""
WITH t AS (SELECT {col}, count(*) AS n FROM {table} WHERE {where}
           GROUP BY 1 ORDER BY n DESC, {col} ASC LIMIT 5)
SELECT {col}, CAST(n AS BIGINT) AS {count_name},
       CAST((20000 * n + (SELECT sum(n) FROM t)) // (2 * (SELECT sum(n) FROM t)) AS DOUBLE) / 100.0
       AS share_pct
FROM t
"""


SEVERITY_SHARES_SQL = _shares_sql("injury_severity", "accident_events", "events")
DAMAGE_SHARES_SQL = _shares_sql("aircraft_damage", "accident_events", "events")


def people_totals(silver: DataFrame) -> DataFrame:
    """Total fatal, serious, minor and uninjured people over all events."""
    return measure_totals(silver, INJURY_COLUMNS)


PEOPLE_TOTALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS measure, CAST(coalesce(sum({c}), 0) AS BIGINT) AS total FROM accident_events"
    for c in INJURY_COLUMNS)


def _top_sql(expr: str, name: str, k: int, table: str = "accident_events", count_name: str = "events",
             where: str = "TRUE") -> str:
    return (f"SELECT {expr} AS {name}, CAST(count(*) AS BIGINT) AS {count_name} FROM {table} "
            f"WHERE {where} GROUP BY 1 ORDER BY {count_name} DESC, {name} ASC LIMIT {k}")


def top_countries(silver: DataFrame) -> DataFrame:
    return top_counts(silver, "country", "country", 15)


TOP_COUNTRIES_SQL = _top_sql("country", "country", 15)


def top_makes(silver: DataFrame) -> DataFrame:
    """Fifteen most frequent makers, case folded (surrounding spaces still count)."""
    return top_counts(silver, F.upper("make"), "make", 15)


TOP_MAKES_SQL = _top_sql("upper(make)", "make", 15)


def top_models(silver: DataFrame) -> DataFrame:
    return top_counts(silver, F.upper("model"), "model", 15)


TOP_MODELS_SQL = _top_sql("upper(model)", "model", 15)


def category_counts(silver: DataFrame) -> DataFrame:
    return top_counts(silver, "aircraft_category", "aircraft_category", 10)


CATEGORY_COUNTS_SQL = _top_sql("aircraft_category", "aircraft_category", 10)


def engine_type_counts(silver: DataFrame) -> DataFrame:
    return top_counts(silver, "engine_type", "engine_type", 5)


ENGINE_TYPE_COUNTS_SQL = _top_sql("engine_type", "engine_type", 5)


def engine_number_counts(silver: DataFrame) -> DataFrame:
    """Events per number of engines, the number shown as text."""
    return value_counts(silver, F.col("number_of_engines").cast("string"), "engines")


ENGINE_NUMBER_COUNTS_SQL = """
SELECT CAST(number_of_engines AS VARCHAR) AS engines, CAST(count(*) AS BIGINT) AS events
FROM accident_events GROUP BY 1
"""


def amateur_shares(silver: DataFrame) -> DataFrame:
    """Amateur-built against factory-built: counts and shares of all events."""
    return with_share(value_counts(silver, "amateur_built", "amateur_built"), "events", base=silver)


AMATEUR_SHARES_SQL = """
SELECT amateur_built, CAST(count(*) AS BIGINT) AS events,
       CAST((20000 * count(*) + (SELECT count(*) FROM accident_events))
            // (2 * (SELECT count(*) FROM accident_events)) AS DOUBLE) / 100.0 AS share_pct
FROM accident_events GROUP BY 1
"""


# ---------------------------------------------------------------- time


def events_per_year(silver: DataFrame) -> DataFrame:
    """Events per observed calendar year; undated events are left out."""
    dated = silver.where(F.col("event_date").isNotNull())
    return value_counts(dated, F.year("event_date"), "year")


EVENTS_PER_YEAR_SQL = """
SELECT CAST(year(event_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS events
FROM accident_events WHERE event_date IS NOT NULL GROUP BY 1
"""


def trend_over(per_year: DataFrame, count_name: str = "events") -> DataFrame:
    """Least-squares line through (year, count) pairs, with fitted values and direction."""
    return linear_trend(per_year, "year", count_name).select(
        "year", count_name, "fitted", "slope", "intercept", "direction")


def yearly_trend(silver: DataFrame, since: int | None = None) -> DataFrame:
    """Least-squares line through events per observed year (gaps not zero-filled)."""
    per_year = events_per_year(silver)
    if since is not None:
        per_year = per_year.where(F.col("year") >= F.lit(since))
    return trend_over(per_year)


def modern_trend(silver: DataFrame, since: int = 1982) -> DataFrame:
    return yearly_trend(silver, since)


def _trend_sql(where: str, dates: str = "(SELECT event_date AS d FROM accident_events)",
               count_name: str = "events") -> str:
    return f"""
WITH y AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS {count_name}
           FROM {dates} WHERE d IS NOT NULL GROUP BY 1),
k AS (SELECT * FROM y WHERE {where}),
fit AS (SELECT regr_slope({count_name}, year) AS slope, regr_intercept({count_name}, year) AS intercept FROM k)
SELECT year, {count_name},
       CASE WHEN isnan(slope) THEN NULL ELSE slope * year + intercept END AS fitted,
       CASE WHEN isnan(slope) THEN NULL ELSE slope END AS slope,
       CASE WHEN isnan(slope) THEN NULL ELSE intercept END AS intercept,
       CASE WHEN slope IS NULL OR isnan(slope) THEN NULL WHEN slope < 0 THEN 'falling' ELSE 'rising' END
       AS direction
FROM k, fit
"""


YEARLY_TREND_SQL = _trend_sql("TRUE")
MODERN_TREND_SQL = _trend_sql("year >= 1982")


def severity_by_year(silver: DataFrame) -> DataFrame:
    """Fatal and non-fatal event counts per year, side by side."""
    dated = silver.where(F.col("event_date").isNotNull()).withColumn("year", F.year("event_date"))
    return crosstab(dated, "year", "injury_severity", SEVERITY_CLASSES)


SEVERITY_BY_YEAR_SQL = """
SELECT CAST(year(event_date) AS INTEGER) AS year,
       CAST(count(*) FILTER (WHERE injury_severity = 'Fatal') AS BIGINT) AS fatal,
       CAST(count(*) FILTER (WHERE injury_severity = 'Non-Fatal') AS BIGINT) AS non_fatal
FROM accident_events
WHERE event_date IS NOT NULL AND injury_severity IN ('Fatal', 'Non-Fatal')
GROUP BY 1
"""


def month_distribution(dated: DataFrame, count_name: str = "events") -> DataFrame:
    """Rows per calendar month of ``event_date``, flagging the peak month."""
    counts = value_counts(dated.where(F.col("event_date").isNotNull()), F.month("event_date"),
                          "month", count_name)
    return peak_flag(counts, "month", count_name)


def _month_distribution_sql(table: str, date: str, count_name: str, where: str = "TRUE") -> str:
    return f"""
WITH m AS (SELECT CAST(month({date}) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS {count_name}
           FROM {table} WHERE {date} IS NOT NULL AND {where} GROUP BY 1),
p AS (SELECT month FROM m ORDER BY {count_name} DESC, month ASC LIMIT 1)
SELECT m.month, m.{count_name}, m.month = (SELECT month FROM p) AS is_peak FROM m
"""


MONTH_DISTRIBUTION_SQL = _month_distribution_sql("accident_events", "event_date", "events")


def monthly_variability(dated: DataFrame) -> DataFrame:
    """Box statistics per calendar month over that month's yearly counts.

    Months absent in a year are skipped, not zero. ``overall_mean`` is the
    mean of all observed (year, month) counts.
    """
    per_month = (dated.where(F.col("event_date").isNotNull())
                 .groupBy(F.year("event_date").alias("year"), F.month("event_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("events")))
    return box_stats(per_month, "month", "events").withColumn(
        "overall_mean", mean_group_size(per_month, "events"))


def _variability_sql(table: str, date: str, where: str = "TRUE") -> str:
    return f"""
WITH ym AS (SELECT year({date}) AS y, CAST(month({date}) AS INTEGER) AS month, count(*) AS c
            FROM {table} WHERE {date} IS NOT NULL AND {where} GROUP BY 1, 2),
s AS (SELECT month, count(*) AS n_years,
             quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.5) AS median,
             quantile_cont(c, 0.75) AS q3, avg(c) AS mean
      FROM ym GROUP BY month),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT f.month, CAST(f.n_years AS BIGINT) AS n_years, CAST(f.q1 AS DOUBLE) AS q1,
       CAST(f.median AS DOUBLE) AS median, CAST(f.q3 AS DOUBLE) AS q3, CAST(f.mean AS DOUBLE) AS mean,
       CAST(f.iqr AS DOUBLE) AS iqr,
       CAST(least(min(ym.c) FILTER (WHERE ym.c >= f.lo), f.q1) AS DOUBLE) AS whisker_low,
       CAST(greatest(max(ym.c) FILTER (WHERE ym.c <= f.hi), f.q3) AS DOUBLE) AS whisker_high,
       CAST(count(*) FILTER (WHERE ym.c < f.lo OR ym.c > f.hi) AS BIGINT) AS outliers,
       CAST((SELECT avg(c) FROM ym) AS DOUBLE) AS overall_mean
FROM f JOIN ym ON ym.month = f.month
GROUP BY f.month, f.n_years, f.q1, f.median, f.q3, f.mean, f.iqr, f.lo, f.hi
"""


MONTHLY_VARIABILITY_SQL = _variability_sql("accident_events", "event_date")


def event_calendar(silver: DataFrame) -> DataFrame:
    """Per event: year, month, month name and decade of its date (null when undated)."""
    d = F.col("event_date")
    return silver.select("event_id", F.year(d).alias("year"), F.month(d).alias("month"),
                         month_name(d).alias("month_name"), decade(d).alias("decade"))


EVENT_CALENDAR_SQL = """
SELECT event_id, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       strftime(event_date, '%B') AS month_name, CAST(floor(year(event_date) / 10) * 10 AS INTEGER) AS decade
FROM accident_events
"""


def countries_by_decade(silver: DataFrame, k: int = 5, count_name: str = "events") -> DataFrame:
    """Events per decade for the ``k`` most frequent countries, zero-filled.

    The top countries are chosen over all events. Each decade with at least
    one dated top-country event gets one row per top country. Per decade the
    counts are gathered into a map of at most ``k`` entries, so the zero-fill
    needs no cross join.
    """
    top = top_counts(silver, "country", "country", k).select("country")
    names = top.agg(F.collect_list("country")).scalar()
    dated = (silver.where(F.col("event_date").isNotNull())
             .join(F.broadcast(top), "country", "left_semi")
             .withColumn("decade", decade("event_date")))
    per_decade = (dated.groupBy("decade", "country").agg(F.count(F.lit(1)).alias("_n"))
                  .groupBy("decade")
                  .agg(F.map_from_entries(F.collect_list(F.struct("country", "_n"))).alias("_m")))
    return (per_decade.select("decade", F.explode(names).alias("country"), "_m")
            .select("decade", "country",
                    F.coalesce(F.col("_m")[F.col("country")], F.lit(0)).cast("bigint").alias(count_name)))


COUNTRIES_BY_DECADE_SQL = """
WITH top AS (SELECT country FROM accident_events GROUP BY 1 ORDER BY count(*) DESC, country ASC LIMIT 5),
d AS (SELECT CAST(floor(year(event_date) / 10) * 10 AS INTEGER) AS decade, e.country
      FROM accident_events e JOIN top ON e.country = top.country WHERE event_date IS NOT NULL),
decades AS (SELECT DISTINCT decade FROM d)
SELECT decades.decade, top.country,
       CAST((SELECT count(*) FROM d WHERE d.decade = decades.decade AND d.country = top.country) AS BIGINT)
       AS events
FROM decades, top
"""


def silver_correlation(silver: DataFrame) -> DataFrame:
    """Pearson correlation of year, engines and the four injury counts."""
    cols = silver.select(F.year("event_date").alias("year"), "number_of_engines", *INJURY_COLUMNS)
    return correlation_matrix(cols, CORRELATION_COLUMNS)


def _correlation_sql(source: str) -> str:
    cols = CORRELATION_COLUMNS
    cells = []
    for a in cols:
        for b in cols:
            if a == b:
                v = f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                v = (f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
                     f"THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")
            cells.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({v} AS DOUBLE) AS corr FROM k")
    return f"WITH k AS ({source})\n" + "\nUNION ALL\n".join(cells)


SILVER_CORRELATION_SQL = _correlation_sql(
    "SELECT CAST(year(event_date) AS DOUBLE) AS year, CAST(number_of_engines AS DOUBLE) AS number_of_engines, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in INJURY_COLUMNS)
    + " FROM accident_events WHERE event_date IS NOT NULL")


# ---------------------------------------------------------------- raw layer


def present(raw: DataFrame, col: str) -> Column:
    """The raw value, or null when it is a missing-value token."""
    return null_missing(F.col(col), PROFILE_MISSING_TOKENS)


def raw_dated(raw: DataFrame) -> DataFrame:
    """Raw records with their event date parsed (null when missing or unparseable)."""
    return raw.select(parse_date(present(raw, "event_date")).alias("event_date"))


def raw_events_per_year(raw: DataFrame) -> DataFrame:
    dated = raw_dated(raw).where(F.col("event_date").isNotNull())
    return value_counts(dated, F.year("event_date"), "year", "records")


RAW_EVENTS_PER_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS records
FROM (SELECT CASE WHEN {_sql_present('event_date')} THEN {_sql_date('event_date')} END AS d
      FROM accident_extract) WHERE d IS NOT NULL GROUP BY 1
"""


def raw_top(raw: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent raw texts of ``col``, missing tokens left out."""
    values = raw.select(present(raw, col).alias(col)).where(F.col(col).isNotNull())
    return top_counts(values, col, col, k, "records")


def raw_top_makes(raw: DataFrame) -> DataFrame:
    return raw_top(raw, "make", 15)


def raw_top_countries(raw: DataFrame) -> DataFrame:
    return raw_top(raw, "country", 15)


RAW_TOP_MAKES_SQL = _top_sql("make", "make", 15, "accident_extract", "records", _sql_present("make"))
RAW_TOP_COUNTRIES_SQL = _top_sql("country", "country", 15, "accident_extract", "records",
                                 _sql_present("country"))


def raw_severity_shares(raw: DataFrame) -> DataFrame:
    """Top five raw severity texts (qualifiers kept), shares among those five."""
    values = raw.select(present(raw, "injury_severity").alias("injury_severity")).where(
        F.col("injury_severity").isNotNull())
    return shares_of_top(values, "injury_severity", 5, "records")


RAW_SEVERITY_SHARES_SQL = _shares_sql("injury_severity", "accident_extract", "records",
                                      _sql_present("injury_severity"))


def raw_people_totals(raw: DataFrame) -> DataFrame:
    """Raw totals of the four injury counts over plain numbers, every record counted."""
    nums = raw.select(*[coerce_double(present(raw, c)).alias(c) for c in INJURY_COLUMNS])
    return measure_totals(nums, INJURY_COLUMNS, total_type="double")


RAW_PEOPLE_TOTALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS measure, CAST(coalesce(sum({_sql_number(c)}), 0) AS DOUBLE) AS total "
    f"FROM accident_extract" for c in INJURY_COLUMNS)


def raw_month_distribution(raw: DataFrame) -> DataFrame:
    return month_distribution(raw_dated(raw), "records")


RAW_MONTH_DISTRIBUTION_SQL = _month_distribution_sql(
    f"(SELECT {_sql_date('event_date')} AS d FROM accident_extract WHERE {_sql_present('event_date')})",
    "d", "records")


def raw_monthly_variability(raw: DataFrame) -> DataFrame:
    return monthly_variability(raw_dated(raw))


RAW_MONTHLY_VARIABILITY_SQL = _variability_sql(
    f"(SELECT {_sql_date('event_date')} AS d FROM accident_extract WHERE {_sql_present('event_date')})",
    "d")


def raw_correlation(raw: DataFrame) -> DataFrame:
    """The six-column correlation over raw records where all six values parse."""
    cols = raw.select(F.year(parse_date(present(raw, "event_date"))).alias("year"),
                      *[coerce_double(present(raw, c)).alias(c)
                        for c in ("number_of_engines", *INJURY_COLUMNS)])
    return correlation_matrix(cols, CORRELATION_COLUMNS)


RAW_CORRELATION_SQL = _correlation_sql(
    "SELECT * FROM (SELECT CAST(year(CASE WHEN " + _sql_present("event_date") + " THEN "
    + _sql_date("event_date") + " END) AS DOUBLE) AS year, "
    + ", ".join(f"CASE WHEN {_sql_present(c)} THEN {_sql_number(c)} END AS {c}"
                for c in ("number_of_engines", *INJURY_COLUMNS))
    + " FROM accident_extract) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in CORRELATION_COLUMNS))


# ---------------------------------------------------------------- runners


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, SILVER_TABLE)


def _raw(spark: SparkSession, folder: str, cols: Sequence[str]) -> DataFrame:
    return tables.read_table(spark, folder, RAW_TABLE, cols)


def run_phase_counts(spark: SparkSession, folder: str) -> DataFrame:
    return phase_counts(_silver(spark, folder))


def run_purpose_counts(spark: SparkSession, folder: str) -> DataFrame:
    return purpose_counts(_silver(spark, folder))


def run_weather_shares(spark: SparkSession, folder: str) -> DataFrame:
    return weather_shares(_silver(spark, folder))


def run_schedule_counts(spark: SparkSession, folder: str) -> DataFrame:
    return schedule_counts(_silver(spark, folder))


def run_phase_risk_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return phase_risk_matrix(_silver(spark, folder))


def run_damage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return damage_ranking(_silver(spark, folder))


def run_severity_shares(spark: SparkSession, folder: str) -> DataFrame:
    return severity_shares(_silver(spark, folder))


def run_damage_shares(spark: SparkSession, folder: str) -> DataFrame:
    return damage_shares(_silver(spark, folder))


def run_people_totals(spark: SparkSession, folder: str) -> DataFrame:
    return people_totals(_silver(spark, folder))


def run_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return top_countries(_silver(spark, folder))


def run_top_makes(spark: SparkSession, folder: str) -> DataFrame:
    return top_makes(_silver(spark, folder))


def run_top_models(spark: SparkSession, folder: str) -> DataFrame:
    return top_models(_silver(spark, folder))


def run_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return category_counts(_silver(spark, folder))


def run_engine_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return engine_type_counts(_silver(spark, folder))


def run_engine_number_counts(spark: SparkSession, folder: str) -> DataFrame:
    return engine_number_counts(_silver(spark, folder))


def run_amateur_shares(spark: SparkSession, folder: str) -> DataFrame:
    return amateur_shares(_silver(spark, folder))


def run_events_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return events_per_year(_silver(spark, folder))


def run_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_trend(_silver(spark, folder))


def run_modern_trend(spark: SparkSession, folder: str) -> DataFrame:
    return modern_trend(_silver(spark, folder))


def run_severity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return severity_by_year(_silver(spark, folder))


def run_month_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return month_distribution(_silver(spark, folder))


def run_monthly_variability(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_variability(_silver(spark, folder))


def run_event_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return event_calendar(_silver(spark, folder))


def run_countries_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return countries_by_decade(_silver(spark, folder))


def run_silver_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return silver_correlation(_silver(spark, folder))


def run_raw_events_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return raw_events_per_year(_raw(spark, folder, ["event_date"]))


def run_raw_top_makes(spark: SparkSession, folder: str) -> DataFrame:
    return raw_top_makes(_raw(spark, folder, ["make"]))


def run_raw_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return raw_top_countries(_raw(spark, folder, ["country"]))


def run_raw_severity_shares(spark: SparkSession, folder: str) -> DataFrame:
    return raw_severity_shares(_raw(spark, folder, ["injury_severity"]))


def run_raw_people_totals(spark: SparkSession, folder: str) -> DataFrame:
    return raw_people_totals(_raw(spark, folder, INJURY_COLUMNS))


def run_raw_month_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return raw_month_distribution(_raw(spark, folder, ["event_date"]))


def run_raw_monthly_variability(spark: SparkSession, folder: str) -> DataFrame:
    return raw_monthly_variability(_raw(spark, folder, ["event_date"]))


def run_raw_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return raw_correlation(_raw(spark, folder, ["event_date", "number_of_engines", *INJURY_COLUMNS]))
