"""Raw-layer versions of the exploratory analyses, to compare with the clean table.

They read the extract as delivered: every record counts (exact repeats and
later versions included), missing-value tokens drop out, text is neither
trimmed nor re-cased, and counts are ``records``. Set side by side with the
clean-table analyses they show what cleaning changed: case variants that
merge, padded values, missing values that became ``UNKNOWN`` or 0, and
records that collapse into one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions.dates import parse_date
from flightlake.functions.numbers import coerce_double
from flightlake.operators.aggregates import value_counts, with_share
from flightlake.plans.analyses import (
    _shares_sql, _sql_date, _sql_number, _sql_present, _top_sql, _trend_sql, countries_by_decade,
    present, raw_events_per_year, shares_of_top, top_counts, trend_over,
)
from flightlake.plans.schema import RAW_TABLE
from flightlake.sources import tables


def raw_values(raw: DataFrame, col: str) -> DataFrame:
    """The delivered, non-missing values of one column."""
    return raw.select(present(raw, col).alias(col)).where(F.col(col).isNotNull())


def raw_counts(raw: DataFrame, col: str) -> DataFrame:
    """Records per delivered value of ``col`` (all values)."""
    return value_counts(raw_values(raw, col), col, col, "records")


def _counts_sql(col: str) -> str:
    return (f"SELECT {col}, CAST(count(*) AS BIGINT) AS records FROM accident_extract "
            f"WHERE {_sql_present(col)} GROUP BY 1")


def raw_phase_counts(raw: DataFrame) -> DataFrame:
    return raw_counts(raw, "broad_phase_of_flight")


RAW_PHASE_COUNTS_SQL = _counts_sql("broad_phase_of_flight")


def raw_purpose_counts(raw: DataFrame) -> DataFrame:
    return raw_counts(raw, "purpose_of_flight")


RAW_PURPOSE_COUNTS_SQL = _counts_sql("purpose_of_flight")


def raw_category_counts(raw: DataFrame) -> DataFrame:
    """All delivered aircraft categories (the clean table keeps the top ten)."""
    return raw_counts(raw, "aircraft_category")


RAW_CATEGORY_COUNTS_SQL = _counts_sql("aircraft_category")


def raw_engine_type_counts(raw: DataFrame) -> DataFrame:
    """All delivered engine types (the clean table keeps the top five)."""
    return raw_counts(raw, "engine_type")


RAW_ENGINE_TYPE_COUNTS_SQL = _counts_sql("engine_type")


def raw_schedule_counts(raw: DataFrame) -> DataFrame:
    """Records per delivered schedule code, without display labels."""
    return raw_counts(raw, "schedule")


RAW_SCHEDULE_COUNTS_SQL = _counts_sql("schedule")


def raw_top_models(raw: DataFrame) -> DataFrame:
    """Fifteen most frequent delivered model texts, not case folded."""
    return top_counts(raw_values(raw, "model"), "model", "model", 15, "records")


RAW_TOP_MODELS_SQL = _top_sql("model", "model", 15, "accident_extract", "records", _sql_present("model"))


def raw_damage_ranking(raw: DataFrame) -> DataFrame:
    """Five most frequent delivered damage texts."""
    return top_counts(raw_values(raw, "aircraft_damage"), "aircraft_damage", "aircraft_damage", 5, "records")


RAW_DAMAGE_RANKING_SQL = _top_sql("aircraft_damage", "aircraft_damage", 5, "accident_extract", "records",
                                  _sql_present("aircraft_damage"))


def raw_damage_shares(raw: DataFrame) -> DataFrame:
    """Five most frequent delivered damage texts, shares among those five."""
    return shares_of_top(raw_values(raw, "aircraft_damage"), "aircraft_damage", 5, "records")


RAW_DAMAGE_SHARES_SQL = _shares_sql("aircraft_damage", "accident_extract", "records",
                                    _sql_present("aircraft_damage"))


def shares_of_present(raw: DataFrame, col: str) -> DataFrame:
    """Records and share of records with a value, per delivered value of ``col``."""
    values = raw_values(raw, col)
    return with_share(value_counts(values, col, col, "records"), "records", base=values)


def _present_shares_sql(col: str) -> str:
    total = f"(SELECT count(*) FROM accident_extract WHERE {_sql_present(col)})"
    return (f"SELECT {col}, CAST(count(*) AS BIGINT) AS records, "
            f"CAST((20000 * count(*) + {total}) // (2 * {total}) AS DOUBLE) / 100.0 AS share_pct "
            f"FROM accident_extract WHERE {_sql_present(col)} GROUP BY 1")


def raw_weather_shares(raw: DataFrame) -> DataFrame:
    """Delivered weather texts as they are (``vmc`` and ``VMC`` apart), with shares."""
    return shares_of_present(raw, "weather_condition")


RAW_WEATHER_SHARES_SQL = _present_shares_sql("weather_condition")


def raw_amateur_shares(raw: DataFrame) -> DataFrame:
    """Delivered amateur-built texts (``Yes``, ``Y``, `` yes``, ...), with shares."""
    return shares_of_present(raw, "amateur_built")


RAW_AMATEUR_SHARES_SQL = _present_shares_sql("amateur_built")


def raw_engine_number_counts(raw: DataFrame) -> DataFrame:
    """Records per engine count read as a plain number; unparseable counts drop out."""
    engines = raw.select(coerce_double(present(raw, "number_of_engines")).alias("engines"))
    return value_counts(engines.where(F.col("engines").isNotNull()), "engines", "engines", "records")


RAW_ENGINE_NUMBER_COUNTS_SQL = (
    f"SELECT e AS engines, CAST(count(*) AS BIGINT) AS records FROM "
    f"(SELECT CASE WHEN {_sql_present('number_of_engines')} THEN {_sql_number('number_of_engines')} END AS e "
    f"FROM accident_extract) WHERE e IS NOT NULL GROUP BY 1")


def raw_yearly_trend(raw: DataFrame) -> DataFrame:
    """Least-squares trend through records per observed year of the raw extract."""
    return trend_over(raw_events_per_year(raw), "records")


_RAW_DATES = (f"(SELECT CASE WHEN {_sql_present('event_date')} THEN {_sql_date('event_date')} END AS d "
              f"FROM accident_extract)")
RAW_YEARLY_TREND_SQL = _trend_sql("TRUE", _RAW_DATES, "records")


def raw_countries_by_decade(raw: DataFrame, k: int = 5) -> DataFrame:
    """Records per decade for the ``k`` most frequent delivered country texts, zero-filled."""
    cols = raw.select(present(raw, "country").alias("country"),
                      parse_date(present(raw, "event_date")).alias("event_date"))
    return countries_by_decade(cols.where(F.col("country").isNotNull()), k, "records")


RAW_COUNTRIES_BY_DECADE_SQL = f"""
WITH r AS (SELECT country, CASE WHEN {_sql_present('event_date')} THEN {_sql_date('event_date')} END AS d
           FROM accident_extract WHERE {_sql_present('country')}),
top AS (SELECT country FROM r GROUP BY 1 ORDER BY count(*) DESC, country ASC LIMIT 5),
x AS (SELECT CAST(floor(year(d) / 10) * 10 AS INTEGER) AS decade, r.country
      FROM r JOIN top ON r.country = top.country WHERE d IS NOT NULL),
decades AS (SELECT DISTINCT decade FROM x)
SELECT decades.decade, top.country,
       CAST((SELECT count(*) FROM x WHERE x.decade = decades.decade AND x.country = top.country) AS BIGINT)
       AS records
FROM decades, top
"""


# ---------------------------------------------------------------- runners


def _raw(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return tables.read_table(spark, folder, RAW_TABLE, list(cols))


def run_raw_phase_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_phase_counts(_raw(spark, folder, "broad_phase_of_flight"))


def run_raw_purpose_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_purpose_counts(_raw(spark, folder, "purpose_of_flight"))


def run_raw_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_category_counts(_raw(spark, folder, "aircraft_category"))


def run_raw_engine_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_engine_type_counts(_raw(spark, folder, "engine_type"))


def run_raw_schedule_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_schedule_counts(_raw(spark, folder, "schedule"))


def run_raw_top_models(spark: SparkSession, folder: str) -> DataFrame:
    return raw_top_models(_raw(spark, folder, "model"))


def run_raw_damage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return raw_damage_ranking(_raw(spark, folder, "aircraft_damage"))


def run_raw_damage_shares(spark: SparkSession, folder: str) -> DataFrame:
    return raw_damage_shares(_raw(spark, folder, "aircraft_damage"))


def run_raw_weather_shares(spark: SparkSession, folder: str) -> DataFrame:
    return raw_weather_shares(_raw(spark, folder, "weather_condition"))


def run_raw_amateur_shares(spark: SparkSession, folder: str) -> DataFrame:
    return raw_amateur_shares(_raw(spark, folder, "amateur_built"))


def run_raw_engine_number_counts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_engine_number_counts(_raw(spark, folder, "number_of_engines"))


def run_raw_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return raw_yearly_trend(_raw(spark, folder, "event_date"))


def run_raw_countries_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return raw_countries_by_decade(_raw(spark, folder, "country", "event_date"))
