"""Stored totals per maker, kept current from each delivery's new events alone."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.plans.cleaning import CLEAN_FIELDS_SQL, raw_to_silver
from flightlake.plans.reports import maker_stats
from flightlake.plans.schema import RAW_TABLE, SILVER_TABLE
from flightlake.sources import tables

COUNTS_SCHEMA = "make string, events bigint, deaths bigint, destroyed bigint"


def _counts_path(totals_path: str, delivery: str) -> str:
    return os.path.join(totals_path, f"delivery={delivery}")


def start_totals(spark: SparkSession, silver_path: str, totals_path: str, view: str) -> None:
    """Count the stored events once, and create the catalog view ``view`` of all totals.

    The view is kept by the catalog, so later sessions read it by name. It adds up one small set
    of counts per delivery.
    """
    tables.overwrite(maker_stats(spark.read.parquet(silver_path)), _counts_path(totals_path, "first_load"))
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT make, sum(events) AS events, sum(deaths) AS deaths, "
              f"sum(destroyed) AS destroyed FROM parquet.`{totals_path}` GROUP BY make")


def add_delivery(spark: SparkSession, silver_path: str, totals_path: str, raw: DataFrame, delivery: str) -> DataFrame:
    """Load a delivery's new events into the clean table and the totals; return its own counts.

    The new events are stored before anything else changes. A rerun after a stop takes them from
    there, replaces the delivery's counts and appends only what the clean table still lacks, so no
    event counts twice. ``delivery`` names the delivery: a name is loaded once. The same records
    under another name bring no new events.
    """
    stored = spark.read.parquet(silver_path)
    new_path = os.path.join(totals_path + "_new_events", delivery)
    if not tables.exists(spark, os.path.join(new_path, "_SUCCESS")):
        new = raw_to_silver(raw).join(stored.select("event_id"), "event_id", "left_anti")
        tables.overwrite(tables.conform(new, stored.schema), new_path)
    new = spark.read.schema(stored.schema).parquet(new_path)
    tables.overwrite(maker_stats(new), _counts_path(totals_path, delivery))
    tables.append(new.join(stored.select("event_id"), "event_id", "left_anti").select(stored.columns), silver_path)
    return spark.read.schema(COUNTS_SCHEMA).parquet(_counts_path(totals_path, delivery))


def run_maker_stats_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Start the totals from the folder's events, deliver its extract, and read the stored totals."""
    root = tables.shared_work_dir(spark)
    silver_path, totals_path = os.path.join(root, "silver"), os.path.join(root, "maker_totals")
    tables.overwrite(tables.read_table(spark, folder, SILVER_TABLE), silver_path)
    tables.create_namespace(spark, "flightlake", os.path.join(root, "flightlake.db"))
    start_totals(spark, silver_path, totals_path, "flightlake.maker_totals")
    added = add_delivery(spark, silver_path, totals_path, tables.read_table(spark, folder, RAW_TABLE), "extract")
    return (spark.table("flightlake.maker_totals").join(added.select("make", F.col("events").alias("new_events")), "make", "left")
            .select("make", "events", "deaths", "destroyed", F.coalesce("new_events", F.lit(0)).alias("new_events")))


MAKER_STATS_UPKEEP_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_FIELDS_SQL}) QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_no) = 1),
m AS (SELECT make, total_fatal_injuries, aircraft_damage, 0 AS new FROM accident_events
      UNION ALL SELECT make, total_fatal_injuries, aircraft_damage, 1 FROM c
      WHERE NOT EXISTS (SELECT 1 FROM accident_events e WHERE e.event_id = c.event_id))
SELECT make, CAST(count(*) AS BIGINT) AS events, CAST(sum(total_fatal_injuries) AS BIGINT) AS deaths,
       CAST(count(*) FILTER (WHERE aircraft_damage = 'Destroyed') AS BIGINT) AS destroyed, CAST(sum(new) AS BIGINT) AS new_events
FROM m WHERE make IS NOT NULL AND make <> 'Unknown' GROUP BY make
"""
