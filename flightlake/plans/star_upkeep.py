"""Keeping a stored star: adding new events without a rebuild, and repairing broken constraints."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.relational import lookup_key, number_rows
from flightlake.plans.schema import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, SILVER_TABLE, STAR_TABLES
from flightlake.plans.star import build_dimensions, build_fact, read_star, rejected_events
from flightlake.sources import tables

KEPT, MISSING_DIMENSION, REPEATED_EVENT = "kept", "missing_dimension", "repeated_event"


def distinct_dimension(dim: DataFrame, key: str) -> DataFrame:
    """One row per set of attributes (null equals null), under the smallest of its keys."""
    attrs = [c for c in dim.columns if c != key]
    return dim.groupBy(*attrs).agg(F.min(key).alias(key)).select(dim.columns)


def _highest_keys(star: dict[str, DataFrame]) -> dict[str, int]:
    """The largest value in use of each surrogate key, in its dimension or in the fact."""
    keys = [key for key, _ in DIMENSIONS.values()]
    used = [star[FACT_TABLE].agg(*[F.max(k).alias(k) for k in ("accident_key", *keys)]).first().asDict()]
    highest = star["dim_time"].agg(F.lit(0).alias("_"), *[
        star[name].agg(F.max(key)).scalar().alias(key) for name, (key, _) in DIMENSIONS.items()])
    used.append(highest.first().asDict())
    return {k: max(u.get(k) or 0 for u in used) for k in ("accident_key", *keys)}


def merge_into_star(spark: SparkSession, paths: dict[str, str], silver: DataFrame) -> DataFrame:
    """Add the dated events of ``silver`` that the stored star lacks; return the added facts.

    ``paths`` names the folder of each star table and of ``rejects``, which receives the undated
    events not yet in it. Only appends happen, so stored rows and keys stay. An event whose
    attributes are stored gets the smallest of their keys. Other sets of attributes get new
    keys above every one in use, even one that only a fact without its dimension row holds.

    Dimension rows are appended before the facts, and only what is absent is appended. So a rerun
    after a stop finds the rows already there and adds nothing twice.
    """
    stored = {name: spark.read.parquet(paths[name]) for name in STAR_TABLES}
    highest = _highest_keys(stored)
    new = silver.where(F.col("event_date").isNotNull()).join(stored[FACT_TABLE].select("event_id"), "event_id", "left_anti")
    events = number_rows(new, ["source_row", "event_id"], "accident_key")

    def add_dimension(name: str) -> None:
        key, attrs = DIMENSIONS[name]
        known = distinct_dimension(stored[name], key).withColumnRenamed(key, "_known")
        found = lookup_key(build_dimensions(events)[name], known, attrs, "_known")
        added = found.where(F.col("_known").isNull()).withColumn(key, F.col(key) + highest[key])
        tables.append(tables.conform(added, stored[name].schema), paths[name])

    def add_rejects() -> None:
        rejects = rejected_events(silver)
        if tables.exists(spark, paths["rejects"]):
            rejects = rejects.join(spark.read.parquet(paths["rejects"]).select("event_id"), "event_id", "left_anti").select(rejects.columns)
        tables.append(rejects, paths["rejects"])

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS) + 1) as pool:
        jobs = [pool.submit(add_dimension, name) for name in DIMENSIONS] + [pool.submit(add_rejects)]
    for job in jobs:
        job.result()
    merged = {name: distinct_dimension(spark.read.parquet(paths[name]), key) for name, (key, _) in DIMENSIONS.items()}
    facts = build_fact(events.withColumn("accident_key", F.col("accident_key") + highest["accident_key"]), merged)
    tables.append(tables.conform(facts, stored[FACT_TABLE].schema), paths[FACT_TABLE])
    return spark.read.parquet(paths[FACT_TABLE]).where(F.col("accident_key") > highest["accident_key"])


def judge_facts(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact with its keys moved to merged dimension rows, and an ``outcome``.

    ``missing_dimension``: a key has no dimension row; it stays as it is. ``repeated_event``: another
    sound fact of the event has a smaller ``accident_key``. All others are ``kept``.
    """
    facts = star[FACT_TABLE].withColumn("_absent", F.lit(False))
    for name, (key, attrs) in DIMENSIONS.items():
        kept = distinct_dimension(star[name], key).withColumnRenamed(key, "_kept")
        moves = lookup_key(star[name], kept, attrs, "_kept").select(key, "_kept")
        facts = (facts.join(moves, key, "left").withColumn("_absent", F.col("_absent") | F.col("_kept").isNull())
                 .withColumn(key, F.coalesce("_kept", key)).drop("_kept"))
    facts = facts.checkpoint()
    first = facts.where("NOT _absent").groupBy("event_id").agg(F.min("accident_key").alias("accident_key"))
    judged = facts.join(first.select("accident_key", F.lit(True).alias("_first")), "accident_key", "left")
    outcome = (F.when(F.col("_absent"), MISSING_DIMENSION).when(F.col("_first"), KEPT).otherwise(REPEATED_EVENT))
    return judged.select(*FACT_COLUMNS, outcome.alias("outcome"))


def repair_star(spark: SparkSession, star: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write a star without violations to the new folder ``root``; return its table paths.

    Dimension rows that differ only in their key become one. Facts that break a constraint go
    to the table ``quarantine`` with their outcome, so none is lost.
    """
    paths = {name: os.path.join(root, name) for name in (*STAR_TABLES, "quarantine")}
    judged = judge_facts(star).checkpoint()
    for name, (key, _) in DIMENSIONS.items():
        distinct_dimension(star[name], key).write.parquet(paths[name])
    judged.where(F.col("outcome") == KEPT).drop("outcome").write.parquet(paths[FACT_TABLE])
    judged.where(F.col("outcome") != KEPT).write.parquet(paths["quarantine"])
    return paths


def run_star_merge_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the folder's star to the shared work folder and add the folder's new events to it."""
    root = tables.shared_work_dir(spark)
    paths = {name: os.path.join(root, name) for name in (*STAR_TABLES, "rejects")}
    for name, table in read_star(spark, folder).items():
        table.write.parquet(paths[name])
    return merge_into_star(spark, paths, tables.read_table(spark, folder, SILVER_TABLE))


def run_star_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the folder's star into the shared work folder; every fact with its outcome."""
    paths = repair_star(spark, read_star(spark, folder), tables.shared_work_dir(spark))
    kept = spark.read.parquet(paths[FACT_TABLE]).withColumn("outcome", F.lit(KEPT))
    return kept.unionByName(spark.read.parquet(paths["quarantine"]))


STAR_REPAIR_SQL = (
    "WITH moved AS (SELECT f.* REPLACE ("
    + ", ".join(f"coalesce({name}.kept, f.{key}) AS {key}" for name, (key, _) in DIMENSIONS.items())
    + "), " + " OR ".join(f"{name}.kept IS NULL" for name in DIMENSIONS) + " AS absent FROM fact_accident f "
    + " ".join(f"LEFT JOIN (SELECT {key}, min({key}) OVER (PARTITION BY {', '.join(attrs)}) AS kept FROM {name}) {name} "
               f"ON {name}.{key} = f.{key}" for name, (key, attrs) in DIMENSIONS.items())
    + ")\nSELECT " + ", ".join(FACT_COLUMNS) + ", CASE WHEN absent THEN 'missing_dimension' "
    "WHEN accident_key = min(accident_key) FILTER (WHERE NOT absent) OVER (PARTITION BY event_id) THEN 'kept' "
    "ELSE 'repeated_event' END AS outcome FROM moved")
