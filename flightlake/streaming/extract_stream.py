"""Incremental cleaning: extract files are loaded into silver as they arrive.

A Structured Streaming file source watches a landing folder of delivered
extract files (fixed all-text schema). A streaming aggregation keeps, for each
cleaned event id, the position of its earliest record and its place in the
files. A batch passes on only the ids that it is the first to see, and their
records are then fetched from those places and cleaned with the batch job's
rules. The state thus holds a few numbers per loaded id, and whole records are
never sorted. A large history still needs the RocksDB state store
(``STATE_STORE``), which the ``stream`` command sets.

Each micro-batch's new events are written as ``silver/batch_id=<n>``, their
fatal events as ``fatal_feed/batch_id=<n>`` and the running events per year
as ``yearly_counts/batch_id=<n>``, each an overwrite of that batch's folder.
With the checkpointed source offsets and state, a batch replayed after a
failure writes the same rows to the same folders: every event is loaded once. Work per micro-batch is proportional to the batch,
whatever has been loaded before. Files must arrive in delivery order, so an
id's first record is never in a later batch than its other versions.
"""

from __future__ import annotations

import datetime as _dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlake.plans.cleaning import clean_fields, extract_schema, to_silver
from flightlake.plans.reports import fatal_rows
from flightlake.plans.schema import ORDER_COLUMN, SILVER_SCHEMA
from flightlake.sources import tables

#: Session settings that keep the loaded ids on the executors' disks instead of in their memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass
class StreamPaths:
    """Where the stream keeps its outputs and progress (all on shared storage)."""

    root: str

    @property
    def silver(self) -> str:
        return os.path.join(self.root, "silver")

    @property
    def feed(self) -> str:
        return os.path.join(self.root, "fatal_feed")

    @property
    def yearly(self) -> str:
        return os.path.join(self.root, "yearly_counts")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def _file_mark() -> Column:
    """A number that stands for a record's file; the state keeps it in place of the long path."""
    return F.hash("_metadata.file_path").cast("bigint")


def _place() -> Column:
    """Where a record lies: the mark of its file in the upper half, its row there in the lower."""
    return F.shiftleft(_file_mark(), 32).bitwiseOR(F.col("_metadata.row_index"))


def new_ids_stream(source: DataFrame) -> DataFrame:
    """Streaming event ids that no earlier batch held, with the position and place of their first record.

    All records of a micro-batch carry its start time, which a replay keeps.
    An id is new if the times of its first and last batch are the same.
    """
    clean = clean_fields(source.withColumn("_place", _place()), keep=["_place"]).select(
        "event_id", ORDER_COLUMN, "_place", F.current_timestamp().alias("_batch_time"))
    per_id = clean.groupBy("event_id").agg(
        F.min(F.struct(ORDER_COLUMN, "_place")).alias("_first"),
        F.min("_batch_time").alias("_first_time"), F.max("_batch_time").alias("_last_time"))
    return per_id.where(F.col("_first_time") == F.col("_last_time")).select("event_id", "_first.*")


def new_first_records(new_ids: DataFrame, landing: str) -> DataFrame:
    """The cleaned first records of a batch's new ids, read from the files that hold them.

    The places are the small side of a hash join, so the records stream past them unsorted. They are
    cleaned after it, when they are spread over all tasks however few files the batch has.
    """
    marks = new_ids.select(F.shiftright("_place", 32).alias("mark")).distinct()
    files = [row.mark for row in marks.collect()]  # at most the batch's files
    delivered = (new_ids.sparkSession.read.schema(extract_schema()).parquet(landing)
                 .where(_file_mark().isin(files)).withColumn("_place", _place()))
    firsts = new_ids.select(F.col(ORDER_COLUMN).alias("_position"), F.col("_place").alias("_first_place"))
    found = (F.col("_place") == F.col("_first_place")) & F.col(ORDER_COLUMN).eqNullSafe(F.col("_position"))
    return clean_fields(delivered.join(firsts.hint("shuffle_hash"), found, "left_semi"))


def load_batch(firsts: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Write one micro-batch of new first records to silver and the fatal feed."""
    spark = firsts.sparkSession
    stamp = _dt.datetime.now().replace(microsecond=0)
    batch_silver = os.path.join(paths.silver, f"batch_id={batch_id}")
    tables.overwrite(to_silver(firsts, stamp), batch_silver)
    new_rows = spark.read.parquet(batch_silver)
    tables.overwrite(fatal_rows(new_rows), os.path.join(paths.feed, f"batch_id={batch_id}"))
    update_yearly_counts(new_rows, batch_id, paths)


YEARLY_SCHEMA = "year int, events bigint"


def update_yearly_counts(new_rows: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Add a batch's new events to the running per-year counts.

    The counts after batch ``n`` are snapshot ``n - 1`` plus this batch's
    events per year (a late event adds to its own, past year); the result is
    written as snapshot ``n``. Batch ``n`` starts once the one before is
    complete, so a replay rebuilds the same snapshot from the same earlier
    one. Each snapshot holds one row per year.
    """
    spark = new_rows.sparkSession
    delta = (new_rows.where(F.col("event_date").isNotNull())
             .groupBy(F.year("event_date").alias("year")).agg(F.count(F.lit(1)).alias("events")))
    before = os.path.join(paths.yearly, f"batch_id={batch_id - 1}")
    if tables.exists(spark, before):
        previous = spark.read.schema(YEARLY_SCHEMA).parquet(before)
    else:
        previous = spark.createDataFrame([], YEARLY_SCHEMA)
    running = (previous.unionByName(delta).groupBy("year")
               .agg(F.sum("events").cast("bigint").alias("events")))
    tables.overwrite(running, os.path.join(paths.yearly, f"batch_id={batch_id}"))


def start_extract_stream(spark: SparkSession, landing: str, paths: StreamPaths,
                         max_files_per_trigger: int = 16, available_now: bool = True) -> StreamingQuery:
    """Start the incremental load of the files arriving in ``landing``.

    Each micro-batch reads at most ``max_files_per_trigger`` files, which
    bounds its size whatever the backlog. ``available_now`` processes what
    has arrived and stops (a scheduled run); otherwise the query keeps
    polling. Restarting with the same ``paths`` resumes from the checkpoint.
    """
    def load(new_ids: DataFrame, batch_id: int) -> None:
        new_ids.persist()  # reading it again would update the state again
        load_batch(new_first_records(new_ids, landing), batch_id, paths)
        new_ids.unpersist()

    source = (spark.readStream.schema(extract_schema())
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))
    writer = (new_ids_stream(source).writeStream.outputMode("update")
              .foreachBatch(load)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_silver(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The silver rows loaded so far (all batches), their load time as an instant."""
    silver = tables.conform(spark.read.parquet(paths.silver), SILVER_SCHEMA)
    return silver.withColumn("created_at", F.col("created_at").cast("timestamp"))


def fatal_feed(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The fatal events emitted so far, once each."""
    return spark.read.parquet(paths.feed).drop("batch_id")


def yearly_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest running events per year (undated events left out)."""
    stored = spark.read.parquet(paths.yearly)
    latest = stored.agg(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == latest).select(
        F.col("year").cast("int").alias("year"), F.col("events").cast("bigint").alias("events"))
