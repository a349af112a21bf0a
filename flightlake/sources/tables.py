"""Reading and writing tables.

Tables are Parquet directories (or single Parquet files) addressed by path;
a folder of tables holds one ``<name>.parquet`` per table. Writers are
full-refresh overwrites or appends through Spark's file commit protocol, so
a task lost mid-write is retried without leaving partial files in the table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

#: Most tasks that list folders before a read of delivered files.
LISTING_TASKS = 32


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, whole or projected to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Full refresh: replace whatever ``path`` held with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append rows by column name to a table (created when absent)."""
    df.write.mode("append").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def shared_work_dir(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory);
    a session without one is a configuration error, because lineage cuts and
    intermediate tables must live where every executor can read them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return os.path.join(str(base), f"flightlake-{uuid.uuid4().hex}")


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let a read in this block list many folders by a few tasks; a task for each takes longer than the listing."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_layer(spark: SparkSession, database: str, layer_tables: Mapping[str, tuple[StructType, str]],
                 defaults: Mapping[str, str] | None = None, location: str | None = None,
                 comments: Mapping[str, str] | None = None) -> None:
    """Create the namespace if absent and point each of its tables at its data.

    ``layer_tables`` maps a table name to its schema and folder. Inserts that
    omit a column take its ``defaults`` (SQL literals). ``comments`` describes
    tables and columns by name. A new namespace is placed at ``location`` when given
    (otherwise in the session's warehouse folder).
    """
    create_namespace(spark, database, location)
    point_tables(spark, {f"{database}.{name}": target for name, target in layer_tables.items()}, defaults, comments)


def point_tables(spark: SparkSession, targets: Mapping[str, tuple[StructType, str]],
                 defaults: Mapping[str, str] | None = None, comments: Mapping[str, str] | None = None) -> None:
    """Make each catalog table read its folder; if one fails, all read their old folders again.

    A table whose columns stay the same keeps its definition and only changes
    its folder. One with other columns or types is defined anew. The data is never touched.
    """
    before: dict[str, tuple[StructType, str] | None] = {}
    try:
        for name, (schema, path) in targets.items():
            before[name] = _definition(spark, name) if spark.catalog.tableExists(name) else None
            _point_table(spark, name, schema, path, defaults or {}, comments or {})
    except Exception:
        for name, old in before.items():
            if old:
                _point_table(spark, name, *old, defaults or {}, comments or {})
            else:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
        raise


def _definition(spark: SparkSession, name: str) -> tuple[StructType, str]:
    columns = StructType()
    for column in spark.catalog.listColumns(name):
        columns = columns.add(column.name, DataType.fromDDL(column.dataType))
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return columns, details.first()["data_type"]


def _point_table(spark: SparkSession, name: str, schema: StructType, path: str,
                 defaults: Mapping[str, str], comments: Mapping[str, str]) -> None:
    if spark.catalog.tableExists(name):
        columns = [(f.name, f.dataType) for f in _definition(spark, name)[0].fields]
        if columns == [(f.name, f.dataType) for f in schema.fields]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote(path)}")
            spark.sql(f"REFRESH TABLE {name}")
            return
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}"
        + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
        + (f" COMMENT {_quote(comments[f.name])}" if f.name in comments else "")
        for f in schema.fields)
    about = comments.get(name.rsplit(".", 1)[-1])
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {_quote(path)}"
              + (f" COMMENT {_quote(about)}" if about else ""))


def create_namespace(spark: SparkSession, database: str, location: str | None = None,
                     description: str | None = None) -> None:
    """Create the catalog namespace if absent, at ``location`` when given; store its description."""
    where = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database}{where}")
    if description:
        spark.sql(f"COMMENT ON SCHEMA {database} IS {_quote(description)}")


def describe_layer(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """What the catalog says about a layer, the named tables in it and their columns.

    Columns: layer, table_name, column_name, data_type, description. The first two kinds of rows
    leave the columns that do not apply empty.
    """
    rows = [(database, "", "", "", spark.catalog.getDatabase(database).description)]
    for name in names:
        rows.append((database, name, "", "", spark.catalog.getTable(f"{database}.{name}").description))
        rows += [(database, name, c.name, c.dataType, c.description) for c in spark.catalog.listColumns(f"{database}.{name}")]
    return spark.createDataFrame(
        rows, "layer string, table_name string, column_name string, data_type string, description string")


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace the rows of catalog table ``name`` with ``df`` (columns by name)."""
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.insertInto(name, overwrite=True)


def create_described_table(spark: SparkSession, name: str, path: str, schema: StructType,
                           table_comment: str, column_comments: Mapping[str, str]) -> None:
    """Create (or replace) a catalog table over ``path`` with stored descriptions.

    The table and column comments live in the catalog next to the data and
    come back from ``DESCRIBE TABLE``.
    """
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()} COMMENT {_quote(column_comments.get(f.name, f.name))}"
        for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION {_quote(path)} "
              f"COMMENT {_quote(table_comment)}")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
