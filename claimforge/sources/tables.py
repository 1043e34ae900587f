"""Stored layer tables: Parquet folders under one root, one folder per table.

A layer table lives at ``{root}/{layer}/{table}``.  Tables written whole are
overwritten.  Append-only tables (bronze deliveries, rejects, audit logs)
keep one sub-folder per run, ``batch-{run_id}``, and a run rewrites only its
own folder, so repeating a failed run never leaves two copies of a batch.
Reads merge the schemas of all batches, so a batch that adds columns shows
them as null in earlier rows.  Row counts come from an ``Observation`` taken
while writing, so nothing is computed twice.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class MissingTableError(RuntimeError):
    """A layer table, or a column it must carry, is missing."""


@contextlib.contextmanager
def session_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Hold a setting of the session at ``value`` for a while."""
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def shuffles_dropped(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Let Spark remove each query's shuffle files when the query ends, instead of some time after.

    For jobs of many queries that start from files: their disk use is then
    that of the largest query, not of all together.
    """
    return session_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def joined_where_stored(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Let tables that are kept together by one column be joined on it and further columns without a shuffle."""
    return session_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


# Up to so many buckets, tasks write their rows straight into the buckets' files; for more, rows are shuffled first.
DIRECT_BUCKETS = 400


def bucket_count(rows: int) -> int:
    """Buckets for tables whose largest has so many rows: a million rows in each, at least eight buckets."""
    return max(8, -(-rows // 1_000_000))


def ready_for_buckets(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """``df``, shuffled by ``column`` where the buckets are so many that each task would write too many small files."""
    return df if buckets <= DIRECT_BUCKETS else df.repartition(buckets, column)


@contextlib.contextmanager
def _session_table(spark: SparkSession) -> Iterator[str]:
    """The name of a table that the catalog forgets at the end; its files stay."""
    name = f"claimforge_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_bucketed(spark: SparkSession, path: str, column: str) -> DataFrame:
    """A table that was written in buckets of ``column``; joins and groupings on it then need no shuffle.

    The number of buckets stands in the column's metadata.  Without it the table is read like any other.
    """
    df = spark.read.parquet(path)
    buckets = df.schema[column].metadata.get("buckets")
    if buckets is None:
        return df
    columns = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _session_table(spark) as name:
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
                  f"CLUSTERED BY (`{column}`) INTO {buckets} BUCKETS LOCATION '{location}'")
        return spark.table(name)


def kept_together(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """``df`` written in buckets of ``column`` to a fresh folder and read back.

    It does the work of a shuffle with a fraction of its bytes, as files are
    compressed by column and a shuffle's rows are not.
    """
    path = scratch_root(df.sparkSession)
    write_counted(ready_for_buckets(df, column, buckets), path, bucket_by=(column, buckets))
    return read_bucketed(df.sparkSession, path, column)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                  partition_by: Sequence[str] = (), bucket_by: tuple[str, int] | None = None, **options: str) -> int:
    """Write ``df``, optionally in buckets of (column, number), and return the number of rows written."""
    if bucket_by:
        df = df.withMetadata(bucket_by[0], {"buckets": bucket_by[1]})
    if fmt == "parquet":  # hash keys take half the space
        options = {"compression": "zstd"} | options
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        column, buckets = bucket_by
        # a task keeps a file open for each bucket instead of sorting its rows by bucket first
        open_files = session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(buckets))
        with _session_table(df.sparkSession) as name, open_files:
            writer.bucketBy(buckets, column).option("path", path).saveAsTable(name)
    else:
        writer.save(path)
    return int(obs.get["rows"])


def append_evolving(df: DataFrame, path: str) -> int:
    """Append rows that may carry new columns; returns rows written."""
    return write_counted(df, path, mode="append")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """All files below ``path`` with the columns of each, or None if there is no such path; other errors are raised."""
    try:
        return spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose appends added columns; older rows read them as null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite") -> int:
    """Write one folder per value of ``cols``; returns rows written.

    Rows are first dealt out by ``cols``, so the number of files follows the
    data's size; adaptive execution splits values with much data over tasks.
    """
    return write_counted(df.hint("rebalance", *[F.col(c) for c in cols]), path, mode=mode, partition_by=cols)


def read_partition(spark: SparkSession, path: str, schema, col: str, value: str) -> DataFrame:
    """Read one partition back, keeping the partition column's declared (text) type."""
    return spark.read.schema(schema).parquet(path).filter(F.col(col) == F.lit(value))


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder is taken from ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  Only when neither is set, which happens on a local
    test session, a local temporary folder is made and registered.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile
        base = tempfile.mkdtemp(prefix="claimforge-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/claimforge-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps then start from the files: they neither compute ``df`` again
    nor lose it with an executor.
    """
    path = scratch_root(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class LayerStore:
    """Layer tables under one root folder (a local path or a URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def batch_path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.path(layer, table)}/batch-{run_id}"

    def exists(self, layer: str, table: str) -> bool:
        return read_if_stored(self.spark, self.path(layer, table)) is not None

    def overwrite(self, df: DataFrame, layer: str, table: str, bucket_by: tuple[str, int] | None = None) -> int:
        return write_counted(df, self.path(layer, table), mode="overwrite", bucket_by=bucket_by)

    def append_batch(self, df: DataFrame, layer: str, table: str, run_id: str) -> int:
        """Write the run's batch of an append-only table, replacing only that batch."""
        return write_counted(df, self.batch_path(layer, table, run_id), mode="overwrite")

    def buckets(self, layer: str, table: str, column: str) -> int | None:
        """The number of buckets of ``column`` that a table was overwritten in, or None."""
        return self.read(layer, table, (column,)).schema[column].metadata.get("buckets")

    def read(self, layer: str, table: str, required: Iterable[str] = (), together: str | None = None) -> DataFrame:
        """Read a table; fails naming the table or column when either is missing.

        ``together`` names the column by whose buckets the table was overwritten.
        """
        path = self.path(layer, table)
        df = read_if_stored(self.spark, path)
        if df is None:
            raise MissingTableError(f"table {layer}.{table} does not exist at {path}")
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise MissingTableError(f"table {layer}.{table} lacks required column(s) {', '.join(missing)}")
        return read_bucketed(self.spark, path, together) if together else df
