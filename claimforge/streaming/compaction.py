"""Claim lines that arrive in small deliveries, stored in buckets and merged into few files from time to time.

Every delivery is a folder of its own, ``data/delivery=<name>``, with one
folder per bucket of claims in it.  A compaction writes the current lines of
all buckets as one more folder and then commits: a single small file names the
folders that the new one replaces.  Readers leave those out, so the change from
old to new files is one step, and

* a compaction that stopped before its commit changed nothing, and the next one
  writes over what it left;
* a delivery that is sent again after it was merged is known and adds nothing;
* replaced folders can be removed later, when nobody reads them any more.
"""

from __future__ import annotations

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimforge.operators import cleaning
from claimforge.operators.dedupe import latest_version
from claimforge.operators.reports import MONEY_SUM
from claimforge.sources.tables import read_if_stored, write_counted, write_partitioned
from claimforge.streaming.deliveries import delivery_name

KEYS = ("claim_id", "service_line_number")
#: Lines in one file after a compaction, about; one task sorts and writes them.
LINES_PER_FILE = 2_000_000
#: How many delivered rows a stored row stands for.
VERSIONS = "versions"


def claim_bucket(claim_id: str = "claim_id") -> Column:
    """One of 16 buckets, by the claim's digest."""
    return F.substring(F.sha2(F.col(claim_id), 256), 1, 1)


def _merged(number: int | None = None) -> str:
    """Name of the folder that a compaction writes, or what all such names start with."""
    return "merged-" if number is None else f"merged-{number:08d}"


def _one_file_each(lines: DataFrame, files: int) -> DataFrame:
    """``lines`` dealt out so that each of the ``files`` files of every bucket has a task of its own."""
    file = F.pmod(F.xxhash64(*KEYS), F.lit(files))
    return lines.repartitionById(16 * files, (F.conv("bucket", 16, 10).cast("bigint") * files + file).cast("int"))


class BucketedLines:
    """The stored claim lines under ``root`` (a path or address)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.made: set[str] = set()  # folders written through this object

    def _folder(self, name: str) -> str:
        return f"{self.root}/data/delivery={name}"

    def _commits(self) -> list[tuple[int, str]]:
        """(number of the compaction, name of a delivery that it replaced) for all of them."""
        stored = read_if_stored(self.spark, f"{self.root}/commits")
        return [] if stored is None else [tuple(r) for r in stored.select("compaction", "replaced").collect()]

    def add(self, raw: DataFrame, name: str) -> None:
        """Store the clean lines of one delivery, once however often it is sent."""
        if name in {replaced for _, replaced in self._commits()}:
            return
        clean = cleaning.clean_claim_lines(raw).filter("reject_reason is null").drop("reject_reason")
        self._write(clean.withColumn(VERSIONS, F.lit(1).cast("bigint")), name)

    def collect_deliveries(self, deliveries: DataFrame, checkpoint: str) -> StreamingQuery:
        """Store a stream of deliveries, exactly once across stops and restarts."""
        return (deliveries.writeStream.foreachBatch(lambda batch, number: self.add(batch, delivery_name(checkpoint, number)))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def _write(self, lines: DataFrame, name: str) -> None:
        self.made.add(name)
        write_partitioned(lines.withColumn("bucket", claim_bucket()), self._folder(name), ["bucket"])

    def stored(self) -> DataFrame | None:
        """All rows that count, with their delivery and bucket; None before the first delivery."""
        data = read_if_stored(self.spark, f"{self.root}/data")
        if data is None:
            return None
        folders = T.StructType([T.StructField(c, T.StringType()) for c in ("delivery", "bucket")])
        rows = self.spark.read.schema(T.StructType([*data.schema, *folders])).parquet(f"{self.root}/data")
        commits = self._commits()
        # merged files count only once they are committed
        finished = F.col("delivery").isin([_merged(number) for number, _ in commits]) | ~F.col("delivery").startswith(_merged())
        return rows.filter(finished & ~F.col("delivery").isin([replaced for _, replaced in commits]))

    def current(self) -> DataFrame | None:
        """The current version of each line."""
        rows = self.stored()
        return None if rows is None else latest_version(rows.drop("delivery", "bucket", VERSIONS), KEYS, ["received_at", "source_file"])

    def contents(self) -> DataFrame | None:
        """Per bucket: delivered rows, stored rows, what they paid, and data files."""
        rows = self.stored()
        return None if rows is None else rows.groupBy("bucket").agg(
            F.sum(VERSIONS).alias("rows_delivered"), F.count(F.lit(1)).alias("rows_kept"),
            F.coalesce(F.sum("line_paid"), F.lit(0)).cast(MONEY_SUM).alias("paid_amount"),
            F.count_distinct("_metadata.file_path").alias("files"))

    def compact(self) -> DataFrame | None:
        """Merge all deliveries so far; returns the contents of each bucket with its files before and after.

        One compaction runs at a time; deliveries may arrive meanwhile and stay as they are.
        """
        rows = self.stored()
        if rows is None:
            return None
        before = self.contents().select("bucket", "rows_kept", F.col("files").alias("files_before")).collect()
        names = [r["delivery"] for r in rows.select("delivery").distinct().collect()]
        commits = self._commits()
        number = max((n for n, _ in commits), default=0) + 1
        merged = _merged(number)
        if before and names != [_merged(number - 1)]:  # else nothing came since the last one
            files = max(1, min(min(r["files_before"] for r in before), max(r["rows_kept"] for r in before) // LINES_PER_FILE + 1))
            merging = rows.filter(F.col("delivery").isin(names)).drop("delivery", "bucket")
            # claims are brought together first, so that no task sorts the whole of a large file
            kept = latest_version(merging.repartition("claim_id"), KEYS, ["received_at", "source_file"], also={VERSIONS: F.sum(VERSIONS)})
            dealt = _one_file_each(kept.withColumn("bucket", claim_bucket()), files)
            self.made.add(merged)
            write_counted(dealt, self._folder(merged), partition_by=["bucket"])
            self._commit(number, names)
        counted = self.spark.createDataFrame([(r["bucket"], r["files_before"]) for r in before], "bucket string, files_before bigint")
        return self.contents().withColumnRenamed("files", "files_after").join(counted, "bucket").select(
            "bucket", "rows_delivered", "rows_kept", "paid_amount", "files_before", "files_after")

    def _commit(self, number: int, names: list[str]) -> None:
        """The new files count from the moment this one file appears."""
        replaced = self.spark.createDataFrame([(number, name) for name in names], "compaction int, replaced string")
        write_counted(replaced.coalesce(1), f"{self.root}/commits/{number:08d}")

    def remove_replaced(self) -> list[str]:
        """Delete replaced folders that were written through this object; returns their names.

        Call it when no reader is left that started before the last compaction.
        """
        files, data = pyarrow.fs.FileSystem.from_uri(f"{self.root}/data")
        gone = sorted(self.made & {name for _, name in self._commits()})
        for name in gone:
            files.delete_dir(f"{data}/delivery={name}")
        self.made -= set(gone)
        return gone
