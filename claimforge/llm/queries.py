"""Corpus jobs over a folder of tables: each applies one operator to a whole table and shapes its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm import (decontamination, packing, paragraph_dedup, periodic_runs, personal_data, quality_rules, secret_scan,
                            set_join, substring_dedup, token_files, toxicity, url_filter)
from claimforge.sources.tables import scratch_root

#: Which parts of the web are taken and which are not, whatever their addresses say.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that fits, and whether to allow or block it."""
    return url_filter.judge(_table(spark, folder, "pages"), URL_RULES)


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Numbers of each kind, a digest of these kinds' spans, and all spans."""
    def of(*wanted: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(of(*kinds)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in every document."""
    return _span_columns(secret_scan.scan(_table(spark, folder, "documents")), ("assign", "access", "hex"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    return _span_columns(personal_data.find(_table(spark, folder, "documents")), personal_data.STRICT)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels outside the held-out fifth."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit(documents, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return model.score(documents).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of token sequences."""
    return packing.pack(_table(spark, folder, "documents")).drop("ids")


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it is kept: not too short or repetitive, and passed by the learned cutoffs."""
    judged = quality_rules.apply_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size("failed") == 0)).alias("kept"), "failed")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word runs."""
    return set_join.similar_groups(_table(spark, folder, "documents"), size=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark, and which."""
    return decontamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents repeat, with the occurrence of each that stays."""
    return paragraph_dedup.repeated_passages(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier strings of 100 bytes, and a digest of the rest."""
    cut = substring_dedup.without_repeats(_table(spark, folder, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files; returns each document's place in them and a checksum of its ids, read back from the files."""
    path = scratch_root(spark)
    token_files.write(_table(spark, folder, "documents"), path)
    return token_files.read(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))


def runs_by_document(documents: DataFrame) -> DataFrame:
    """How every document repeats itself: its runs, the one with the most rounds, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(documents)

    def more_rounds(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    best = F.reduce("runs", F.get("runs", F.lit(0)), more_rounds)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
