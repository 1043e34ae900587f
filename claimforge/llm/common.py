"""Helpers shared by the corpus operators: intermediate tables and components of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.sources.tables import stored


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one partition, each node tied directly to the smallest node it reaches within the partition."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    ties = [(x, root(x)) for x in list(parent)]
    yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, r in ties if x != r], pa.int64()),
                                      "b": pa.array([r for x, r in ties if x != r], pa.int64())})


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest reachable id) for all ids in ``links(a, b)``.

    Each partition first reduces its links to a forest.  Large-star and
    small-star steps then move links to the smallest neighbour until nothing
    changes, so long chains shrink in a logarithmic number of steps and no
    node's neighbours are ever gathered in one place.
    """
    def settled(edges: DataFrame) -> DataFrame:
        return stored(edges.where("a != b").distinct().mapInArrow(_forest, "a long, b long"))

    edges = settled(links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")))
    for _ in range(rounds):
        # done when every node hangs on one root, and no root hangs on another node
        loose = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
        if not loose.unionAll(edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a")).head(1):
            return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .unionAll(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(large.groupBy("a").agg(F.min("b").alias("low")), "a")
        edges = settled(small.select("a", F.col("low").alias("b"))
                        .unionAll(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))))
    raise RuntimeError(f"components did not settle in {rounds} steps")
