"""Find benchmark items inside documents.

A short item can be wholly contained in a long document and still have almost
no Jaccard similarity with it, so plain MinHash misses it.  Here items are
partitioned by size.  For each size class, documents are read in overlapping
windows twice as long as the class's largest item with a step of half a
window, so any occurrence lies in one window and makes up much of it.  Windows
that share a MinHash value with an item are candidates; the share of the
item's shingles that the whole document holds then decides exactly.

Items of fewer words than a shingle have no part to compare.  They are looked
up as whole word sequences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm import text_arrays

#: Shingles of five words; an item is found if a document holds this percentage of its shingles.
SHINGLE, PERCENT = 5, 80
#: Shorter items than this are phrases of any text, and only found in texts of just these words.
LEAST_WORDS = 3
#: MinHash values of each item.  An item that makes up a fifth of a window is missed with chance 0.8**48, about 2e-5.
HASHES = 48
#: Items compared with all documents in one pass, which bounds what every task holds.
BLOCK_ITEMS = 20_000

_U64 = np.uint64
_SEEDS = text_arrays.mix(np.arange(1, HASHES + 1, dtype=_U64)) | _U64(1)


@dataclass
class SizeClass:
    """Items of at most ``most`` shingles: their MinHash values in order, each with its item."""

    most: int
    value: np.ndarray
    item: np.ndarray


@dataclass
class Items:
    """A block of items: ids, shingles with each item's bounds, size classes, and all shingles in order.

    ``short`` holds items of ``LEAST_WORDS`` words or more without a full
    shingle: for each number of words, their hashes in order, and their places in ``ids``.
    """

    ids: list
    shingles: np.ndarray
    bounds: np.ndarray
    classes: list[SizeClass]
    known: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _permuted(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th of the hash functions whose minima are compared."""
    out = values * _SEEDS[k]
    out ^= out >> _U64(32)
    return out * _SEEDS[k]


def index_items(ids: list, texts: list[str | None]) -> Items:
    """Shingles and MinHash values of items; those without words are left out."""
    shingles, bounds, kept = [], [0], []
    whole: dict[int, list[tuple[int, int]]] = {}
    for part in text_arrays.slices(pa.array(texts, pa.string())):
        found = text_arrays.words(part)
        values, cuts = text_arrays.distinct_per_text(*text_arrays.shingles(found, SHINGLE))
        n_words = np.diff(found.bounds)
        for size in range(LEAST_WORDS, SHINGLE):
            runs, first = text_arrays.shingles(found, size)
            own = np.flatnonzero(n_words == size)
            whole.setdefault(size, []).extend(zip(runs[first[own]].tolist(), (len(kept) + np.cumsum(n_words > 0)[own] - 1).tolist(), strict=True))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            kept.append(ids[part.first + k])
            shingles.append(values[cuts[k]:cuts[k + 1]])
            bounds.append(bounds[-1] + len(shingles[-1]))
    cuts, sizes = np.array(bounds), np.diff(bounds)
    joined = np.concatenate(shingles) if shingles else np.zeros(0, _U64)
    classes = []
    power = np.ceil(np.log2(np.maximum(sizes, 4))).astype(int)
    for p in np.unique(power).tolist():
        members = np.flatnonzero(power == p)
        own = text_arrays.ranges(cuts[members], sizes[members])
        starts = np.concatenate([[0], np.cumsum(sizes[members])[:-1]])
        value = np.concatenate([np.minimum.reduceat(_permuted(joined[own], k), starts) for k in range(HASHES)])
        item = np.tile(members, HASHES)
        order = np.argsort(value, kind="stable")
        classes.append(SizeClass(2**p, value[order], item[order]))
    short = {size: (np.array([h for h, _ in sorted(own)], _U64), np.array([i for _, i in sorted(own)])) for size, own in whole.items() if own}
    return Items(kept, joined, cuts, classes, np.unique(joined), short)


def _short_items(found: text_arrays.Words, items: Items) -> set[tuple[int, int]]:
    """(text, item) pairs of texts that hold all words of a short item in a row."""
    out: set[tuple[int, int]] = set()
    for size, (hashes, item) in items.short.items():
        runs, bounds = text_arrays.shingles(found, size)
        first = np.searchsorted(hashes, runs)
        at = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == runs)
        last = np.searchsorted(hashes, runs[at], "right")
        text = np.searchsorted(bounds, at, "right") - 1
        out.update((t, int(item[i])) for t, a, b in zip(text.tolist(), first[at].tolist(), last.tolist(), strict=True) for i in range(a, b))
    return out


def _touched(shingles: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with any shingle of any item, which only these can share a MinHash value with: rows, shingles, bounds."""
    if not len(known) or not len(shingles):
        return np.zeros(0, np.int64), shingles[:0], np.zeros(1, np.int64)
    hit = known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles
    rows = np.unique(np.searchsorted(bounds, np.flatnonzero(hit), "right") - 1)
    size = np.diff(bounds)[rows]
    return rows, shingles[text_arrays.ranges(bounds[rows], size)], np.concatenate([[0], np.cumsum(size)])


def _candidates(shingles: np.ndarray, bounds: np.ndarray, sizes: SizeClass) -> set[tuple[int, int]]:
    """(text, item) pairs that share a MinHash value in some window."""
    # halves of windows; a window is a half and the next one of the same text
    runs = np.diff(bounds)
    parts = -(-runs // sizes.most)
    owner = np.repeat(np.arange(len(runs)), parts)
    starts = text_arrays.ranges(np.zeros(len(runs), np.int64), parts) * sizes.most + np.repeat(bounds[:-1], parts)
    out: set[tuple[int, int]] = set()
    if not len(starts):
        return out
    follows = np.flatnonzero(owner[1:] == owner[:-1])
    for k in range(HASHES):
        low = np.minimum.reduceat(_permuted(shingles, k), starts)
        window = low.copy()
        window[follows] = np.minimum(low[follows], low[follows + 1])
        # a text's last half alone is part of the window before it
        first = np.searchsorted(sizes.value, window, "left")
        found = np.flatnonzero(sizes.value[np.minimum(first, len(sizes.value) - 1)] == window)
        for i in found.tolist():
            at = first[i]
            while at < len(sizes.value) and sizes.value[at] == window[i]:
                out.add((int(owner[i]), int(sizes.item[at])))
                at += 1
    return out


def leaks(documents: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Items of ``items(item_id, text)`` that documents of ``documents(doc_id, text)`` contain.

    Returns doc_id, item_id and containment (share of the item's five-word
    shingles found in the document, at least ``percent``).  An item of fewer
    words counts as one shingle, its whole sequence, and is found wherever its
    words stand in a row; one of under ``LEAST_WORDS`` words only in a text of
    just these words.  Null and empty texts contain nothing and are contained
    in nothing; repeated rows give repeated results; other columns are ignored.
    Items are taken in blocks of ``BLOCK_ITEMS``, each compared with all documents.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {kind}, containment double"
    found = spark.createDataFrame([], schema)
    numbered = items.select("item_id", "text").withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, -(-items.count() // BLOCK_ITEMS)))))
    for block in [r["block"] for r in numbered.select("block").distinct().orderBy("block").collect()]:
        table = numbered.where(F.col("block") == block).toArrow()
        index = spark.sparkContext.broadcast(index_items(table["item_id"].to_pylist(), table["text"].to_pylist()))
        found = found.unionAll(rows.mapInArrow(_search(index, table.schema.field("item_id").type, percent), schema))
    return found


def _search(index, kind: pa.DataType, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = index.value
        for batch in batches:
            for part in text_arrays.slices(batch["text"]):
                words = text_arrays.words(part)
                rows, shingles, bounds = _touched(*text_arrays.shingles(words, SHINGLE), items.known)
                pairs = set().union(*(_candidates(shingles, bounds, c) for c in items.classes))
                whole = _short_items(words, items)
                out = [(text, item, 1.0) for text, item in sorted(whole)]
                for text, item in sorted(pairs):
                    wanted = items.shingles[items.bounds[item]:items.bounds[item + 1]]
                    held = int(np.isin(wanted, shingles[bounds[text]:bounds[text + 1]]).sum())
                    if 100 * held >= percent * len(wanted) and (int(rows[text]), item) not in whole:
                        out.append((int(rows[text]), item, held / len(wanted)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([part.first + t for t, _, _ in out], pa.int64())),
                     pa.array([items.ids[i] for _, i, _ in out], kind), pa.array([c for _, _, c in out], pa.float64())],
                    names=["doc_id", "item_id", "containment"])

    return run


def without_leaks(documents: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``documents``, with all their columns, that contain no item; rows without a doc_id are judged by text alone."""
    numbered = documents.withColumn("__text", F.xxhash64("text"))
    found = leaks(numbered.select(F.col("__text").alias("doc_id"), "text"), items, percent).select("doc_id").distinct()
    return numbered.join(found.withColumnRenamed("doc_id", "__text"), "__text", "left_anti").select(*documents.columns)
