"""Find passages that repeat within and across documents, exactly or nearly.

Texts are read as small paragraphs: sentences, which also end with a line, so
a passage pasted into the middle of other text still has whole paragraphs of
its own.  Equal paragraphs are counted as one first.  A few MinHash values then
tell which paragraphs can have a similar one at all.  These are dealt into
bands of several values each, tuned for high recall; paragraphs that collide in
a band are compared exactly, and linked ones form clusters, of which the first
occurrence stays.

Passages of short sentences, or cut from the middle of long ones, hold no such
paragraph.  Stretches of a fixed number of words, at places that only their
own words decide, are therefore counted too.  Every passage of ``LONG_PASSAGE``
words holds one, and it is the same one wherever the passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm import set_join, text_arrays
from claimforge.llm.common import stored

#: Shingles of five words and the similarity from which paragraphs belong together.
SHINGLE, PERCENT = 5, 80
#: Share of such pairs that the first few values must find, and that the bands must then bring together.
FIRST_RECALL, RECALL = 0.99, 0.999
#: MinHash values in a band, and in all bands together, at most.
BAND_ROWS, BAND_VALUES = 3, 48
#: Words of a paragraph that is compared, and of a repeated passage that is reported; shorter ones are common phrases.
LEAST_PARAGRAPH, LEAST_PASSAGE = 8, 25
#: Words of a passage whose exact repeats are found wherever it begins and ends.
LONG_PASSAGE = 51
#: Words between repeated paragraphs that still belong to one passage.
GAP = 12

_U64 = np.uint64
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?")] = True


def tune_bands(similarity: float, recall: float, most_rows: int = BAND_ROWS, most_values: int = BAND_VALUES) -> tuple[int, int]:
    """Bands and rows with the fewest false collisions that reach ``recall``, within ``most_values`` MinHash values."""
    fitting = [(rows, bands) for rows in range(1, most_rows + 1) for bands in range(1, most_values // rows + 1)
               if 1 - (1 - similarity**rows) ** bands >= recall]
    rows, bands = max(fitting, key=lambda f: (f[0], -f[1]))
    return bands, rows


def _least_per_text(shingles: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    """The MinHash value of each text under one hash function; text i's shingles begin at ``starts[i]``."""
    return np.minimum.reduceat(text_arrays.mix(shingles ^ text_arrays.mix(np.array([seed], _U64))), starts)


def band_lists(texts: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """A list for each value of each band, of the texts that collide there."""
    bands, rows = tune_bands(percent / 100, RECALL)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shingles, bounds in set_join.sets_of(batch["text"], size):
                filled = np.flatnonzero(np.diff(bounds))
                if not len(filled):
                    continue
                token = []
                for band in range(bands):
                    value = np.full(len(filled), band, _U64)
                    for row in range(rows):
                        value = text_arrays.mix(value + _least_per_text(shingles, bounds[:-1][filled], band * rows + row + 1))
                    token.append(value)
                yield set_join.deal(
                    np.concatenate(token), np.tile(set_join.set_ids(shingles, bounds)[filled], bands),
                    np.tile(np.diff(bounds)[filled].astype(np.int32), bands), np.zeros(bands * len(filled), np.int32), buckets)

    return texts.select("text").mapInArrow(run, set_join.LISTED)


def _paragraphs(part: text_arrays.Texts) -> tuple[text_arrays.Words, np.ndarray]:
    """Words of a slice, bounded by paragraphs, and the text each paragraph is in."""
    found = text_arrays.words(part)
    if not len(found.start):
        return found, np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(part.data == 10)])
    ends = _STOPS[part.data[found.end - 1]]
    ends[:-1] |= lines[found.start[1:]] > lines[found.end[:-1]]
    ends[found.bounds[1:][found.bounds[1:] > 0] - 1] = True
    bounds = np.concatenate([[0], np.flatnonzero(ends) + 1])
    owner = np.searchsorted(found.bounds, bounds[:-1], "right") - 1
    return text_arrays.Words(found.start, found.end, found.hash, bounds), owner


def _least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values, width = np.minimum(values[:-step], values[step:]), width + step
    return values


def _stretches(found: text_arrays.Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of stretches of ``LEAST_PASSAGE`` words, at least one in each ``LONG_PASSAGE`` words of a text.

    Of all stretches within so many words, the one with the smallest hash is taken.
    """
    size = LONG_PASSAGE - LEAST_PASSAGE + 1
    if len(found.hash) < LONG_PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, _U64)
    at = np.arange(len(found.hash) - LEAST_PASSAGE + 1)
    hashes = text_arrays.mix(text_arrays.span_hashes(found.hash, at, at + LEAST_PASSAGE))
    least = _least_of(hashes, size)
    owner_end = np.repeat(found.bounds[1:], np.diff(found.bounds))[:len(least)]
    least[np.arange(len(least)) + LONG_PASSAGE > owner_end] = 0  # runs into the next text
    # a stretch is taken if it is the smallest of any run that it is in
    edge = np.zeros(size - 1, _U64)
    largest = ~_least_of(~np.concatenate([edge, least, edge]), size)
    taken = np.flatnonzero((largest == hashes) & (hashes > 0))
    return taken, hashes[taken]


def paragraphs(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Paragraphs of ``LEAST_PARAGRAPH`` words or more, and stretches of longer passages.

    Returns doc_id, first and last word, hash of the words, and the first MinHash values, of which stretches have none.
    """
    values, _ = tune_bands(percent / 100, FIRST_RECALL, most_rows=1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch["text"]):
                found, owner = _paragraphs(part)
                at = np.flatnonzero(np.diff(found.bounds) >= LEAST_PARAGRAPH) if len(owner) else owner
                low = np.zeros((len(at), 0), _U64)
                if len(at):
                    shingles, bounds = text_arrays.shingles(found, SHINGLE)
                    low = np.stack([text_arrays.mix(_least_per_text(shingles, bounds[:-1], k + 1)[at]) ^ _U64(k) for k in range(values)], axis=1)
                word = found.bounds[:-1][at] if len(at) else at
                last = found.bounds[1:][at] if len(at) else at
                whole = text_arrays.words(part)
                texts = whole.bounds[owner[at]] if len(at) else at
                hashes = text_arrays.span_hashes(found.hash, word, last).view(np.int64) if len(at) else at.astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(part.first + owner[at], pa.int64())), pa.array(word - texts, pa.int64()),
                     pa.array(last - texts, pa.int64()), pa.array(hashes, pa.int64()),
                     pa.array(list(low.view(np.int64)), pa.list_(pa.int64()))],
                    names=["doc_id", "start", "end", "paragraph", "least"])
                first, hashes = _stretches(whole)
                owner = np.searchsorted(whole.bounds, first, "right") - 1
                first = first - whole.bounds[owner]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(part.first + owner, pa.int64())), pa.array(first, pa.int64()),
                     pa.array(first + LEAST_PASSAGE, pa.int64()), pa.array(hashes.view(np.int64)),
                     pa.nulls(len(first), pa.list_(pa.int64()))],
                    names=["doc_id", "start", "end", "paragraph", "least"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, end long, paragraph long, least array<long>")


def _texts_of(documents: DataFrame, places: DataFrame) -> DataFrame:
    """doc_id (the paragraph's number) and text of each paragraph, for ``places(doc_id, start, end, paragraph)``."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "paragraph")).alias("places"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["places"].to_pylist()
            ids, out = [], []
            for part in text_arrays.slices(batch["text"]):
                found = text_arrays.words(part)
                for k in range(len(part)):
                    own = places[part.first + k]
                    start, end = (np.array([p[c] for p in own]) + found.bounds[k] for c in ("start", "end"))
                    # rows that share a doc_id may have other texts
                    inside = np.flatnonzero(end <= found.bounds[k + 1])
                    hashes = text_arrays.span_hashes(found.hash[found.bounds[k]:found.bounds[k + 1]], start[inside] - found.bounds[k],
                                                     end[inside] - found.bounds[k]).view(np.int64).tolist()
                    for i, value in zip(inside.tolist(), hashes, strict=True):
                        if value == own[i]["paragraph"]:
                            ids.append(value)
                            out.append(part.data[found.start[start[i]]:found.end[end[i] - 1]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "text"])

    return (documents.join(wanted, "doc_id").select("text", "places").mapInArrow(run, "doc_id long, text string")
            .dropDuplicates(["doc_id"]))


def repeated_passages(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Passages of ``documents(doc_id, text)`` that occur more than once.

    Returns one row for each repeated paragraph or stretch (these may overlap)
    in a passage of at least ``LEAST_PASSAGE`` repeated words: doc_id, start and end (word numbers, the
    end excluded), cluster_id, and removed, which is false for the cluster's
    first occurrence (smallest doc_id, then start).  Null and empty texts and
    rows without a doc_id have none; a repeated row repeats the passages of
    the first, at the same place; other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    found = stored(paragraphs(documents, percent))
    distinct = stored(found.groupBy("paragraph").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count(F.lit(1)).alias("n"), F.min("least").alias("least"))
        # a stretch that occurs once repeats nothing
        .where("n > 1 or least is not null"))
    valued = distinct.select("paragraph", F.explode("least").alias("value"))
    shared = valued.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("value")
    met = valued.join(shared, "value").select("paragraph").distinct()
    places = met.join(distinct, "paragraph").select("first.*", "paragraph")
    groups = set_join.similar_groups(stored(_texts_of(documents, places)), SHINGLE, percent, band_lists, short=True)
    components = groups.select(F.col("doc_id").alias("paragraph"), F.col("component_id").alias("component"))
    clusters = (distinct.join(components, "paragraph", "left")
                .select("paragraph", "n", "first", F.coalesce("component", "paragraph").alias("cluster_id")))
    repeated = (clusters.groupBy("cluster_id").agg(F.sum("n").alias("n"), F.min(F.struct("first.doc_id", "first.start")).alias("kept"))
                .where("n > 1"))
    named = clusters.select("paragraph", "cluster_id").join(repeated.select("cluster_id", "kept"), "cluster_id")
    # gather neighbouring paragraphs of a document to passages
    by_place = Window.partitionBy("doc_id").orderBy("start", "end")
    passages = (found.select("doc_id", "start", "end", "paragraph").join(named, "paragraph")
                # paragraphs and stretches may overlap
                .withColumn("before", F.coalesce(F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-GAP - 1)))
                .withColumn("new", (F.col("start") - F.col("before") > GAP).cast("int"))
                .withColumn("passage", F.sum("new").over(by_place))
                .withColumn("n_words", F.sum(F.greatest(F.col("end") - F.greatest("start", "before"), F.lit(0)))
                            .over(Window.partitionBy("doc_id", "passage"))))
    return passages.where(F.col("n_words") >= LEAST_PASSAGE).select(
        "doc_id", "start", "end", "cluster_id", (F.struct("doc_id", "start") != F.col("kept")).alias("removed"))
