"""Remove every byte that an earlier, equal string of 100 bytes already covers.

Equal strings must meet in one task, but texts need not be sorted whole.  The
smallest hash of a string's 32-byte pieces depends on the string alone, so it
serves as its anchor: strings with different anchors differ.  Equal stretches of
text around one anchor count once: the later ones are covered whole by the
first, which alone is compared with the different stretches of its anchor.

Within a task, common prefixes are found by increasing length.  Suffixes that
start with the same few bytes form an interval.  Each step extends all
intervals backwards at once by the block of text that stands before each of
their suffixes (the Burrows-Wheeler column, a block wide), and drops intervals
that shrink to one suffix.  It stops at the wanted length, so longer matches
cost nothing more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm import text_arrays
from claimforge.llm.common import stored

#: Bytes of the pieces whose smallest hash is a string's anchor.
PIECE = 32
#: Groups of anchors that a task takes one after the other, so that it holds little text at once.
GROUPS_PER_TASK = 32

_U64 = np.uint64


def _stretches(part: text_arrays.Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: text, first start, end of the starts, anchor, its places, and a hash of the bytes."""
    piece = text_arrays.window_hashes(part, PIECE)
    none = np.zeros(0, np.int64)
    width = length - PIECE + 1  # pieces of a string
    if len(part.data) < length:
        return none, none, none, none, none, none
    low, reach = piece, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
    starts = text_arrays.ranges(part.bounds[:-1], np.maximum(np.diff(part.bounds) - length + 1, 0))
    if not len(starts):
        return none, none, none, none, none, none
    anchor = low[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    # texts can touch, so the starts of one end where the next text begins
    text = np.searchsorted(part.bounds, starts[first], "right") - 1
    # text that repeats itself has its anchor more than once in a run
    span = starts[last] - starts[first] + width
    same = piece[text_arrays.ranges(starts[first], span)] == np.repeat(anchor[first], span)
    times = np.add.reduceat(same.astype(np.int32), np.concatenate([[0], np.cumsum(span)[:-1]]))
    content = text_arrays.span_hashes(piece, starts[first], starts[first] + span)
    return text, starts[first], starts[last] + 1, anchor[first].view(np.int64), times, content.view(np.int64)


def _repeated_places(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    """doc_id, start, end (of the string starts), anchor and copied for every stretch whose anchor has several places.

    A copied stretch equals an earlier one; the others are to be compared.
    Each text is hashed once.  Its stretches travel as packed columns, one row
    for each bucket of anchors.
    """
    kinds = {"anchor": "<i8", "content": "<i8", "doc_id": "<i8", "start": "<i4", "end": "<i4", "times": "<i4"}

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in kinds.items()}
            for part in text_arrays.slices(batch["text"]):
                text, start, end, anchor, times, content = _stretches(part, length)
                from_text = part.bounds[text]
                columns = (anchor, content, ids[part.first + text], start - from_text, end - from_text, times)
                for (name, kind), column in zip(kinds.items(), columns, strict=True):
                    found[name].append(column.astype(kind))
            whole = {name: np.concatenate(columns) for name, columns in found.items()}
            bucket = whole["anchor"].view(_U64) % _U64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=_U64))
            filled = np.flatnonzero(np.diff(cuts))
            packed = [[text_arrays.pack(column[cuts[b]:cuts[b + 1]]) for b in filled]
                      for column in (c[order] for c in whole.values())]
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *(pa.array(c, pa.binary()) for c in packed)],
                                             names=["bucket", *kinds])

    def keep(table: pa.Table) -> pa.Table:
        columns = {name: text_arrays.unpack(table[name].to_pylist(), kind) for name, kind in kinds.items()}
        order = np.lexsort([columns[name] for name in ("start", "doc_id", "content", "anchor")])
        anchor, content, doc, start, end, times = (columns[name][order] for name in kinds)
        other = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        leads = other | np.concatenate([[True], content[1:] != content[:-1]])
        leader = np.flatnonzero(leads)[np.cumsum(leads) - 1]
        copied = (doc != doc[leader]) | (start != start[leader])  # a repeated row is no copy of itself
        places = np.add.reduceat(np.where(leads, times, 0).astype(np.int64), np.flatnonzero(other))
        kept = copied | (leads & (places[np.cumsum(other) - 1] > 1))
        return pa.table({"doc_id": doc[kept], "start": start[kept], "end": end[kept], "anchor": anchor[kept],
                         "copied": copied[kept]})

    packed = documents.mapInArrow(deal, "bucket int, " + ", ".join(f"{name} binary" for name in kinds))
    return packed.groupBy("bucket").applyInArrow(keep, "doc_id long, start int, end int, anchor long, copied boolean")


def equal_strings(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of strings of ``length`` bytes that occur twice or more in these texts, and their intervals' numbers."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    blocks = -(-length // PIECE) - 1
    depth = length - blocks * PIECE
    suffix = np.flatnonzero(np.arange(len(data)) + depth <= ends)
    hashes = text_arrays.window_hashes(text_arrays.Texts(0, data, bounds), depth)
    interval = _intervals(hashes[suffix])
    before = text_arrays.window_hashes(text_arrays.Texts(0, data, bounds), PIECE) if blocks else hashes
    begins = np.repeat(bounds[:-1], np.diff(bounds))
    for _ in range(blocks):
        kept = interval >= 0
        suffix, interval = suffix[kept], interval[kept]
        kept = suffix - PIECE >= begins[suffix] if len(suffix) else kept[:0]
        suffix, interval = suffix[kept] - PIECE, interval[kept]
        interval = _intervals(text_arrays.mix(before[suffix] ^ text_arrays.mix(interval.astype(_U64))))
    return suffix[interval >= 0], interval[interval >= 0]


def _intervals(keys: np.ndarray) -> np.ndarray:
    """The interval of each suffix; -1 for those that are alone."""
    _, interval, count = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(count[interval] > 1, interval, -1) if len(keys) else np.zeros(0, np.int64)


def _repeats(length: int) -> Callable[[pa.Table], pa.Table]:
    """Byte ranges of one bucket's stretches that earlier strings cover."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        doc, at = table["doc_id"].to_numpy(), table["start"].to_numpy().astype(np.int64)
        pieces = table["piece"].to_pylist()
        data = np.frombuffer(b"".join(pieces), np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        start, interval = equal_strings(data, bounds, length)
        own = np.searchsorted(bounds, start, "right") - 1
        place, document = at[own] + start - bounds[own], doc[own]
        order = np.lexsort((place, document, interval))
        place, document, interval = place[order], document[order], interval[order]
        first = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1]])) if len(interval) else order
        leader = np.repeat(first, np.diff(np.append(first, len(interval)))) if len(interval) else order
        later = (place != place[leader]) | (document != document[leader])
        place, document = place[later], document[later]
        order = np.lexsort((place, document))
        place, document = place[order], document[order]
        new = np.ones(len(place), bool)
        new[1:] = (document[1:] != document[:-1]) | (place[1:] > place[:-1] + length)
        runs = np.flatnonzero(new)
        stops = np.append(runs[1:], len(place)) - 1 if len(place) else runs
        return pa.table({"doc_id": pa.array(document[runs], pa.int64()), "start": pa.array(place[runs], pa.int64()),
                         "end": pa.array(place[stops] + length, pa.int64())})

    return run


def _pieces(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of each stretch in ``places(doc_id, start, end, anchor)``."""
    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "anchor")).alias("places"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, p["start"], p["anchor"], raw[p["start"]:p["end"] - 1 + length])
                    for doc, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places")), strict=True)
                    for raw in [text.encode()] for p in places]
            doc, start, anchor, piece = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(start, pa.int32()),
                                              pa.array(anchor, pa.int64()), pa.array(piece, pa.binary())],
                                             names=["doc_id", "start", "anchor", "piece"])

    return documents.join(wanted, "doc_id").select("doc_id", "text", "places").mapInArrow(
        run, "doc_id long, start int, anchor long, piece binary")


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Every row of ``documents(doc_id, text)`` without bytes covered by an earlier equal string of ``length`` bytes.

    Earlier means a smaller doc_id, or the same one and an earlier start;
    strings never span documents, and all are judged on the input.  Returns
    doc_id, n_bytes, spans (removed byte ranges, the end excluded) and kept
    (the remaining UTF-8 bytes).  A null text counts as an empty one.  Rows
    without a doc_id are returned whole and cover nothing.  A repeated row is
    the same document, so it removes nothing from the first.  Other columns
    are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = rows.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = stored(_repeated_places(known, length, tasks))
    copies = places.where("copied").select("doc_id", F.col("start").cast("long"), (F.col("end") - 1 + length).cast("long").alias("end"))
    pieces = _pieces(known, places.where("not copied"), length)
    spans = stored(pieces.groupBy(F.pmod("anchor", F.lit(GROUPS_PER_TASK * tasks)).alias("bucket"))
                   .applyInArrow(_repeats(length), "doc_id long, start long, end long"))
    by_document = spans.unionAll(copies).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["found"].to_pylist(), strict=True):
                raw, merged, left, at = text.encode(), [], [], 0
                for span in found or ():
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(dict(span))
                for span in merged:
                    left.append(raw[at:span["start"]])
                    at = span["end"]
                sizes.append(len(raw))
                spans.append(merged)
                kept.append(b"".join(left) + raw[at:])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, kind),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    return rows.join(by_document, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
