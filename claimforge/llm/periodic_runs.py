"""Find stretches of text that repeat themselves, and keep their first round only.

A run is a stretch of words with a smallest period q (words q apart are the
same) that holds at least three periods and cannot be extended.  Looping
generators, templates and broken exports leave such runs.

The search asks where blocks of the text occur again close by.  For each size
of 8, 16, 32, ... words, the text is cut into blocks.  A run whose period lies
between this size and its double holds a whole block that occurs again one
period later.  A suffix array lists all occurrences of a block, and a wavelet
matrix over it finds those in the neighbouring window.  Three or more
occurrences there have equal distances, so the first, the second and the last
describe them all.  Each distance is a candidate period; extending the match
both ways gives the run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm import text_arrays
from claimforge.llm.suffix_index import SuffixIndex

#: A run holds its period this many times at least.
ROUNDS = 3


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = 24) -> np.ndarray:
    """Start, length and period of all runs of ``min_words`` or more, by start and period.

    ``words`` are numbers of the words of several texts; text i holds
    ``words[bounds[i]:bounds[i + 1]]``.  Starts count from the first text.
    """
    least = 1 << (min_words // ROUNDS).bit_length() - 1
    starts, ends = _repeating_parts(words, bounds, least, min_words)
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    # all parts in one sequence, each followed by a number that occurs nowhere else
    length = ends - starts
    at = text_arrays.ranges(np.cumsum(length + 1) - length - 1, length)
    codes = np.empty(int(length.sum()) + len(length), np.int64)
    known = np.unique(words[text_arrays.ranges(starts, length)], return_inverse=True)[1]
    codes[np.cumsum(length + 1) - 1] = len(known) + np.arange(len(length))
    codes[at] = known
    origin = np.zeros(len(codes), np.int64)
    origin[at] = text_arrays.ranges(starts, length)

    index, found = SuffixIndex(codes), []
    for level in range(least.bit_length() - 1, len(index.names)):
        size = 1 << level
        if ROUNDS * size > length.max():
            break
        block = np.arange(0, len(codes), size)
        low, high = index.block_range(level, block)
        again = high - low > 1
        for window in ((1, size), (size, 2 * size))[size > least:]:
            found.append(_candidates(index, block[again], low[again], high[again], window))
    place, period = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    first = place - index.common(place, place + period, backwards=True)
    last = place + period + index.common(place, place + period)
    run = last - first >= np.maximum(min_words, ROUNDS * period)
    runs = np.stack([first[run], last[run], period[run]], axis=1)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a stretch also has all multiples of its period; the smallest one counts
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    out = np.stack([origin[runs[:, 0]], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _repeating_parts(words: np.ndarray, bounds: np.ndarray, size: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the parts in which every ``size`` words occur twice or more in their text; runs lie within them."""
    n = len(words)
    if n < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.flatnonzero(text[:n - size + 1] == text[size - 1:])
    value = text_arrays.span_hashes(words, start, start + size) ^ text_arrays.mix(text[start].astype(np.uint64))
    order = np.argsort(value)
    same = np.flatnonzero(value[order][1:] == value[order][:-1])
    repeated = np.zeros(n + 2, bool)
    repeated[start[order[same]] + 1] = repeated[start[order[same + 1]] + 1] = True
    # the last windows of a text don't reach the first ones of the next, as those between them cross the texts' border
    edge = np.flatnonzero(repeated[1:] != repeated[:-1])
    first, last = edge[::2], edge[1::2] + size - 1
    long = last - first >= min_words
    return first[long], last[long]


def _candidates(index: SuffixIndex, block: np.ndarray, low: np.ndarray, high: np.ndarray, window: tuple[int, int]) -> np.ndarray:
    """Places of blocks and the distances to their next occurrences within the window."""
    count, first, second, last = index.occurrences(low, high, block + window[0], block + window[1])
    some = count > 0
    block, count, first, second, last = (x[some] for x in (block, count, first, second, last))
    step = np.where(count > 1, second - first, 1)
    # if the block and its occurrences lie in one run of this step, their distances are multiples of its period
    inside = (count > 2) & ((first - block) % step == 0) & (index.common(block, block + step) >= first - block)
    number = np.where(inside, 1, np.where(count > 1, (last - first) // step + 1, 1))
    place, step, first = (np.repeat(x, number) for x in (block, step, first))
    return np.stack([place, first + step * text_arrays.ranges(np.zeros(len(number), np.int64), number) - place])


SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def collapse_runs(documents: DataFrame, min_words: int = 24) -> DataFrame:
    """The runs of every text in ``documents(doc_id, text)``, and the text without their repetitions.

    Words are separated by blanks, tabs, line feeds, vertical tabs, form feeds
    and carriage returns.  Returns one row per row: doc_id, n_words, runs
    (start, length and period in words, from word 0 on, by start and period)
    and collapsed: the words that no run holds after its first period, joined
    by single blanks.  A null text has no words, no runs and an empty
    collapsed text.  Null and repeated doc_ids stay; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch["text"]):
                found = text_arrays.words(part, lower=False)
                runs = find_runs(found.hash, found.bounds, min_words)
                yield _rows(batch["doc_id"][part.first:part.first + len(part)], part, found.bounds, runs)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def _rows(doc_ids: pa.Array, part: text_arrays.Texts, bounds: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    cuts = np.searchsorted(runs[:, 0], bounds)
    data, collapsed = part.data.tobytes(), []
    for i, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True)):
        words = data[a:b].split()
        if cuts[i + 1] > cuts[i]:
            # how many runs repeat each word
            change = np.zeros(len(words) + 1, np.int64)
            own = runs[cuts[i]:cuts[i + 1]] - [bounds[i], 0, 0]
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        collapsed.append(b" ".join(words))
    start = runs[:, 0] - np.repeat(bounds[:-1], np.diff(cuts))
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), spans),
         pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])
