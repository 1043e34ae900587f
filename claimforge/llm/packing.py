"""Pack tokenized documents into training sequences with little padding.

Best-fit decreasing: documents longer than a sequence are first cut into full
ones; what is left, longest first, goes into the open sequence with the least
room that still holds it.  A segment tree over the possible amounts of room
finds that sequence in logarithmic time.  Each partition packs its own
documents, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.text_arrays import ranges, span_hashes

#: Characters of text packed at once, and split into words at once, which takes many times their memory.
BLOCK_CHARS, SPLIT_CHARS = 4_000_000, 500_000


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as letters from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Endings that an apostrophe joins, by their first letter: the second letter, if they have one.
_CONTRACTIONS = {"s": "", "t": "", "m": "", "d": "", "r": "e", "v": "e", "l": "l"}


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point: white space, letter, number or anything else."""
    kinds = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if (first := unicodedata.category(letter)[0]) in "LN":
            kinds[point] = _LETTER if first == "L" else _NUMBER
        elif letter.isspace() and not 0x1C <= point <= 0x1F:
            kinds[point] = _SPACE
    return kinds


class WordTokenizer:
    """Token ids of texts under a vocabulary that lower-cases texts and merges only within words.

    A word is a run of letters, one digit, a run of other signs, or an
    apostrophe with a short ending; white space is dropped.  The words of many
    texts are found at once with numpy, and tiktoken merges their bytes, many
    times faster than the vocabulary's own library and with the same ids.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        # Lower-cased words hold no "A", so it can stand for the word end.  It joins the last byte before any other merge.
        as_byte, ids, vocabulary = _bytes_of_letters(), {}, Tokenizer.from_file(path)
        for token, number in vocabulary.get_vocab(with_added_tokens=False).items():
            ids[bytes(as_byte[c] for c in token.removesuffix("</w>")) + b"A" * token.endswith("</w>")] = number
        self.merges = tiktoken.Encoding("words", pat_str="[^A]+A", mergeable_ranks=ids, special_tokens={})
        self.ends = np.zeros(max(ids.values()) + 1, bool)
        self.ends[[number for token, number in ids.items() if len(token) > 1 and token.endswith(b"A")]] = True
        self.size = vocabulary.get_vocab_size()
        self.added = {token.content: np.array([number], "<u4") for number, token in vocabulary.get_added_tokens_decoder().items()}
        self.any_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as little-endian unsigned 32-bit numbers.

        Tokens added to the vocabulary, such as the one that ends a text, are
        found in the text as it stands and have one id each.
        """
        split = [self.any_added.split(t) if self.any_added else [t] for t in texts]
        between = self._encode_in_blocks([part for parts in split for part in parts[::2]])
        return [next(between) if len(parts) == 1 else
                np.concatenate([self.added[part] if k % 2 else next(between) for k, part in enumerate(parts)])
                for parts in split]

    def _encode_in_blocks(self, texts: list[str]) -> Iterator[np.ndarray]:
        block = np.cumsum([len(t) for t in texts]) // SPLIT_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        for a, b in pairwise(cuts):
            yield from self._encode_plain(texts[a:b])

    def _encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        # letter by letter, as the vocabulary does: a sigma at a word's end is no exception
        lower = [unicodedata.normalize("NFC", t).replace("\u03a3", "\u03c3").lower() for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in lower])])
        points = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), "<u4")
        if not len(points):
            return [np.zeros(0, "<u4") for _ in texts]
        kind = _kinds()[points]
        last = np.empty(len(points), bool)  # whether a word ends with this character
        last[:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)
        last[starts[1:][starts[1:] > 0] - 1] = True
        self._join_contractions(points, kind, last, set(starts.tolist()))
        seen = kind != _SPACE
        ends = np.flatnonzero(last & seen) + 1
        begins = np.concatenate([[0], ends[:-1]])
        # white space lies only before words; skip it
        spaces = np.concatenate([[0], np.cumsum(~seen)])
        begins += spaces[ends] - spaces[begins]
        _, sample, word = np.unique(span_hashes(points, begins, ends), return_index=True, return_inverse=True)
        ids, stops = self._merge(points, begins[sample], ends[sample])
        length = np.diff(stops)[word]
        out = ids[ranges(stops[:-1][word], length)]
        cuts = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(ends, starts, "right")]
        return [out[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]

    def _merge(self, points: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in these spans, one after the other, and each word's bounds in them."""
        size = ends - begins
        joined = np.full(int(size.sum()) + len(size), ord("A"), "<u4")
        at = ranges(np.cumsum(size + 1) - size - 1, size)
        joined[at] = points[ranges(begins, size)]
        text = joined.tobytes().decode("utf-32-le", "surrogatepass")
        ids = self.merges.encode_to_numpy(text).astype("<u4", copy=False)
        return ids, np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])

    @staticmethod
    def _join_contractions(points: np.ndarray, kind: np.ndarray, last: np.ndarray, starts: set[int]) -> None:
        at = np.flatnonzero(points == ord("'"))
        # an apostrophe after another sign belongs to that run of signs
        at = at[(at == 0) | last[at - 1] | (kind[at - 1] != _OTHER)]
        for i in at[at + 1 < len(points)].tolist():
            if i + 1 in starts or (second := _CONTRACTIONS.get(chr(points[i + 1]))) is None:
                continue
            end = i + 1 + len(second)
            if second and (end >= len(points) or last[i + 1] or chr(points[end]) != second):
                continue
            last[i] = False
            last[end] = True


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, loaded once per process."""
    return WordTokenizer(path)


class OpenSequences:
    """Open sequences by the room they have left, in a segment tree over all amounts of room."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node:
            self.filled[node] += 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.filled[node] -= 1
            node >>= 1
        return room, self.by_room[room].pop()


class Packer:
    """Places documents into sequences of ``size`` tokens; sequence numbers count up from ``first``."""

    def __init__(self, size: int, first: int = 0):
        self.size, self.next, self.open = size, first, OpenSequences(size)

    def place(self, lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
        """Pieces (document, start, length, sequence, offset) for documents of these lengths."""
        pieces, rest = [], []
        for document, length in enumerate(lengths):
            full = length // self.size
            for k in range(full):
                pieces.append((document, k * self.size, self.size, self.next, 0))
                self.next += 1
            if length % self.size:
                rest.append((length % self.size, document, full * self.size))
        for length, document, start in sorted(rest, key=lambda r: (-r[0], r[1])):
            found = self.open.take_tightest(length)
            if found is None:
                found = self.size, self.next
                self.next += 1
            room, sequence = found
            pieces.append((document, start, length, sequence, self.size - room))
            if room > length:
                self.open.add(room - length, sequence)
        return pieces


SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(documents: DataFrame, vocabulary: str | None = None, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Token sequences of at most ``size`` ids from all of ``documents(doc_id, text)``.

    Returns one row for each piece of a document: doc_id, start (ids of the
    document before it), length, ids_crc32, doc_tokens, sequence_id, offset
    (place in the sequence) and ids (little-endian unsigned 32-bit).  Every
    document ends with ``end_id``, so a null or empty text is one token long.
    Repeated rows are packed as often as they occur; null ids stay null; other
    columns are ignored.  ``vocabulary`` is a tokenizer file that every
    executor can open (default: ``word_bpe_49k.json`` in TOKENIZER_DIR).
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        task = TaskContext.get()
        packer = Packer(size, (task.partitionId() if task else 0) << 36)
        for batch in batches:
            for part in text_blocks(batch):
                texts = [t or "" for t in part["text"].to_pylist()]
                ids = [i.tobytes() + end for i in tokenizer.encode(texts)]
                yield _rows(part["doc_id"].to_pylist(), ids, packer.place([len(i) // 4 for i in ids]))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``BLOCK_CHARS`` bytes of text (a longer text is a part of its own)."""
    length = np.array([0 if t is None else t for t in pa.compute.binary_length(batch["text"]).to_pylist()], np.int64)
    part = np.cumsum(length) // BLOCK_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def _rows(doc_ids: list[int], ids: list[bytes], pieces: list[tuple[int, int, int, int, int]]) -> pa.RecordBatch:
    cut = [ids[d][4 * start:4 * (start + length)] for d, start, length, _, _ in pieces]
    columns = {
        "doc_id": pa.array([doc_ids[p[0]] for p in pieces], pa.int64()),
        "start": pa.array([p[1] for p in pieces], pa.int64()),
        "length": pa.array([p[2] for p in pieces], pa.int64()),
        "ids_crc32": pa.array([zlib.crc32(c) for c in cut], pa.int64()),
        "doc_tokens": pa.array([len(ids[p[0]]) // 4 for p in pieces], pa.int64()),
        "sequence_id": pa.array([p[3] for p in pieces], pa.int64()),
        "offset": pa.array([p[4] for p in pieces], pa.int64()),
        "ids": pa.array(cut, pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)
