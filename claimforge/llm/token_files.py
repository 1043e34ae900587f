"""Token ids of a corpus as flat binary files that trainers can memory-map.

A folder holds, for each shard k:

* ``k.ids``: the token ids of its documents one after the other, as unsigned
  little-endian numbers of 16 bits (32 if the vocabulary needs them);
* ``k.ends``: for each document the number of ids up to its end, 64 bits;
* ``k.docs``: the doc_id of each document, 64 bits.

``layout.json`` gives the width of an id and, for each shard, how many
documents and ids come before it.  These bases are prefix sums of the shards'
counts, so a document's place in the whole corpus is its shard's base plus its
place in the shard.  Documents lie in ascending order of doc_id.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm.packing import text_blocks, word_tokenizer

#: Bytes of text in one shard, about; a document is never split.
SHARD_BYTES = 128_000_000
#: Ids handed to Spark at once when files are read (a longer document comes alone).
READ_IDS = 1_000_000
#: Stands for a missing doc_id in the files.
NO_ID = np.iinfo(np.int64).min


def width(vocabulary: str) -> int:
    """Bytes of one id in the files."""
    return 2 if word_tokenizer(vocabulary).size <= 1 << 16 else 4


def write(documents: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 1) -> None:
    """Write ``documents(doc_id, text)`` as token files into the new folder ``path``.

    Each document ends with ``end_id``; a null or empty text consists of it
    alone.  Rows without a doc_id come first.  Rows that share one are all
    written, in the order of the input.  Other columns are ignored.

    ``path`` must be a folder that every executor reaches, as a path or an
    address that pyarrow can open.  A task writes under names of its own and
    renames its files when they are complete, so a repeated task does no harm.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], kind := f"<u{width(vocabulary)}").tobytes()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("place"))
    shards = max((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1,
                 int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(path)
        shard, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        n_docs = n_ids = 0
        names = {part: f"{folder}/{shard}.{part}" for part in ("ids", "ends", "docs")}
        out = {part: files.open_output_stream(f"{name}.{attempt}") for part, name in names.items()}
        tokenizer = word_tokenizer(vocabulary)
        for part in (part for batch in batches for part in text_blocks(batch)):
            ids = tokenizer.encode([t or "" for t in part["text"].to_pylist()])
            for one in ids:
                out["ids"].write(one.astype(kind).tobytes() + end)
            ends = n_ids + np.cumsum([len(one) + 1 for one in ids])
            out["ends"].write(ends.astype("<i8").tobytes())
            out["docs"].write(part["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            n_docs, n_ids = n_docs + len(ends), int(ends[-1])
        for part, name in names.items():
            out[part].close()
            files.move(f"{name}.{attempt}", name)
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "docs": pa.array([n_docs], pa.int64()),
                                          "ids": pa.array([n_ids], pa.int64())})

    files, folder = _open(path)
    files.create_dir(folder)
    counts = (rows.repartitionByRange(shards, "doc_id", "place").sortWithinPartitions("doc_id", "place").mapInArrow(
        run, "shard int, docs long, ids long").collect())
    counts = sorted(c for c in counts if c.docs)
    layout = {
        "width": width(vocabulary),
        "shards": [c.shard for c in counts],
        "first_doc": list(accumulate((c.docs for c in counts), initial=0)),
        "first_id": list(accumulate((c.ids for c in counts), initial=0)),
    }
    with files.open_output_stream(f"{folder}/layout.json") as out:
        out.write(json.dumps(layout).encode())


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    files, folder = pa.fs.FileSystem.from_uri(path)
    return files, folder.rstrip("/")


class TokenFiles:
    """Random access to a folder of token files; a trainer can slice documents or windows out of them."""

    def __init__(self, path: str):
        self.files, self.folder = _open(path)
        with self.files.open_input_stream(f"{self.folder}/layout.json") as f:
            self.layout = json.loads(f.read())
        self.first_doc, self.first_id = (np.array(self.layout[k], np.int64) for k in ("first_doc", "first_id"))

    def __len__(self) -> int:
        return int(self.first_doc[-1])

    def shard(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """doc_ids of the k-th shard, where each document ends, and all ids; mapped into memory if the files are local."""
        return tuple(self._array(f"{self.layout['shards'][k]}.{kind}", width)
                     for kind, width in (("docs", "<i8"), ("ends", "<i8"), ("ids", f"<u{self.layout['width']}")))

    def _array(self, name: str, kind: str) -> np.ndarray:
        if isinstance(self.files, pa.fs.LocalFileSystem):
            return np.memmap(f"{self.folder}/{name}", kind, "r")
        with self.files.open_input_stream(f"{self.folder}/{name}") as f:
            return np.frombuffer(f.read(), kind)

    def window(self, start: int, length: int) -> np.ndarray:
        """``length`` ids of the whole corpus from the ``start``-th on, fewer at its end."""
        parts, stop = [], min(start + length, int(self.first_id[-1]))
        while start < stop:
            k = int(np.searchsorted(self.first_id, start, "right")) - 1
            base = int(self.first_id[k])
            parts.append(self.shard(k)[2][start - base:stop - base])
            start += len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, f"<u{self.layout['width']}")


def read(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the token files at ``path``: doc_id, start (ids of all documents before it), ids (32 bits each)."""
    shards = len(TokenFiles(path).layout["shards"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus = TokenFiles(path)
        for k in (k for batch in batches for k in batch["id"].to_pylist()):
            docs, ends, ids = corpus.shard(k)
            first = 0
            while first < len(docs):
                begin = int(ends[first - 1]) if first else 0
                last = max(int(np.searchsorted(ends, begin + READ_IDS, "right")), first + 1)
                cuts = np.concatenate([[begin], ends[first:last]])
                wide = ids[begin:int(cuts[-1])].astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs[first:last], pa.int64(), mask=docs[first:last] == NO_ID),
                    "start": pa.array(corpus.first_id[k] + cuts[:-1]),
                    "ids": pa.Array.from_buffers(pa.large_binary(), last - first, [
                        None, pa.py_buffer(4 * (cuts - begin)), pa.py_buffer(wide)]).cast(pa.binary()),
                })
                first = last

    return spark.range(0, shards, 1, max(shards, 1)).mapInArrow(run, "doc_id long, start long, ids binary")
