"""Token files against the vocabulary's own library, on small made-up texts."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from claimforge.llm import token_files
from claimforge.llm.packing import word_tokenizer
from claimforge.sources.tables import scratch_root

TEXTS = [(5, "Five words are in here"), (2, None), (9, ""), (-3, "<|endoftext|> starts this one"), (7, "é ΟΔΟΣ 123"),
         (5, "the same number again"), (None, "no number"), (4, "word " * 5000)]


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 2000)
    monkeypatch.setattr(token_files, "READ_IDS", 10)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    documents = spark.createDataFrame([(i, t, 0) for i, t in TEXTS], "doc_id long, text string, start int").coalesce(1)
    path = scratch_root(spark)
    token_files.write(documents, path)

    wanted, start = [], 0
    for i, text in sorted(TEXTS, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        wanted.append((i, start, ids))
        start += len(ids)
    found = token_files.read(spark, path).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found] == wanted

    corpus = token_files.TokenFiles(path)
    assert len(corpus.layout["shards"]) > 1 and len(corpus) == len(TEXTS)
    everything = [x for *_, ids in wanted for x in ids]
    for at, length in ((0, 7), (3, 6000), (start - 2, 50), (start, 5)):
        assert corpus.window(at, length).tolist() == everything[at:at + length]


def test_an_empty_corpus_gives_empty_files(spark):
    path = scratch_root(spark)
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), path)
    assert token_files.read(spark, path).count() == 0 and len(token_files.TokenFiles(path)) == 0


def test_long_batches_are_split_into_words_in_small_blocks():
    tokenizer = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["made-up words, repeated " * 400] * 400 + [""]
    one, none = tokenizer.encode([texts[0], ""])
    tracemalloc.start()
    found = tokenizer.encode(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(np.array_equal(ids, one) for ids in found[:-1]) and np.array_equal(found[-1], none)
    assert peak < 100_000_000
