"""Runs of repeated words against a search over all periods and starts, on small made-up texts."""

from __future__ import annotations

import random
import re

from claimforge.llm.periodic_runs import collapse_runs


def plain_runs(words, min_words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(min_words, 3 * q):
                found.setdefault((start, end - start), q)
            start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_texts():
    """Texts with loops of many periods, loops within loops, few different words, and odd rows."""
    texts, pick = [None, "", "  \n", "one", "a " * 23, "a " * 24, "a " * 3000, "A a " * 20, "x y " * 30], random.Random(5)
    for i in range(150):
        letters = "ab" if i % 3 == 0 else "abcdefghijklmnopqrstuvwxyz"
        words = [pick.choice(letters) for _ in range(pick.randint(0, 40))]
        for _ in range(pick.randint(0, 3)):
            period = [pick.choice(letters) for _ in range(pick.randint(1, 40))]
            if i % 4 == 0:
                period = period[:3] * 9 + period
            words += (period * 9)[:pick.randint(1, 8 * len(period))]
            words += [pick.choice(letters) for _ in range(pick.randint(0, 9))]
        texts.append(pick.choice([" ", "\n", "\t \r"]).join(words))
    return texts


def test_runs_match_a_search_over_all_periods(spark):
    texts = made_up_texts()
    rows = [(i if i else None, t, 1) for i, t in enumerate(texts)]
    for min_words in (24, 30):
        found = {r["doc_id"]: r for r in collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"), min_words).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            row, runs = found[i or None], plain_runs(words, min_words)
            assert row["n_words"] == len(words)
            assert [tuple(r) for r in row["runs"]] == runs, text
            dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
            assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_an_empty_table_has_no_runs(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
