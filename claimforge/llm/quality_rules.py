"""Filter documents by simple measures whose cutoffs keep a promise about good documents.

Each rule rejects documents with too much (or too little) of one measure.  For
each stratum, labelled examples choose its cutoff: the strictest one for which
an exact binomial test shows, with high confidence, that only a small share of
good documents is lost.  Cutoffs are tested from lenient to strict until one
fails, which needs no correction; the numbers of rules and strata are
corrected for.  A stratum without enough examples gets no cutoff at all.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.llm import text_arrays
from claimforge.llm.common import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: Measures that the rules cut off from above, as ratios of the counts.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}
#: Steps in which cutoffs are tried, as ratios; the strictest first.
STEPS = tuple(round(0.02 * k, 2) for k in range(1, 51))
#: Share of good documents that all rules together may reject, and the chance that they reject more.
MOST_LOST, RISK = 0.02, 0.05

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_words(found: text_arrays.Words, window: int = 8) -> np.ndarray:
    """For each text, its words in runs of ``window`` words that occur twice or more in it."""
    count = np.diff(found.bounds)
    runs = np.maximum(count - window + 1, 0)
    owner = np.repeat(np.arange(len(count)), runs)
    first = text_arrays.ranges(found.bounds[:-1], runs)
    if not len(first):
        return np.zeros(len(count), np.int64)
    hashes = np.zeros(len(first), np.uint64)
    for k in range(window):
        hashes = text_arrays.mix(hashes + found.hash[first + k])
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    repeated = np.zeros(len(first), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    steps = np.zeros(len(found.hash) + 1, np.int64)
    np.add.at(steps, first[repeated], 1)
    np.add.at(steps, first[repeated] + window, -1)
    return _per_text(np.cumsum(steps)[:-1] > 0, found.bounds)


def _duplicate_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines)), len(lines)


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, stratum (the language) and COUNTS for each row of ``documents(doc_id, text, lang)``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_arrays.slices(batch["text"]):
                found = text_arrays.words(part, lower=False)
                data, rows = part.data, slice(part.first, part.first + len(part))
                lines = [_duplicate_lines(t.as_py() or "") for t in batch["text"][rows]]
                columns = {
                    "doc_id": batch["doc_id"][rows], "stratum": batch["stratum"][rows],
                    "n_words": np.diff(found.bounds),
                    # a character's first byte is no continuation byte
                    "word_chars": _per_text(((data & 0xC0) != 0x80) & ~_SPACE[data], part.bounds),
                    "n_symbols": _per_text(_SYMBOL[data], part.bounds),
                    "n_dup_lines": [d for d, _ in lines], "n_repeat_words": _repeated_words(found),
                    "n_lines": [n for _, n in lines],
                    "n_capitals": _per_text((data >= 65) & (data <= 90), part.bounds),
                }
                yield pa.RecordBatch.from_pydict({k: v if k in ("doc_id", "stratum") else pa.array(v, pa.int64())
                                                  for k, v in columns.items()})

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    return rows.mapInArrow(run, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def share_is_below(lost: int, total: int, most: float, risk: float) -> bool:
    """Exact binomial test: ``lost`` of ``total`` would be this few with at most chance ``risk`` if the share were ``most``."""
    if not total:
        return False
    log = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
           + k * math.log(most) + (total - k) * math.log1p(-most) for k in range(lost + 1)]
    top = max(log)
    return top + math.log(sum(math.exp(x - top) for x in log)) <= math.log(risk)


@dataclass(frozen=True)
class Cutoff:
    """Reject documents of ``stratum`` whose measure ``rule`` is ``above`` or more."""

    stratum: str
    rule: str
    above: float


def _ratio(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, most_lost: float = MOST_LOST, risk: float = RISK) -> list[Cutoff]:
    """Cutoffs for the documents in ``measured``, from ``labels(doc_id, quality)`` with 1 for good ones.

    A cutoff is used only if, among the labelled documents, it rejects more bad
    ones than good ones.  Spark counts the examples by stratum, rule, step and
    label; only these counts reach the driver.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    step = [F.struct(F.lit(r).alias("rule"), F.least(F.floor(_ratio(r) / 0.02 + 1e-9), F.lit(len(STEPS))).alias("step"))
            for r in RULES]
    rows = (measured.join(known, "doc_id").select("stratum", "good", F.explode(F.array(*step)).alias("s"))
            .groupBy("stratum", "good", "s.rule", "s.step").count().collect())
    counts: dict[tuple[str, str], np.ndarray] = defaultdict(lambda: np.zeros((2, len(STEPS) + 1), np.int64))
    for r in rows:
        counts[r["stratum"], r["rule"]][int(r["good"]), int(r["step"])] += r["count"]
    out = []
    for (stratum, rule), table in sorted(counts.items()):
        bad, good = table[:, ::-1].cumsum(1)[:, ::-1]  # documents at or above each step
        best, best_gain = None, 0
        for k in range(len(STEPS), 0, -1):
            if not share_is_below(int(good[k]), int(good[0]), most_lost / len(RULES), risk / len(counts)):
                break
            if (gain := int(bad[k] - good[k])) > best_gain:
                best, best_gain = STEPS[k - 1], gain
        if best is not None:
            out.append(Cutoff(stratum, rule, best))
    return out


def apply_rules(documents: DataFrame, labels: DataFrame, most_lost: float = MOST_LOST, risk: float = RISK) -> DataFrame:
    """Every row of ``documents(doc_id, text, lang)`` with its counts and the rules that reject it.

    Returns doc_id, stratum, COUNTS and ``failed``, an array of rule names that
    is empty for kept documents.  A null or empty text has zero counts and
    fails no rule; a null language is a stratum of its own; repeated rows are
    judged alike; other columns are ignored.
    """
    measured = stored(measure(documents))
    cutoffs = choose_cutoffs(measured, labels, most_lost, risk)
    failed = [F.when((F.col("stratum") == c.stratum) & (_ratio(c.rule) >= c.above - 1e-9), F.lit(c.rule)) for c in cutoffs]
    names = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return measured.withColumn("failed", names)
