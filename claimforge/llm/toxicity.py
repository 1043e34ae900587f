"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of insults drives the features: how dense they are, how close they
stand to words that address the reader, and how often they hide behind signs
(``st*pid``).  The rates of capitals and exclamation marks add the tone.  The
lexicon starts from a short list and grows by word beginnings that labelled
toxic texts share and clean ones lack, so it covers other languages too.
Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.common import stored

#: Insults to start from; labelled texts add to them.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: Word beginnings learned at most, and the share of toxic texts that must hold one.
MOST_TERMS, LEAST_TOXIC_SHARE = 2000, 0.01
#: Labelled texts used at most, so that training takes the same time and memory for any corpus.
MOST_LABELLED = 20_000

FEATURES = ("insults", "insult_density", "distinct_insults", "near_reader", "hidden_insults", "hidden_rate",
            "capitals", "exclamations", "signs", "length")

_WORD = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"(?<![^\W\d_])[^\W\d_]+(?:[*@$!|013457]+[^\W\d_]+)+")
_UNHIDE = str.maketrans("@$!|013457", "asiioieast")
_READER = re.compile(r"\b(you|your|yours|yourself|ur|du|dich|dir|dein\w*|tu|toi|ton|ta|tes|vous|votre|usted|tú|te|ti)\b", re.I)
_CAPITALS = bytes(range(65, 91))
_SIGNS = b"!\"#$%&*?@<>|~^"


def _automaton(terms: Iterable[str]):
    import ahocorasick

    machine = ahocorasick.Automaton()
    for term in terms:
        machine.add_word(term, term)
    machine.make_automaton()
    return machine


def _word_starts(text: str) -> set[str]:
    """The text's words (lower case) and their beginnings of four to six letters."""
    out: set[str] = set()
    for word in set(_WORD.findall(text.lower())):
        out.update((word[:4], word[:5], word[:6], word) if len(word) > 3 else ())
    return out


def features(text: str, machine) -> tuple[float, ...]:
    """The numbers named in FEATURES, all rates per word or character."""
    lower, raw = text.lower(), text.encode(errors="replace")
    words, size = max(text.count(" ") + text.count("\n") + 1, 1), max(len(raw), 1)
    found: dict[int, str] = {}
    if len(machine):
        for end, term in machine.iter(lower):
            start = end - len(term) + 1
            if (start == 0 or not lower[start - 1].isalpha()) and len(found.get(start, "")) < len(term):
                found[start] = term
    near = sum(bool(_READER.search(lower[max(0, s - 40):s + 60])) for s in found)
    hidden = _HIDDEN.findall(text)
    insults = sum(any(len(t) == e + 1 or e - len(t) == -1 for e, t in machine.iter(h.lower().translate(_UNHIDE).replace("*", "")))
                  for h in hidden) if hidden and len(machine) else 0
    return (
        float(np.log1p(len(found))), len(found) / words, float(len(set(found.values()))), near / words, float(insults),
        len(hidden) / words, (size - len(raw.translate(None, _CAPITALS))) / size, raw.count(b"!") / words,
        (size - len(raw.translate(None, _SIGNS))) / size, float(np.log1p(words)),
    )


def learn_lexicon(examples: DataFrame) -> list[str]:
    """Word beginnings typical of toxic texts in ``examples(text, toxic)``, with the starting list."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[toxic.as_py()].update(_word_starts(text.as_py() or ""))
            terms = list(seen[1].keys() | seen[0].keys())
            yield pa.RecordBatch.from_pydict({"term": terms, "toxic": [seen[1][t] for t in terms],
                                              "clean": [seen[0][t] for t in terms]})

    total = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if not total.get(1):
        return list(INSULTS)
    odds = (F.col("toxic") / total[1]) / ((F.col("clean") + 0.5) / (total.get(0, 0) + 1))
    rows = (examples.mapInArrow(count, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("toxic") >= max(3.0, LEAST_TOXIC_SHARE * total[1])) & (odds > 20))
            .orderBy(F.desc("toxic"), "term").limit(MOST_TERMS).collect())
    return sorted({*INSULTS, *(r["term"] for r in rows)})


def with_features(rows: DataFrame, lexicon: Sequence[str]) -> DataFrame:
    """The columns of ``rows`` other than ``text``, and the FEATURES of that text."""
    terms = tuple(lexicon)
    kept = [c for c in rows.columns if c != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton(terms)
        for batch in batches:
            found = np.array([features(t.as_py() or "", machine) for t in batch["text"]], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, found.T)], names=[*kept, *FEATURES])

    schema = rows.select(*kept).schema
    for name in FEATURES:
        schema = schema.add(name, "double")
    return rows.mapInArrow(run, schema)


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without toxic and clean examples, the lexicon alone decides."""

    lexicon: list[str]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) of every row in ``documents(doc_id, text)``.

        A null text counts as an empty one; repeated rows get equal scores;
        other columns are ignored.
        """
        return self._scored(documents.select(F.col("doc_id").cast("long"), "text"))

    def filter(self, documents: DataFrame, below: float) -> DataFrame:
        """The rows of ``documents`` that score under ``below``, with all their columns."""
        rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), "text")
        return self._scored(rows).where(F.col("score") < below).select("document.*")

    def _scored(self, rows: DataFrame) -> DataFrame:
        measured = with_features(rows, self.lexicon)
        if self.trees is None:
            score = 1 - F.exp(-F.col("distinct_insults") / 2)
        else:
            measured = self.calibration.transform(_margins(self.trees, measured))
            score = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
        return measured.select(*[c for c in rows.columns if c != "text"], score.alias("score"))


def _margins(trees: GBTClassificationModel, measured: DataFrame) -> DataFrame:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(measured)
    out = trees.transform(vectors).withColumn("margin", vector_to_array("probability")[1])
    return out.drop("prediction", "rawPrediction", "probability", "vector")


def fit(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Train on the texts of ``documents(doc_id, text)`` that ``labels(doc_id, toxic)`` marks 0 or 1.

    At most ``most`` labelled documents are used, chosen by a hash of their id.
    Half of them teach the lexicon, three tenths the trees and the rest the
    calibration, so no step sees features fitted to its own examples.  Null
    labels are ignored; of several labels for one document, toxic wins.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # bounded by ``most`` rows of two numbers
    examples = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                      .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))))
    lexicon = learn_lexicon(examples.where("part < 5").select("text", "toxic"))
    measured = with_features(examples.where("part >= 5"), lexicon).cache()
    try:
        trained, held = measured.where("part < 8"), measured.where("part >= 8")
        if min(d.select("toxic").distinct().count() for d in (trained, held)) < 2:
            return ToxicityModel(lexicon)
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(trained.coalesce(2))
        trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=20, maxDepth=3, seed=7).fit(vectors)
        calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(_margins(trees, held))
        return ToxicityModel(lexicon, trees, calibration)
    finally:
        measured.unpersist()
