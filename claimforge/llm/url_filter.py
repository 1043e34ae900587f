"""Judge web addresses by explicit rules and, where none fits, by the words in them.

Host names run words together (``cheappillsonline``).  A unigram model finds
their most likely split (Viterbi), with word frequencies counted over the texts
of all pages.  A multinomial naive Bayes model then scores the words of host and
path.  It learns from the addresses themselves: those that name one of a few
unwanted topics outright are the examples to block, all others the examples to
allow, so words that keep company with such topics count against an address even
if it names none of them.

Both models are Spark tables that hold every counted word.  The pieces of each
distinct name are joined to the words, and the words of each address to their
weights, so nothing that grows with the pages is collected or broadcast.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.llm.common import stored

#: Topics that mark an address as unwanted when they stand in its host as words.
UNWANTED_TOPICS = (
    "adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "malware", "phishing",
    "pills", "poker", "porn", "slots", "spam", "viagra", "warez", "xxx",
)
#: Common words of host names; they join the counted words, so that a small corpus can split hosts too.
HOST_WORDS = (
    "best", "blog", "book", "buy", "cheap", "city", "club", "data", "deal", "farm", "free", "game", "green", "health",
    "home", "house", "job", "land", "life", "live", "mail", "media", "money", "news", "now", "online", "page", "photo",
    "play", "school", "shop", "site", "sport", "star", "store", "tech", "top", "track", "travel", "video", "web", "win",
    "work", "world",
)
#: A word counts for the split model if the pages' texts hold it so many times.
LEAST_TIMES = 2
#: Weight of a listed word, as a share of all words.
LISTED_SHARE = 1e-4

_WORD = re.compile(r"[a-z]+")
#: Tags, and scripts and styles with what they hold; none goes on past the next one, so unclosed ones take linear time.
_TAG = re.compile(r"<(script|style)\b[^<]*+(?:<(?!/?(?:script|style)\b)[^<]*+)*+</\1\s*>|<[^<>]*+>", re.I)
_LONGEST = 20


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains, and paths that start with ``path``."""

    action: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the longest fitting rule's text and action; null where none fits."""
    found = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.text).alias("rule"), F.lit(r.action).alias("action")))
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    none = F.lit(None).cast("struct<rule:string,action:string>")
    return F.coalesce(*found, none)


def count_words(pages: DataFrame) -> DataFrame:
    """How often each word (a-z) occurs in the pages' texts: ``word``, ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for html in batch["html"]:
                words.update(_WORD.findall(_TAG.sub(" ", html.as_py() or "").lower()))
            kept = {w: n for w, n in words.items() if len(w) <= _LONGEST}
            yield pa.RecordBatch.from_pydict({"word": list(kept), "n": list(kept.values())},
                                             schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

    counted = pages.select("html").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def best_split(name: str, counts: Mapping[str, int], total: int, listed: Collection[str] = ()) -> list[str]:
    """Most likely split of a name into words, under independent frequencies of ``counts`` in ``total`` words."""
    # an unknown piece costs more for each letter, so a known split wins where there is one
    unknown = math.log(total + 1) if total > 1 else 10.0
    cost = {w: -math.log(n / max(total, 1)) for w, n in counts.items()}
    cost |= {w: min(cost.get(w, math.inf), -math.log(LISTED_SHARE)) for w in listed}
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min([(best[start][0] + cost.get(name[start:end], unknown + 3.0 * (end - start)), start)
                         for start in range(max(0, end - _LONGEST), end)]))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1]:end])
        end = best[end][1]
    return out[::-1]


def split_names(names: DataFrame, words: DataFrame, listed: Iterable[str]) -> DataFrame:
    """Every distinct name in ``names(name)`` with its most likely words, given ``words(word, n)``."""
    total, known = words.agg(F.sum("n")).first()[0] or 0, frozenset(listed)
    names = stored(names.distinct().select("name", F.monotonically_increasing_id().alias("id")))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, number in zip(batch["name"].to_pylist(), batch["id"].to_pylist(), strict=True):
                for first in range(0, len(name), 1000):
                    found = list({name[a:b] for a in range(first, min(first + 1000, len(name)))
                                  for b in range(a + 1, min(a + _LONGEST, len(name)) + 1)})
                    yield pa.RecordBatch.from_pydict({"id": [number] * len(found), "word": found})

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [best_split(name, {w["word"]: w["n"] for w in found or ()}, total, known)
                   for name, found in zip(batch["name"].to_pylist(), batch["found"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(out, pa.list_(pa.string()))], names=["name", "words"])

    found = (names.mapInArrow(pieces, "id long, word string").join(words, "word")
             .groupBy("id").agg(F.collect_list(F.struct("word", "n")).alias("found")))
    return names.join(found, "id", "left").select("name", "found").mapInArrow(split, "name string, words array<string>")


def word_weights(examples: DataFrame) -> tuple[DataFrame, float]:
    """Naive Bayes model of ``examples(words, block)``: ``word``, ``weight`` (its log odds of block), and the log odds of any address."""
    number = examples.agg(F.sum(F.col("block").cast("long")).alias("block"), F.count(F.lit(1)).alias("all")).first()
    block = F.col("block").cast("long")
    counts = stored(examples.select(F.explode("words").alias("word"), "block").groupBy("word")
                    .agg(F.sum(block).alias("block"), F.sum(1 - block).alias("allow")))
    total = counts.agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"), F.count(F.lit(1)).alias("words")).first()
    base = math.log(((total["allow"] or 0) + total["words"] + 1) / ((total["block"] or 0) + total["words"] + 1))
    prior = math.log(((number["block"] or 0) + 1) / (number["all"] - (number["block"] or 0) + 1))
    return counts.select("word", (F.log((F.col("block") + 1) / (F.col("allow") + 1)) + base).alias("weight")), prior


def judge(pages: DataFrame, rules: Sequence[Rule], topics: Sequence[str] = UNWANTED_TOPICS) -> DataFrame:
    """Every row of ``pages(page_id, url, html)`` with its verdict.

    Returns page_id, host, path, rule, verdict, block_score (log odds of the
    word model; positive blocks) and host_words (the split host).  The longest
    fitting rule decides; without one, the word model does.  A null address,
    or one without ``://``, has empty host and path, no words, and is allowed.
    Repeated rows are judged alike, each in its own row; an empty table gives
    an empty result; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    addresses = stored(pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long").alias("page_id"),
                                    host.alias("host"), path.alias("path")))

    def names(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), F.lit(0))

    # the last label of a host is no word; a host of one label is
    in_host = names(F.regexp_replace("host", r"(?s)(.)\.[^.]*$", "$1"))
    parts = addresses.select("row", F.size(in_host).alias("n_host"), F.posexplode(F.concat(in_host, names(F.col("path")))).alias("place", "name"))
    words = stored(count_words(pages).where(F.col("n") >= LEAST_TIMES))
    split = stored(split_names(parts.select("name"), words, (*HOST_WORDS, *topics)))
    by_row = parts.join(split, "name").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("place", (F.col("place") < F.col("n_host")).alias("in_host"), "words"))).alias("parts"))
    described = stored(by_row.select(
        "row", F.flatten(F.col("parts.words")).alias("words"),
        F.flatten(F.transform(F.filter("parts", lambda p: p["in_host"]), lambda p: p["words"])).alias("host_words")))
    examples = described.select("words", F.arrays_overlap("host_words", F.array(*map(F.lit, topics))).alias("block"))
    weights, prior = word_weights(examples)
    scores = (described.select("row", F.explode("words").alias("word")).join(weights, "word")
              .groupBy("row").agg((F.sum("weight") + prior).alias("block_score")))
    scored = (addresses.join(described.select("row", "host_words"), "row", "left").join(scores, "row", "left")
              .withColumn("host_words", F.coalesce("host_words", F.array().cast("array<string>"))))
    fitting = matching_rule(F.col("host"), F.col("path"), rules)
    by_words = F.when(F.col("block_score") > 0, F.lit("block")).otherwise(F.lit("allow"))
    return (scored.withColumn("fitting", fitting)
            .select("page_id", "host", "path", F.col("fitting.rule").alias("rule"),
                    F.coalesce("fitting.action", by_words).alias("verdict"), "block_score", "host_words"))
