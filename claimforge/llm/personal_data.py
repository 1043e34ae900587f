"""Find personal data in texts, with a span classifier trained without labelled examples.

Strict formats (addresses, card and phone numbers) are personal data by rule.
Wider patterns also match harmless numbers, so three labelers judge each
candidate: a format check, a gazetteer of providers, country codes and
reserved numbers, and the words before it.  Each votes yes, no or nothing.
Expectation-maximisation (Dawid and Skene's model) estimates from their
agreement how reliable each one is, and so how likely each candidate is
personal data.  A logistic model of the candidates' own features then learns
those probabilities and decides about the candidates.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strict formats first, in the order in which spans with equal starts are listed.
STRICT = ("email", "ip", "card", "phone")
WIDE = ("hidden_email", "local_phone", "national_id", "account", "name", "street")
KINDS = STRICT + WIDE

# Patterns that start with a long run look for it only where it begins, so unbroken texts take linear time.
_MAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_WIDE = {
    # name (at) host (dot) com
    "hidden_email": re.compile(r"(?<![A-Za-z0-9._+-])[A-Za-z0-9._+-]+ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]+)+"),
    # (555) 010-1234, 555-010-1234
    "local_phone": re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
    # 000-00-0000
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    # international bank account numbers
    "account": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])"),
    # Ann B. Example
    "name": re.compile(r"[A-Z](?<![A-Za-z0-9].)[a-z]{1,20}(?: [A-Z]\.)? [A-Z][a-z]{1,20}\b"),
    # 12 Long Example Street
    "street": re.compile(r"(?<![0-9A-Za-z.,-])[0-9]{1,5} (?:[A-Z][a-z]{1,20} ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Way|Place)\b"),
}

#: Words that announce personal data, and words that announce other numbers.
_PERSONAL_CUE = re.compile(r"\b(phone|call|tel|fax|mobile|mail|contact|card|visa|ssn|social security|account|iban|reach|"
                           r"mr|mrs|ms|dr|name|named|dear|signed|patient|address|lives|resides|residence|home)\b", re.I)
_OTHER_CUE = re.compile(r"\b(version|release|order|invoice|isbn|issn|page|section|serial|model|part|example|build)\b", re.I)
#: Endings of mail hosts, and area codes that are never dialled to reach a person.
_PROVIDERS = ("com", "net", "org", "edu", "gov", "de", "fr", "es", "uk")
_FREE_AREA_CODES = ("800", "888", "877", "866", "855", "844", "833", "900")
#: Common given names in English, French, German and Spanish.
_GIVEN_NAMES = frozenset(
    "Adam Alice Amy Andrea Andrew Ana Angela Anna Anne Anthony Antonio Barbara Benjamin Brian Carlos Carmen Carol Catherine "
    "Charles Charlotte Christine Christopher Claire Claudia Daniel David Deborah Diana Donald Dorothy Edward Elena Elizabeth "
    "Emily Emma Eric Eva Francisco Frank George Hannah Hans Heather Helen Henry Isabel Jack Jacob James Jane Janet Jason Jean "
    "Jennifer Jessica Joan John Jonathan Jorge Jose Joseph Joshua Juan Julia Julie Karen Katherine Kevin Klaus Laura Lauren Linda "
    "Lisa Louis Lucas Lucia Luis Manuel Margaret Maria Marie Mark Martin Mary Matthew Megan Michael Michelle Miguel Monica Nancy "
    "Nicholas Nicole Olivia Pablo Pamela Patricia Patrick Paul Pedro Peter Philip Pierre Rachel Rebecca Richard Robert Ronald "
    "Rosa Ruth Ryan Samuel Sandra Sarah Scott Sharon Sofia Sophie Stephen Steven Susan Thomas Timothy Ursula Victoria William".split())
#: Words that name places, works and bodies instead of people.
_NO_SURNAMES = frozenset("Act Avenue Bank City College Company Council County Court Day Foundation Hospital Hotel House Institute Island "
                         "Lake License Museum Park Prize River Road School Society Street Theatre University".split())
_BANK_COUNTRIES = ("AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "NL", "NO", "PL", "PT", "SE")

Span = tuple[int, int, str]
Votes = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _upto_255(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) < 4 and int(value or 0) <= 255


def _mail_spans(text: str) -> Iterator[Span]:
    """Names, @ and hosts with a dot in them, found from each @."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_MAIL_NAME))
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done, "email"
        at = text.find("@", done)


def strict_spans(text: str) -> list[Span]:
    """Mail addresses, IP addresses, payment cards and international phone numbers."""
    spans: list[Span] = [*_mail_spans(text)]
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(_upto_255(p) for p in m[0].split("."))]
    spans += [(*m.span(), "card") for m in _CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return spans


class Places:
    """Where spans lie, for many questions about one text."""

    def __init__(self, spans: list[Span]):
        self.starts = sorted(start for start, _, _ in spans)
        self.reach = list(accumulate((end for _, end, _ in sorted(spans)), max))

    def overlap(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.reach[before - 1] > start

    def near(self, start: int, distance: int) -> bool:
        after = bisect_right(self.starts, start - distance)
        return after < len(self.starts) and self.starts[after] < start + distance


def wide_spans(text: str, strict: Places) -> list[Span]:
    """Candidates of the wide patterns that overlap no strict span; what a street is called is no person's name."""
    found = [(*m.span(), kind) for kind, pattern in _WIDE.items() for m in pattern.finditer(text)
             if not strict.overlap(*m.span())]
    streets = Places([s for s in found if s[2] == "street"])
    return [s for s in found if s[2] != "name" or not streets.overlap(*s[:2])]


def _format_vote(kind: str, found: str) -> int:
    digits = _digits(found)
    if kind == "hidden_email":
        return 1 if re.search(r"[A-Za-z]", found.split("(")[0].split("[")[0]) else -1
    if kind == "local_phone":
        return 1 if digits[0] not in "01" and digits[3] not in "01" else -1
    if kind == "national_id":
        return -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    if kind == "name":
        words = found.split()
        return -1 if words[-1] == words[-2] else int("." in found)
    if kind == "street":
        return -1 if found[0] == "0" else 1
    compact = found.replace(" ", "")
    return 1 if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1 else -1


def _gazetteer_vote(kind: str, found: str) -> int:
    if kind == "hidden_email":
        return 1 if re.split(r"[^A-Za-z0-9]+", found.lower())[-1] in _PROVIDERS else 0
    if kind == "local_phone":
        return -1 if _digits(found)[:3] in _FREE_AREA_CODES else 0
    if kind == "account":
        return 1 if found[:2] in _BANK_COUNTRIES else -1
    if kind == "name":
        words = found.split()
        return 1 if _GIVEN_NAMES.intersection(words[:-1]) and words[-1] not in _NO_SURNAMES else -1
    return 0


def _context_vote(text: str, start: int) -> int:
    before = text[max(0, start - 40):start]
    return bool(_PERSONAL_CUE.search(before)) - bool(_OTHER_CUE.search(before))


def votes(text: str, span: Span) -> Votes:
    """Yes (1), no (-1) or nothing (0) of the format, gazetteer and context labelers."""
    start, end, kind = span
    return _format_vote(kind, text[start:end]), _gazetteer_vote(kind, text[start:end]), _context_vote(text, start)


def traits(text: str, span: Span, strict: Places) -> tuple[int, ...]:
    """What the span classifier sees: kind, cue words, personal data nearby, ends of the string, its length, known names."""
    start, end, kind = span
    context = _context_vote(text, start)
    return (*(kind == k for k in WIDE), context > 0, context < 0, strict.near(start, 200), text[end - 1].isdigit(), end - start > 16,
            kind == "name" and _gazetteer_vote(kind, text[start:end]) > 0)


def estimate_reliability(patterns: dict[tuple[str, Votes], float], rounds: int = 50) -> dict[tuple[str, Votes], float]:
    """Probability of personal data for each (kind, votes), given how often each occurs.

    Each labeler has its own chances of voting yes, no or nothing on personal
    data and on other spans; each kind has its own share of personal data.
    """
    keys = list(patterns)
    if not keys:
        return {}
    weight = np.array([patterns[k] for k in keys], float)
    vote = np.array([k[1] for k in keys]) + 1
    kinds = np.array([WIDE.index(k[0]) for k in keys])
    yes = 1 / (1 + np.exp(-1.5 * (vote - 1).sum(1)))
    for _ in range(rounds):
        likely = np.zeros((len(keys), 2))
        for c, share in enumerate((1 - yes, yes)):
            by_kind = np.bincount(kinds, weight * share, len(WIDE)) + 1
            likely[:, c] = np.log(by_kind / (np.bincount(kinds, weight, len(WIDE)) + 2))[kinds]
            for labeler in range(vote.shape[1]):
                counts = np.bincount(vote[:, labeler], weight * share, 3) + (1.0, 0.5, 1.0)
                # a labeler is taken to be right more often than wrong
                counts[2 * (1 - c)] = min(counts[2 * (1 - c)], counts[2 * c])
                likely[:, c] += np.log(counts / counts.sum())[vote[:, labeler]]
        yes = 1 / (1 + np.exp(np.clip(likely[:, 0] - likely[:, 1], -50, 50)))
    return dict(zip(keys, yes.tolist(), strict=True))


def fit_classifier(rows: list[tuple[tuple[int, ...], float, float]], steps: int = 300) -> np.ndarray:
    """Logistic weights of the traits, from (traits, probability, number of spans); the constant is part of each kind's weight."""
    size = len(WIDE) + 6
    if not rows:
        return np.append(np.full(len(WIDE), -1.0), np.zeros(size - len(WIDE)))
    x = np.array([(*map(float, r[0]), 1.0) for r in rows])
    target, weight = np.array([r[1] for r in rows]), np.array([r[2] for r in rows], float)
    weight /= weight.sum()
    w = np.zeros(size + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (p - target)) + 1e-4 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(size + 1)
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    # a span has exactly one kind
    return np.append(w[:len(WIDE)] + w[-1], w[len(WIDE):-1])


def fit(documents: DataFrame) -> np.ndarray:
    """The span classifier's weights for all candidates in ``documents(text)``.

    Spark counts the candidates by kind, votes and traits, a fixed number of
    combinations, so what reaches the driver does not grow with the texts.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                text = value.as_py() or ""
                if candidates := wide_spans(text, Places([])):
                    strict = Places(strict_spans(text))
                    seen.update((span[2], votes(text, span), traits(text, span, strict))
                                for span in candidates if not strict.overlap(*span[:2]))
        yield pa.RecordBatch.from_pydict(
            {"kind": [k for k, _, _ in seen], "votes": [v for _, v, _ in seen],
             "traits": [[int(x) for x in t] for _, _, t in seen], "n": list(seen.values())},
            schema=pa.schema([("kind", pa.string()), ("votes", pa.list_(pa.int32())), ("traits", pa.list_(pa.int32())),
                              ("n", pa.int64())]))

    counted = (documents.select("text").mapInArrow(count, "kind string, votes array<int>, traits array<int>, n long")
               .groupBy("kind", "votes", "traits").agg(F.sum("n").alias("n")).collect())
    patterns: Counter = Counter()
    for row in counted:
        patterns[row["kind"], tuple(row["votes"])] += row["n"]
    likely = estimate_reliability(patterns)
    return fit_classifier([(tuple(r["traits"]), likely[r["kind"], tuple(r["votes"])], r["n"]) for r in counted])


def spans(text: str, weights: np.ndarray) -> list[Span]:
    """All strict spans and the candidates that the classifier accepts, by start and then kind."""
    strict = strict_spans(text)
    places = Places(strict)
    found = strict + [s for s in wide_spans(text, places) if np.dot(traits(text, s, places), weights) >= 0]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find(documents: DataFrame) -> DataFrame:
    """Personal data in each text of ``documents(doc_id, text)``.

    Returns doc_id and ``found``, an array of (kind, start, end, value) by
    start and then kind; positions are characters, the end excluded.  Spans of
    the strict formats are always there; wide candidates where the classifier
    gives them half or more.  Null and empty texts have none; repeated rows
    give repeated results; other columns are ignored.
    """
    weights = fit(documents)
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b, "value": text[a:b]} for a, b, k in spans(text, weights)]
                     for text in (t or "" for t in batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(item))], names=["doc_id", "found"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        mark, "doc_id long, found array<struct<kind:string,start:long,end:long,value:string>>")


def masked(text: str, weights: np.ndarray) -> str:
    """The text with every span replaced by its kind; of overlapping spans, the first one gives the name."""
    out, at = [], 0
    for start, end, kind in spans(text, weights):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` masked and ``n_chars`` counted anew.

    A null text stays null, and so does its length.
    """
    weights = fit(documents)
    names = documents.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if t is None else masked(t, weights) for t in batch["text"].to_pylist()]
            new = {"text": pa.array(texts, batch["text"].type)}
            if "n_chars" in names:
                new["n_chars"] = pa.array([None if t is None else len(t) for t in texts], batch["n_chars"].type)
            yield pa.RecordBatch.from_arrays([new.get(n, batch[n]) for n in names], names=names)

    return documents.mapInArrow(run, documents.schema)
