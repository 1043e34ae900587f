"""Find credentials in texts: known formats, and random strings that a tokenizer can't compress.

A tokenizer's vocabulary holds the pieces of ordinary words, so a word takes
few tokens.  A random key falls apart into many short ones.  Strings with few
characters per token are therefore likely keys, unless they have the form of
a well-known digest or identifier.  Paths and addresses join keys to ordinary
words, so stretches of a string are judged as well as the whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Characters of the shortest random string.
LEAST_LENGTH = 16
#: Characters beside a random stretch that make up words of their own.
LEAST_WORD = 8
_RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}")

#: Digits of hexadecimal digests in common use: MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512.
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", re.I)
_DIGEST = re.compile(r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,128}(?![A-Za-z0-9])")
#: How the vocabulary's training data was cut into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Strings with fewer characters per token count as random.  Random letters and digits have 1.3 to 1.7, names 2.5 to 5.
LEAST_CHARS_PER_TOKEN = 2.0

Span = tuple[int, int, str]


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secret-scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def known_identifier(text: str) -> bool:
    """Whether the string has the form of a common digest or of a UUID."""
    is_hex = all(c in "0123456789abcdef" for c in text.lower())
    return is_hex and len(text) in DIGEST_LENGTHS or bool(_UUID.fullmatch(text))


def _mixed(text: str) -> bool:
    """At least two digits and three letters: dates, times and plain words are no keys."""
    return sum(map(str.isdigit, text)) >= 2 and sum(map(str.isalpha, text)) >= 3


def looks_random(text: str, vocabulary: str, least: float = LEAST_CHARS_PER_TOKEN) -> bool:
    """Few characters per token, in a string that mixes digits with letters and is no known identifier."""
    if not _mixed(text) or known_identifier(text):
        return False
    return len(text) / len(_encoding(vocabulary).encode_ordinary(text)) < least


def random_stretches(text: str, vocabulary: str, least: float = LEAST_CHARS_PER_TOKEN) -> list[tuple[int, int]]:
    """Start and end of the stretches of an ASCII string that have few characters per token.

    A token adds to a stretch what it is shorter than ``least``, and takes from
    it what it is longer.  The stretches are those with the largest sums.
    Separators join the parts of a key but don't make it more random.
    """
    tokens = _encoding(vocabulary).decode_tokens_bytes(_encoding(vocabulary).encode_ordinary(text))
    joins = [not token.isalnum() for token in tokens]
    at = [0, *accumulate(map(len, tokens))]
    total = [0.0, *accumulate((1 if join else least) - len(token) for token, join in zip(tokens, joins, strict=True))]
    best: list[tuple[int, int, int]] = []  # first token, the one after the last, and the nearest earlier stretch that starts lower
    for k in range(len(tokens)):
        if total[k + 1] <= total[k]:
            continue
        first, last, back = k, k + 1, len(best) - 1
        while back >= 0:
            if total[best[back][0]] >= total[first]:
                back = best[back][2]
            elif total[best[back][1]] < total[last]:
                first, _, lower = best[back]
                del best[back:]
                back = lower
            else:
                break
        best.append((first, last, back))
    found = []
    for first, last, _ in best:
        # a key's outer tokens may be a little longer; words are longer still
        while first > 0 and not joins[first - 1] and len(tokens[first - 1]) <= least + 1:
            first -= 1
        while last < len(tokens) and not joins[last] and len(tokens[last]) <= least + 1:
            last += 1
        start, end, n = at[first], at[last], last - first - sum(joins[first:last])
        letters = sum(len(t) for t, join in zip(tokens[first:last], joins[first:last], strict=True) if not join)
        if end - start >= LEAST_LENGTH and letters < least * n and _mixed(text[start:end]):
            if found and start < found[-1][1]:
                start = found.pop()[0]
            found.append((start, end))
    return found


def known_formats(text: str) -> list[Span]:
    """Spans of assigned passwords and keys, access key ids, and long hexadecimal strings."""
    spans: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return spans + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def random_strings(text: str, known: list[Span], vocabulary: str, least: float = LEAST_CHARS_PER_TOKEN) -> list[Span]:
    """Spans of random strings, whole or joined to other words, that overlap none of the known ones."""
    spans: list[Span] = []
    for run in _RUN.finditer(text):
        if not _mixed(run[0]):
            continue
        taken = [(a, b) for a, b, _ in known if a < run.end() and run.start() < b]
        taken += [m.span() for m in _UUID.finditer(text, *run.span())]
        taken += [m.span() for m in _DIGEST.finditer(text, *run.span()) if known_identifier(m[0])]
        start = run.start()
        for a, b in [*sorted(taken), (run.end(), run.end())]:
            part = text[start:a]
            if len(part) >= LEAST_LENGTH and _mixed(part):
                found = random_stretches(part, vocabulary, least)
                # a few characters left out belong to the key, more are words beside it
                if looks_random(part, vocabulary, least) and (not found or len(part) - sum(y - x for x, y in found) < LEAST_WORD):
                    found = [(0, len(part))]
                spans += [(start + x, start + y, "random") for x, y in found]
            start = max(start, b)
    return spans


def scan(documents: DataFrame, vocabulary: str | None = None, least: float = LEAST_CHARS_PER_TOKEN) -> DataFrame:
    """Secrets of each text in ``documents(doc_id, text)``.

    Returns doc_id and ``found``, an array of (kind, start, end, secret) by
    start and then kind; positions are characters, the end excluded.
    ``vocabulary`` is a file of base-64 tokens and ranks, which every executor
    must be able to open (default: ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR).
    Null and empty texts have no secrets; repeated rows give repeated results;
    other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.string())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch["text"]:
                text = value.as_py() or ""
                spans = known_formats(text)
                spans += random_strings(text, spans, path, least)
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                found.append([{"kind": k, "start": a, "end": b, "secret": text[a:b]} for a, b, k in spans])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(item))], names=["doc_id", "found"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, found array<struct<kind:string,start:long,end:long,secret:string>>")
