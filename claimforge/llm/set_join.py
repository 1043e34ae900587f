"""Link documents that share most of their word n-grams, and group them.

An exact similarity join of sets.  Under one order of all n-grams, two similar
sets must share one of their first few (the prefix).  Frequent n-grams come
last in the order, so prefixes consist of rare ones and few sets meet.

Sets that meet on an n-gram form its list, in the order of their sizes.  A set
skips the blocks of the list whose sizes or positions rule out a link.  In long
lists, which come from large groups of near copies, sets are first compared
with a few centres only.  What is known about the centre then answers for the
sets close to it: sets already linked through it need no comparison, and its
overlaps bound those of the others.  Only pairs left open are compared, so no
link is lost and no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm import text_arrays
from claimforge.llm.common import connected_components, stored

#: N-grams in this many documents are frequent.  At most so many of them, the most frequent ones, are told to all tasks.
FREQUENT, MOST_FREQUENT = 20, 500_000
#: Longer lists are compared with their centres first.
LONG_LIST, CENTRES = 32, 2

_U64 = np.uint64
_LOW = _U64(0xFFFFFFFF)


def sets_of(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the column: first row, distinct n-grams of all rows, and each row's bounds in them."""
    for part in text_arrays.slices(column):
        yield part.first, *text_arrays.distinct_per_text(*text_arrays.shingles(text_arrays.words(part), size))


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, whatever the order of its values; equal sets have equal numbers."""
    total = np.concatenate([np.zeros(1, _U64), np.cumsum(text_arrays.mix(values))])
    return text_arrays.mix((total[bounds[1:]] - total[bounds[:-1]]) + np.diff(bounds).astype(_U64)).view(np.int64)


def _needed(n: np.ndarray, percent: int) -> np.ndarray:
    """Least overlap of a set of ``n`` with any similar set."""
    return -(-percent * n // 100)


def _can_link(na: np.ndarray, nb: np.ndarray, most: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap of ``most`` would link sets of these sizes."""
    return 100 * most >= percent * (na + nb - most)


def describe(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and set_id of every row in ``documents(doc_id, text, text_hash)``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in sets_of(batch["text"], size):
                n = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:first + len(n)], batch["text_hash"][first:first + len(n)],
                     pa.array(n, pa.int64()), pa.array(set_ids(values, bounds))],
                    names=["doc_id", "text_hash", "n_shingles", "set_id"])

    return documents.select("doc_id", "text_hash", "text").mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set_id long")


def frequent_shingles(documents: DataFrame, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, as ascending numbers, and how frequent each is (its binary logarithm)."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [values for _, values, _ in sets_of(batch["text"], size)]
            values = np.concatenate(found) if found else np.zeros(0, _U64)
            bucket = (values >> _U64(32)) % _U64(buckets)
            order = np.lexsort((values & _LOW, bucket))
            low = (values[order] & _LOW).astype(np.uint32)
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=_U64))
            filled = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), pa.array([text_arrays.pack(low[cuts[b]:cuts[b + 1]]) for b in filled], pa.binary())],
                names=["bucket", "shingles"])

    def count(table: pa.Table) -> pa.Table:
        values = text_arrays.unpack(table["shingles"].to_pylist(), "<u4")
        values.sort()
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        n = np.diff(np.append(first, len(values)))
        kept = n >= FREQUENT
        number = (_U64(table["bucket"][0].as_py()) << _U64(32)) | values[first[kept]].astype(_U64)
        return pa.table({"number": number.view(np.int64), "n": n[kept]})

    found = (documents.select("text").mapInArrow(deal, "bucket int, shingles binary")
             .groupBy("bucket").applyInArrow(count, "number long, n long")
             .orderBy(F.desc("n"), "number").limit(MOST_FREQUENT).toArrow())
    number, n = found["number"].to_numpy().astype(np.int64), found["n"].to_numpy()
    order = np.argsort(number)
    return number[order], np.log2(np.maximum(n[order], 1)).astype(np.int8)


#: What ``deal`` makes: one row per bucket, with the packed numbers of all places in lists that fall into it.
LISTED = "bucket int, token binary, set_id binary, n binary, position binary"


def deal(token: np.ndarray, ids: np.ndarray, n: np.ndarray, position: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Places in lists, dealt into buckets by the list's ``token``: set id, size, and how many n-grams the list rules out."""
    bucket = token.astype(_U64) % _U64(buckets)
    order = np.lexsort((token, bucket))
    packed = [c[order] for c in (token, ids, n, position)]
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=_U64))
    filled = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(filled, pa.int32()),
         *(pa.array([text_arrays.pack(c[cuts[b]:cuts[b + 1]]) for b in filled], pa.binary()) for c in packed)],
        names=["bucket", "token", "set_id", "n", "position"])


def prefix_lists(documents: DataFrame, size: int, percent: int, buckets: int) -> DataFrame:
    """A list for each n-gram, of the sets that have it in their prefix.  Any two similar sets share one."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, size, buckets))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, classes = shared.value
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for _, values, bounds in sets_of(batch["text"], size):
                n = np.diff(bounds)
                own = (((values >> _U64(32)) % _U64(buckets)) << _U64(32) | (values & _LOW)).view(np.int64)
                at = np.minimum(np.searchsorted(numbers, own), max(len(numbers) - 1, 0))
                often = np.where(numbers[at] == own, classes[at], 0) if len(numbers) else np.zeros(len(own), np.int8)
                for k in np.unique(np.searchsorted(bounds, np.flatnonzero(often), "right") - 1).tolist():
                    a, b = bounds[k], bounds[k + 1]
                    values[a:b] = values[a:b][np.argsort(often[a:b], kind="stable")]
                length = np.where(n > 0, n - _needed(n, percent) + 1, 0)
                at = text_arrays.ranges(bounds[:-1], length)
                columns[0].append(values[at])
                columns[1].append(np.repeat(set_ids(values, bounds), length))
                columns[2].append(np.repeat(n, length).astype(np.int32))
                columns[3].append((at - np.repeat(bounds[:-1], length)).astype(np.int32))
            token, ids, n, position = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns)
            yield deal(token, ids, n, position, buckets)

    return documents.select("text").mapInArrow(run, LISTED)


def _pairs_in_list(n: np.ndarray, position: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a list, ascending by size, that sizes and positions allow to link.

    Sets that lack this n-gram's predecessors can only share what follows, so a
    late position bounds the overlap.
    """
    left, right = np.triu_indices(len(n), 1)
    most = np.minimum(position[left], position[right]) + np.minimum(n[left] - position[left], n[right] - position[right])
    fits = _can_link(n[left], n[right], np.minimum(most, n[left]), percent)
    return left[fits], right[fits]


def _meet(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Candidates of one bucket: pairs of short lists, centre pairs of long ones, and the members of long ones."""

    def run(table: pa.Table) -> pa.Table:
        token = text_arrays.unpack(table["token"].to_pylist(), "<u8")
        ids = text_arrays.unpack(table["set_id"].to_pylist(), "<i8")
        n = text_arrays.unpack(table["n"].to_pylist(), "<i4").astype(np.int64)
        position = text_arrays.unpack(table["position"].to_pylist(), "<i4").astype(np.int64)
        order = np.lexsort((ids, n, token))
        token, ids, n, position = token[order], ids[order], n[order], position[order]
        new = np.ones(len(token), bool)  # copies have equal sets and meet as one
        new[1:] = (token[1:] != token[:-1]) | (ids[1:] != ids[:-1])
        token, ids, n, position = token[new], ids[new], n[new], position[new]
        first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        length = np.diff(np.append(first, len(token)))
        pairs, members = [], []
        two = first[length == 2]  # most lists
        if len(two):
            most = (np.minimum(position[two], position[two + 1])
                    + np.minimum(n[two] - position[two], n[two + 1] - position[two + 1]))
            two = two[_can_link(n[two], n[two + 1], np.minimum(most, n[two]), percent)]
            pairs.append((two, two + 1))
        for a, m in zip(first[length > 2].tolist(), length[length > 2].tolist(), strict=True):
            if m <= LONG_LIST:
                left, right = _pairs_in_list(n[a:a + m], position[a:a + m], percent)
                pairs.append((a + left, a + right))
                continue
            members.append(np.arange(a, a + m))
            # a copy's own changes are rare n-grams and come first; the original has none and stands lowest in the list
            for centre in np.lexsort((text_arrays.mix(ids[a:a + m].view(_U64)), position[a:a + m]))[:CENTRES].tolist():
                low, high = np.searchsorted(n[a:a + m], [-(-percent * n[a + centre] // 100), 100 * n[a + centre] // percent + 1])
                pairs.append((np.full(high - low, a + centre), np.arange(a + low, a + high)))
        left = np.concatenate([p[0] for p in pairs]).astype(np.int64) if pairs else np.zeros(0, np.int64)
        right = np.concatenate([p[1] for p in pairs]).astype(np.int64) if pairs else np.zeros(0, np.int64)
        low, high = np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right])
        different = low != high
        unique = np.unique(np.stack([low[different], high[different]]), axis=1)
        at = np.concatenate(members) if members else np.zeros(0, np.int64)
        none = np.full(unique.shape[1], None)
        return pa.table({
            "a": np.concatenate([unique[0], ids[at]]),
            "b": pa.array(np.concatenate([unique[1], np.zeros(len(at), np.int64)]), pa.int64(),
                          mask=np.concatenate([np.zeros(len(none), bool), np.ones(len(at), bool)])),
            "token": np.concatenate([np.zeros(len(none), np.int64), token[at].view(np.int64)]),
            "n": np.concatenate([np.zeros(len(none), np.int64), n[at]]),
            "position": np.concatenate([np.zeros(len(none), np.int64), position[at]]),
        })

    return run


def _compare_many(ids: np.ndarray, texts_a: pa.Array, other: np.ndarray, cuts: np.ndarray, size: int) -> tuple[list, list, list, list]:
    """Sizes, overlaps and differences of pairs, all at once: sets of ``texts_a`` with the sets ``other[cuts[i]:cuts[i + 1]]``."""
    new = np.concatenate([[True], ids[1:] != ids[:-1]])  # pairs in a row often share their first text
    found = [(values, np.diff(bounds)) for _, values, bounds in sets_of(texts_a.take(pa.array(np.flatnonzero(new))), size)]
    own, sizes = (np.concatenate(c) for c in zip(*found, strict=True))
    start, which = np.cumsum(sizes) - sizes, np.cumsum(new) - 1
    na, nb, number = sizes[which], np.diff(cuts), np.arange(len(ids))
    values = np.concatenate([own[text_arrays.ranges(start[which], na)], other])
    pair = np.concatenate([np.repeat(number, na), np.repeat(number, nb)])
    order = np.lexsort((values, pair))
    values, pair = values[order], pair[order]
    same = (values[1:] == values[:-1]) & (pair[1:] == pair[:-1])
    overlap = np.bincount(pair[1:][same], minlength=len(ids))
    single = np.ones(len(values), bool)
    single[1:] &= ~same
    single[:-1] &= ~same
    values, ends = values[single], np.cumsum(na + nb - 2 * overlap)
    close = (2 * overlap > np.maximum(na, nb)).tolist()
    differences = [values[a:b].tobytes() if c else None for a, b, c in zip([0, *ends[:-1].tolist()], ends.tolist(), close, strict=True)]
    return na.tolist(), nb.tolist(), overlap.tolist(), differences


def _overlaps(pairs: DataFrame, texts: DataFrame, size: int, short: bool = False) -> DataFrame:
    """For all ``pairs(a, b)`` of sets in ``texts(set_id, text)``: a, b, na, nb (sizes), exact overlap, and difference.

    The difference holds what only one of the two sets has, if they share most of their n-grams; else it is null.
    """
    with_b = pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, np.zeros(0, _U64)
        for batch in batches:
            ids, texts_a, out = batch["a"].to_pylist(), batch["text_a"], []
            for first, values, bounds in sets_of(batch["text_b"], size):
                if short:
                    n = len(bounds) - 1
                    out += zip(*_compare_many(batch["a"].to_numpy()[first:first + n], texts_a.slice(first, n), values, bounds, size), strict=True)
                    continue
                for k in range(len(bounds) - 1):
                    if ids[first + k] != last:
                        last = ids[first + k]
                        own = next(sets_of(texts_a.slice(first + k, 1), size))[1]
                    other = values[bounds[k]:bounds[k + 1]]
                    same = len(own) + len(other) - len(np.union1d(own, other))
                    close = 2 * same > max(len(own), len(other))
                    out.append((len(own), len(other), same, np.setxor1d(own, other).tobytes() if close else None))
            na, nb, overlap, difference = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(na, pa.int64()), pa.array(nb, pa.int64()), pa.array(overlap, pa.int64()),
                 pa.array(difference, pa.binary())], names=["a", "b", "na", "nb", "overlap", "difference"])

    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long, na long, nb long, overlap long, difference binary")


def _around_centres(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between sets that were compared with the same centre, derived from their differences to it.

    Two sets differ in what is in exactly one of their two differences.  If
    their differences are small together, both link through the sets with the
    smallest differences of each size; else they must share changes, and an
    index of changes finds such sets.  One link to each component is enough.
    """

    def run(table: pa.Table) -> pa.Table:
        changes = [np.frombuffer(d, _U64) for d in table["difference"].to_pylist()]
        ids, n, component, centre = (table[c].to_numpy() for c in ("a", "n", "component", "centre"))
        size, links = np.array([len(c) for c in changes]), []

        def linked(i: int, j: np.ndarray, shared: np.ndarray) -> None:
            overlap = (n[i] + n[j] - (size[i] + size[j] - 2 * shared)) // 2
            j = j[_can_link(n[i], n[j], overlap, percent) & (component[j] != component[i])]
            _, one = np.unique(component[j], return_index=True)
            links.extend((int(ids[i]), int(ids[k])) for k in j[one])

        for c in np.unique(centre).tolist():
            own = np.flatnonzero(centre == c)
            order = own[np.lexsort((size[own], n[own]))]
            for i in order[np.unique(n[order], return_index=True)[1]].tolist():
                linked(i, own, np.zeros(len(own), np.int64))
            main = np.bincount(np.unique(component[own], return_inverse=True)[1])
            outside = own[component[own] != np.unique(component[own])[main.argmax()]]
            change = np.concatenate([changes[k] for k in own]) if len(own) else np.zeros(0, _U64)
            holder = np.repeat(np.arange(len(own)), size[own])
            by_change = np.argsort(change, kind="stable")
            change, holder = change[by_change], holder[by_change]
            for i in outside.tolist():
                low, high = np.searchsorted(change, changes[i], "left"), np.searchsorted(change, changes[i], "right")
                shared = np.bincount(holder[text_arrays.ranges(low, high - low)], minlength=len(own))
                near = np.flatnonzero(shared)
                linked(i, own[near], shared[near])
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return run


def _open_pairs(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs of long lists that neither known links nor a common centre decide."""

    def run(table: pa.Table) -> pa.Table:
        c = {k: table[k].to_numpy() for k in ("token", "a", "n", "position", "component", "centre")}
        order = np.lexsort((c["n"], c["token"]))
        c = {k: v[order] for k, v in c.items()}
        cuts = np.flatnonzero(np.concatenate([[True], c["token"][1:] != c["token"][:-1], [True]]))
        found = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            part = {k: v[a:b] for k, v in c.items()}
            n, p, component, centre = (part[k] for k in ("n", "position", "component", "centre"))
            # the largest part with a common answer is on one side of a pair only
            groups, group = np.unique(np.where(centre != 0, centre, component), return_inverse=True)
            main = np.bincount(group).argmax()
            for i in np.flatnonzero(group != main).tolist():
                low, high = np.searchsorted(n, [-(-percent * n[i] // 100), 100 * n[i] // percent + 1])
                j = np.arange(low, high)
                j = j[((group[j] == main) | (j > i)) & (component[j] != component[i])
                      & ((centre[j] != centre[i]) | (centre[i] == 0))]
                most = np.minimum(p[i], p[j]) + np.minimum(n[i] - p[i], n[j] - p[j])
                j = j[_can_link(n[i], n[j], np.minimum(most, np.minimum(n[i], n[j])), percent)]
                found.append(np.stack([np.minimum(part["a"][i], part["a"][j]), np.maximum(part["a"][i], part["a"][j])]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return run


def _links_in_lists(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links of short texts in long lists that neither known links nor a common centre decide.

    The texts come with their lists and are compared there, so a group of near
    copies never becomes rows for its pairs.  Under one order of a list's
    n-grams, rare ones first, similar sets share one of their first few.  One
    link to each component is enough.
    """

    def links(ids: np.ndarray, values: np.ndarray, n: np.ndarray, component: np.ndarray, centre: np.ndarray) -> Iterator[tuple[int, int]]:
        _, number, often = np.unique(values, return_inverse=True, return_counts=True)
        rank = np.argsort(np.argsort(often, kind="stable"))[number]
        start = np.cumsum(n) - n
        rank = rank[np.lexsort((rank, np.repeat(np.arange(len(n)), n)))]
        length = n - _needed(n, percent) + 1
        early, holder = rank[text_arrays.ranges(start, length)], np.repeat(np.arange(len(n)), length)
        order = np.argsort(early, kind="stable")
        early, holder = early[order], holder[order]
        for i in range(len(n)):
            own = rank[start[i]:start[i] + n[i]]
            low, high = (np.searchsorted(early, own[:length[i]], side) for side in ("left", "right"))
            j = np.unique(holder[text_arrays.ranges(low, high - low)])
            j = j[(j > i) & (component[j] != component[i]) & ((centre[j] != centre[i]) | (centre[i] == 0))
                  & _can_link(n[i], n[j], np.minimum(n[i], n[j]), percent)]
            shared = np.isin(rank[text_arrays.ranges(start[j], n[j])], own)
            overlap = np.bincount(np.repeat(np.arange(len(j)), n[j])[shared], minlength=len(j))
            for k in j[_can_link(n[i], n[j], overlap, percent)].tolist():
                if component[k] != component[i]:
                    yield int(ids[i]), int(ids[k])
                    component[component == component[k]] = component[i]

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("token")
        token, ids, component, centre = (table[c].to_numpy() for c in ("token", "a", "component", "centre"))
        parts = [(values, np.diff(bounds)) for _, values, bounds in sets_of(table["text"].combine_chunks(), size)]
        values, n = (np.concatenate(c) for c in zip(*parts, strict=True))
        ends = np.concatenate([[0], np.cumsum(n)])
        cuts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1], [True]]))
        found = [pair for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)
                 for pair in links(ids[a:b], values[ends[a]:ends[b]], n[a:b], component[a:b].copy(), centre[a:b])]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def similar_groups(documents: DataFrame, size: int, percent: int,
                   lists: Callable[[DataFrame, int, int, int], DataFrame] = prefix_lists, short: bool = False) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    ``documents(doc_id, text)``: a document's set holds its distinct runs of
    ``size`` words, A-Z lower-cased, or its whole word sequence if that is
    shorter.  Returns doc_id, n_shingles and component_id (the smallest doc_id
    reachable by links) for every row.  Null texts and those without
    words link with nothing.  Rows without a doc_id are returned without a
    component and take no part; repeated rows fall into one group; other
    columns are ignored.  ``lists`` tells which sets meet: by default all that
    can be similar do.  ``short`` texts are compared many at a time.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # rows that share a doc_id may still differ in their texts
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    known = documents.where("doc_id is not null and text is not null")
    described = stored(describe(documents, size))
    sets = (described.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("set_id", "first.*"))

    met = stored(lists(known, size, percent, buckets).groupBy("bucket").applyInArrow(
        _meet(percent), "a long, b long, token long, n long, position long"))
    pairs = met.where("b is not null").select("a", "b").distinct()
    members = met.where("b is null").drop("b")
    wanted = (pairs.select("a").unionAll(pairs.select(F.col("b").alias("a"))).unionAll(members.select("a")).distinct()
              .select(F.col("a").alias("set_id")).join(sets, "set_id"))
    texts = stored(known.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"]).select("set_id", "text"))

    similar = F.expr(f"100 * overlap >= {percent} * (na + nb - overlap)")
    compared = stored(_overlaps(pairs, texts, size, short))
    links = compared.where(similar).select("a", "b")
    components = connected_components(links)
    # each member of a long list belongs to the centre that most sets were compared with
    sides = compared.where("difference is not null")
    sides = sides.select("a", F.col("b").alias("centre"), "difference").unionAll(
        sides.select(F.col("b").alias("a"), F.col("a").alias("centre"), "difference"))
    sides = sides.join(members.select("a").distinct(), "a", "left_semi")
    nearest = (sides.join(sides.groupBy("centre").agg(F.count(F.lit(1)).alias("n_sets")), "centre").groupBy("a")
               .agg(F.max(F.struct("n_sets", "centre", "difference")).alias("near")).select("a", "near.centre", "near.difference"))
    in_lists = (members.groupBy("a").agg(F.first("n").alias("n")).join(components.withColumnRenamed("id", "a"), "a", "left")
                .withColumn("component", F.coalesce("component", "a")).join(nearest, "a", "left"))
    in_lists = stored(in_lists.withColumn("centre", F.coalesce("centre", F.lit(0))))
    around = (in_lists.where("centre != 0").groupBy(F.pmod("centre", F.lit(buckets)).alias("bucket"))
              .applyInArrow(_around_centres(percent), "a long, b long"))
    listed = members.join(in_lists.select("a", "component", "centre"), "a")
    bucket = F.pmod("token", F.lit(buckets)).alias("bucket")
    if short:
        rest = (listed.join(texts.select(F.col("set_id").alias("a"), "text"), "a").groupBy(bucket)
                .applyInArrow(_links_in_lists(size, percent), "a long, b long"))
    else:
        more = listed.groupBy(bucket).applyInArrow(_open_pairs(percent), "a long, b long").distinct()
        rest = _overlaps(more, texts, size).where(similar).select("a", "b")
    links = stored(links.unionAll(around).unionAll(rest))

    # from sets to documents: a group's number is its smallest doc_id
    grouped = sets.join(connected_components(links).withColumnRenamed("id", "set_id"), "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = grouped.select("set_id", "component").join(smallest, "component").select("set_id", "component_id")
    # sets of no words have no component; each document is its own
    return (described.join(by_set, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id"))
                           .otherwise(F.col("doc_id"))).alias("component_id")))


def first_of_groups(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The rows of ``documents`` that stay when each group of similar ones keeps only its smallest doc_id.

    Of rows that share this doc_id, one stays.  Rows without a doc_id stay.
    """
    groups = stored(similar_groups(documents, size, percent))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = documents.where("doc_id is not null")
    kept = named.join(first.select(F.col("doc_id").cast(documents.schema["doc_id"].dataType)), "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(*documents.columns).unionAll(documents.where("doc_id is null"))
