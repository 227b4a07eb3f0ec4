"""Near-duplicate documents by exact Jaccard similarity of word n-gram sets.

Candidates: sets of like size are cut into segments of the hash range, more
segments than two similar sets can have differences, so one segment at least is
the same in both.  Sets that share a segment, directly or through others, are
brought together; other documents are never compared.

Join: in each such group the sets, in the order of the n-grams' hashes, go into
a prefix tree.  A set walks the tree once for all sets before it, carrying the
overlap of the path walked so far, and leaves a subtree when what remains cannot
reach the needed overlap.  Sets that links already connect are not compared again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import Links, block_pairs, connected_components, grouped, read_table, written

#: n-grams that one task holds at most, about.
TASK_NGRAMS = 2_000_000
#: From this many segments on, fewer than the possible differences are enough:
#: differences fall on segments at random, and 30 or more are expected to stay
#: the same, so that the chance of none is below one in 10**12.
EXACT_SEGMENTS, EXPECTED_SAME = 80, 30
#: Segments of fewer n-grams on average would often hold one common n-gram alone
#: and bring unlike sets together.  Where so many segments were needed, fewer and wider
#: ones are laid several times by other hashes, until so many are expected to stay
#: the same that fewer than one in a million pairs at the very limit has none.
WIDE_SEGMENT, WIDE_SAME = 9, 14

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit integer spread over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of ``size`` words.

    Words are what ASCII white space separates, with A-Z in lower case; fewer
    than ``size`` words make one n-gram, none make an empty set."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=1)] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    last = len(words) - size + 1
    grams = hashes[:last]
    for i in range(1, size):
        grams = mixed(grams + _ODD[0]) + hashes[i : i + last]
    return np.unique(mixed(grams))


def needed_overlap(a: int, b: int, percent: int) -> int:
    """Fewest common members of sets of ``a`` and ``b`` members that are
    ``percent`` similar or more."""
    return -(-percent * (a + b) // (100 + percent))


def class_ratio(percent: int) -> float:
    """Upper bound of a size class in terms of its lower bound."""
    return max(1.25, 100 / percent + 1e-9)


@cache
def size_class(number: int, percent: int) -> tuple[float, np.ndarray, int]:
    """Lower bound of a size class, the segment limits for pairs whose larger
    set is in it, and how many wide segments are laid in all (0: narrow ones do).
    A class is wide enough for a set's partners to be in its own class or the
    next to it."""
    low, high = class_ratio(percent) ** number, class_ratio(percent) ** (number + 1)
    differences = int(2 * (np.ceil(high) - 1) * (100 - percent) / (100 + percent))
    segments, laid = differences + 1, 0
    if differences and high < (WIDE_SEGMENT - 1) * differences:
        segments = max(2, int(high / WIDE_SEGMENT))
        laid = int(np.ceil(WIDE_SAME / (1 - 1 / segments) ** differences))
    elif segments > EXACT_SEGMENTS:
        tried = np.arange(EXACT_SEGMENTS, segments + 1)
        enough = tried[tried * np.exp(-differences / tried) >= EXPECTED_SAME]
        segments = int(enough[0]) if len(enough) else segments
    limits = [(i << 64) // segments for i in range(1, segments)]
    return low, np.array(limits, dtype=np.uint64), laid


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two ``percent`` similar, different sets share at least one."""
    n = len(grams)
    if not n:
        return np.empty(0, dtype=np.int64)
    own = int(np.log(n) / np.log(class_ratio(percent)) + 1e-9)
    own += size_class(own + 1, percent)[0] <= n
    own -= size_class(own, percent)[0] > n
    keys = []
    sums = np.append(np.uint64(0), np.cumsum(grams, dtype=np.uint64))
    for number in (own, own + 1):
        low, limits, laid = size_class(number, percent)
        if not len(limits) or (number > own and 100 * n < percent * low):
            continue  # equal sets only, or no partner as large
        class_key = np.array([number], dtype=np.uint64) * _ODD[2]
        if laid:
            # a set of n members and a similar one differ in (100 - percent) / percent * n at most, so small sets need
            # fewer segments; of two sets the one with fewer segments has the first ones of the other
            segments = len(limits) + 1
            differences = n * (100 - percent) // percent
            laid = min(laid, int(np.ceil(WIDE_SAME / (1 - 1 / segments) ** differences)))
            # every laying at once: the members of each segment are added up; the last laying may stop midway
            times = -(-laid // segments)
            layings = np.arange(times, dtype=np.uint64)[:, None]
            dealt = mixed(grams + (layings + np.uint64(1)) * _ODD[0])
            places = ((dealt >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)) + layings * np.uint64(segments)
            added = np.zeros(times * segments, dtype=np.uint64)
            np.add.at(added, places.ravel().astype(np.intp), dealt.ravel())
            filled = np.flatnonzero(added[:laid])
            keys.append(mixed(mixed(added[filled]) + filled.astype(np.uint64) * _ODD[1] + class_key))
            continue
        ends = np.append(np.append(0, np.searchsorted(grams, limits)), n)
        place = np.arange(len(ends) - 1, dtype=np.uint64) * _ODD[1] + class_key
        empty = ends[1:] == ends[:-1]
        keys.append(mixed(mixed(sums[ends[1:]] - sums[ends[:-1]]) + place)[~empty])
        if empty.any() and len(empty) <= EXACT_SEGMENTS:
            # an empty segment says little: with it goes one of the first n-grams, of which similar sets share one
            first = grams[: n - -(-percent * n // 100) + 1]
            keys.append(mixed(mixed(first + _ODD[0])[:, None] + place[empty]).ravel())
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, dtype=np.int64)


class PrefixTree:
    """Sets of integers in ascending order, sharing their common beginnings."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.members = [s.tolist() for s in sets]
        self.root: list = [{}, 1 << 60, 0]  # children by member, shortest and longest set below

    def add(self, i: int) -> None:
        """Put set ``i`` into the tree; it ends where no other set goes on with it."""
        node, own = self.root, self.members[i]
        for depth in range(len(own) + 1):
            node[1], node[2] = min(node[1], len(own)), max(node[2], len(own))
            at = own[depth] if depth < len(own) else -1
            below = node[0].get(at)
            if below is None:
                node[0][at] = i
                return
            if isinstance(below, int):
                other = self.members[below]
                moved = other[depth + 1] if depth + 1 < len(other) else -1
                below = node[0][at] = [{moved: below}, len(other), len(other)]
            node = below

    def similar(self, i: int, known: Links, sides: list[int] | None) -> Iterator[int]:
        """Sets in the tree that are similar to set ``i`` and not linked to it yet."""
        own, size = self.members[i], len(self.members[i])
        has = self.marks
        has[self.sets[i]] = 1
        walk = [(self.root, 0, 0)]
        while walk:
            node, depth, overlap = walk.pop()
            for at, below in node[0].items():
                if isinstance(below, int):
                    other = self.sets[below]
                    need = needed_overlap(size, len(other), self.percent)
                    if (
                        need <= min(size, len(other))
                        and (sides is None or sides[i] != sides[below])
                        and known.root(i) != known.root(below)
                        and int(np.count_nonzero(has[other])) >= need
                    ):
                        yield below
                    continue
                common = overlap + int(has[at])
                left = min(size - bisect_right(own, at), below[2] - depth - 1)
                if common + left >= needed_overlap(size, below[1], self.percent):
                    walk.append((below, depth + 1, common))
        has[self.sets[i]] = 0


def similar_sets(sets: list[np.ndarray], percent: int, sides: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets, as pairs of places in ``sets``; a
    pair that other links connect may be missing.  With ``sides``, only sets of
    different sides are compared."""
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(flat, np.cumsum([len(s) for s in sets])[:-1])
    tree, known = PrefixTree(numbered, percent), Links(len(sets))
    tree.marks = np.zeros(len(distinct), dtype=np.uint8)
    links = []
    for i in range(len(sets)):
        for j in tree.similar(i, known, sides):
            known.join(i, j)
            links.append((i, j))
        tree.add(i)
    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents linked by n-gram sets
    whose intersection is at least ``percent`` hundredths of their union.

    ``component_id`` is the smallest doc_id that links reach.  Null texts and
    texts without words have empty sets and are linked with nothing.  Equal
    sets are compared as one, however many documents have them.  Rows without
    doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(text, size) for text in batch["text"]]
            whole = [xxhash.xxh64_intdigest(grams.tobytes()) - (1 << 63) for grams in sets]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "set_id": whole, "n": [len(grams) for grams in sets]})

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # sets of this task, so that a large group of copies gives few equal keys
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = ngram_set(text, size)
                whole = xxhash.xxh64_intdigest(grams.tobytes()) - (1 << 63)
                if whole not in seen:
                    seen.add(whole)
                    rows.append((whole, segment_keys(grams, percent)))
            yield pd.DataFrame(rows, columns=["set_id", "keys"])

    digests = written(docs.mapInPandas(digest, "doc_id long, set_id long, n long"), "ngram-digests")
    # the keys are many times larger than the rest: they are worked out from the texts and shuffled once, never stored
    keyed = docs.select("text").mapInPandas(segments, "set_id long, keys array<long>").select("set_id", F.explode("keys").alias("key"))
    least = F.min("set_id").over(Window.partitionBy("key"))
    met = keyed.select(F.col("set_id").alias("a"), least.alias("b")).where("a <> b")
    groups = connected_components(met)

    firsts = digests.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    firsts = written(firsts.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left"), "ngram-sets")
    members = block_pairs(firsts.where("component IS NOT NULL"), "component", "set_id", "n", TASK_NGRAMS)

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [ngram_set(text, size).tobytes() for text in batch["text"]]
            yield batch[["task", "set_id", "side", "home"]].assign(grams=grams)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in grouped(batches, "task"):
            ids = task["set_id"].to_numpy()
            sides = None if task["home"].iloc[0] else task["side"].tolist()
            links = similar_sets([np.frombuffer(x, dtype=np.uint64) for x in task["grams"]], percent, sides)
            if links:
                a, b = np.array(links).T
                yield pd.DataFrame({"a": ids[a], "b": ids[b]})

    texts = members.select("doc_id", "task", "set_id", "side", "home").join(docs, "doc_id")
    gathered = texts.mapInPandas(to_sets, "task long, set_id long, side int, home boolean, grams binary")
    links = gathered.repartition("task").sortWithinPartitions("task").mapInPandas(join, "a long, b long")
    linked = connected_components(links).withColumnRenamed("component", "root")

    classes = firsts.select("set_id", "doc_id").join(linked.withColumnRenamed("node", "set_id"), "set_id")
    smallest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    firsts = firsts.select("set_id", F.col("doc_id").alias("first_id")).join(
        classes.select("set_id", "root").join(smallest, "root").select("set_id", "component_id"), "set_id", "left"
    )
    return (
        digests.select("doc_id", "set_id", F.col("n").alias("n_shingles"))
        .join(firsts, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "first_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )


def distinct_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates: that of the smallest doc_id.

    Rows with an equal doc_id are one document, of which one row stays.  Those
    without take part by their text, so that one of each such text stays unless
    another document is like it.  Texts without words are like no other.
    """
    # above the ids that tables use, so that a document with an id stands for its class
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)
    named = docs.withColumn("_id", F.coalesce("doc_id", unnamed))
    classes = near_duplicates(named.select(F.col("_id").alias("doc_id"), "text"), size, percent)
    kept = written(classes.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_id")).count(), "kept")
    once = named.join(kept.where("count = 1"), "_id", "left_semi")
    several = named.join(kept.where("count > 1"), "_id", "left_semi").dropDuplicates(["_id"])
    return once.union(several).select(docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by three-word n-gram sets that are 90 hundredths alike."""
    return near_duplicates(read_table(spark, root, "documents", "doc_id", "text"), size=3, percent=90)
