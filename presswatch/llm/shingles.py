"""Near-duplicate texts by the overlap of their word n-grams, found exactly.

Two texts whose n-gram sets are alike enough must share one of the first few
n-grams of each, in any order that all texts use.  Texts are brought together by
those.  The n-grams of a text are dealt into bins by hash, the bin counts form a
point, and an R-tree over the points of a group bounds the overlap with a whole branch by the sum of
the smaller counts.  Only pairs under the surviving branches are compared set against set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.common import by_group, connected, in_blocks, only_with, stored

BINS, TREE_BINS, MOST_BINS = 32, 256, 4096
LEAF = 16
# Texts of one group that are compared in one go.
BLOCK = 2048
MULTIPLIER = 0x9E3779B97F4A7C15  # odd
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_CODES = np.random.default_rng(7).integers(1, 2 ** 63, 256).astype(np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as lower case
BYTE_CODES[IS_SPACE] = 0


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the multiplier, and of its inverse."""
    def of(base: int) -> np.ndarray:
        factors = np.full(count, base, np.uint64)
        factors[:1] = 1
        return np.multiply.accumulate(factors)

    return of(MULTIPLIER), of(pow(MULTIPLIER, -1, 2 ** 64))


# Enough for most texts; longer ones get their own.
POWERS = powers(1 << 16)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word, A-Z lower-cased, and the words' lengths in bytes."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return np.zeros(0, np.uint64), begin
    up, down = POWERS if len(data) <= len(POWERS[0]) else powers(len(data))
    # White space counts as zero, so a sum up to the next word is the word's own.
    sums = np.add.reduceat(BYTE_CODES[data] * up[:len(data)], begin)
    return scramble(sums * down[begin] + (end - begin).astype(np.uint64)), end - begin


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted codes of the distinct n-grams; a shorter text is one n-gram, a text without words has none.

    Longer n-grams have lower codes.  They are rarer, so texts that differ seldom share the first ones.
    """
    words, lengths = word_codes(text or "")
    if not len(words):
        return words.view(np.int64)
    width = min(n, len(words))
    grams, length = np.zeros(len(words) - width + 1, np.uint64), 0
    for place in range(width):
        grams = scramble(grams * np.uint64(MULTIPLIER) + words[place:place + len(grams)] + np.uint64(width))
        length = length + lengths[place:place + len(grams)]
    rank = (255 - np.minimum(length, 255)).astype(np.uint64)
    codes = np.sort(((rank << np.uint64(55)) | (grams >> np.uint64(9))).view(np.int64))
    return codes[np.append(True, codes[1:] != codes[:-1])]


class CountTree:
    """An R-tree over bin counts: leaves of points that lie close in order, and the largest count of each bin above."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        order = np.lexsort((points[:, 1], points[:, 0], sizes))
        self.levels, highest, least = [], points[order], sizes[order]
        self.order = order
        while True:
            self.levels.append((highest, least))
            if len(highest) <= LEAF:
                break
            starts = np.arange(0, len(highest), LEAF)
            highest, least = np.maximum.reduceat(highest, starts), np.minimum.reduceat(least, starts)

    def search(self, point: np.ndarray, size: int, share: float) -> np.ndarray:
        """Points whose overlap with ``point`` may reach the Jaccard ``share``."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth, (highest, least) in enumerate(reversed(self.levels)):
            if depth:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(highest)]
            bound = np.minimum(highest[nodes], point).sum(axis=1)
            # Jaccard >= share needs an overlap of share / (1 + share) of both sizes together.
            nodes = nodes[bound * (1 + share) >= share * (size + least[nodes]) - 1e-6]
        return self.order[nodes]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def fine_point(own: np.ndarray) -> np.ndarray:
    """Bin counts of a set; the larger the set, the more bins, from ``BINS`` to ``MOST_BINS``."""
    bins = min(max(BINS, 1 << (len(own) // 8).bit_length()), MOST_BINS)
    return np.bincount(own & (bins - 1), minlength=bins)


def fold(point: np.ndarray, bins: int) -> np.ndarray:
    """The same counts in fewer bins."""
    return point if len(point) == bins else point.reshape(-1, bins).sum(axis=0)


def lowest_ids(ids: np.ndarray, label: np.ndarray) -> list[tuple[int, int]]:
    """(id, smallest id under the same label) where they differ."""
    low = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(low, label, ids)
    return [(int(i), int(j)) for i, j in zip(ids, low[label]) if i != j]


def join_alike(ids: np.ndarray, points: list[np.ndarray], sizes: np.ndarray, percent: int,
               shared: Callable[[int, int], int]) -> list[tuple[int, int]]:
    """Texts of a group joined if ``shared`` gives a large enough overlap, as (id, smallest id joined to it).

    The tree of points picks the pairs to try.  As only components are asked for, texts joined already are not tried again.
    """
    # As fine as the coarsest point, up to a limit that keeps the tree of a full block small.
    bins = min(TREE_BINS, min(len(point) for point in points))
    label, coarse = np.arange(len(ids)), np.stack([fold(point, bins) for point in points])
    tree = CountTree(coarse, sizes)
    for i in range(1, len(ids)):
        near = tree.search(coarse[i], sizes[i], percent / 100)
        near = near[near < i]
        while len(near := near[label[near] != label[i]]):
            j, near = near[0], near[1:]
            both = shared(i, j)
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                label[label == label[j]] = label[i]
    return lowest_ids(ids, label)


def join_by_points(ids: np.ndarray, points: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Texts joined wherever the sum of the smaller counts allows enough overlap."""
    def most_shared(i: int, j: int) -> int:
        bins = min(len(points[i]), len(points[j]))
        return int(np.minimum(fold(points[i], bins), fold(points[j], bins)).sum())

    return join_alike(ids, points, np.array([point.sum() for point in points]), percent, most_shared)


def join_by_sets(ids: np.ndarray, sets: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Texts joined if their sets overlap enough."""
    return join_alike(ids, [fine_point(s) for s in sets], np.array([len(s) for s in sets]), percent,
                      lambda i, j: overlap(sets[i], sets[j]))


def common_shingles(docs: DataFrame, n: int, sampled: int = 2000, share: float = 0.002) -> np.ndarray:
    """N-grams that many of a sample's texts hold.  They come last in the shared order, so that texts seldom
    meet by them; the order changes the cost, never the result."""
    texts = docs.select("text").where("text is not null").orderBy(F.xxhash64("doc_id")).limit(sampled)

    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text, n))

    rows = (texts.select(F.explode(sets("text")).alias("s")).groupBy("s").count()
            .where(F.col("count") > max(2, share * sampled)).orderBy(F.desc("count")).limit(100_000).collect())
    return np.sort(np.array([row.s for row in rows], np.int64))


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id and text.  ASCII letters count as lower case.  Returns a row per row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.  Texts without words and rows without an id
    link with nothing.  Texts with equal sets are compared once.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, n))

    @F.pandas_udf("n_shingles long, digest_a long, digest_b long, first array<long>, point array<int>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        last = common.value
        for texts in batches:
            rows = []
            for text in texts:
                own = shingle_set(text, n)
                needed = -(-percent * len(own) // 100)  # shared n-grams that any partner must have, at least
                spots = np.searchsorted(last, own)
                held_back = last[np.minimum(spots, len(last) - 1)] == own if len(last) else np.zeros(len(own), bool)
                first = own[np.argsort(held_back, kind="stable")][:len(own) - needed + 1] if len(own) else own
                codes = own.view(np.uint64)
                rows.append((len(own), *(int(scramble(codes + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64))
                                         for salt in (1, 2)), first, fine_point(own)))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest_a", "digest_b", "first", "point"])

    described = stored(docs.select("doc_id", describe("text").alias("d")).select("doc_id", "d.*"))
    same = ["digest_a", "digest_b", "n_shingles"]
    classes = stored(described.where("doc_id is not null and n_shingles > 0").groupBy(*same, "first", "point")
                     .agg(F.min("doc_id").alias("id")))

    met = classes.select("id", F.explode("first").alias("shingle"))
    groups = (met.groupBy("shingle").agg(F.count("*").alias("members_in_key"), F.bit_xor(F.xxhash64("id")).alias("who"))
              .where("members_in_key > 1"))
    # N-grams that bring the same texts together count once.
    members = groups.join(met, "shingle").select("id", "members_in_key", "who").distinct()
    points = in_blocks(members, "id", BLOCK).join(classes.select("id", "point"), "id")
    candidates = connected(by_group(points, ["who", "members_in_key", "left", "right"],
                                    lambda group: join_by_points(group["id"], group["point"], percent), "a long, b long"))

    # Each set travels once, to the texts that it may be linked with, directly or through others.
    families = stored(candidates.union(candidates.select("component_id", "component_id")).distinct())
    families = families.join(families.groupBy("component_id").agg(F.count("*").alias("members_in_key")), "component_id")

    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text, n))

    whole = (only_with(docs.select("doc_id", "text"), families.select(F.col("id").alias("doc_id")))
             .select(F.col("doc_id").alias("id"), sets("text").alias("shingles")))
    components = connected(by_group(in_blocks(families, "id", BLOCK).join(whole, "id"), ["component_id", "left", "right"],
                                    lambda group: join_by_sets(group["id"], group["shingles"], percent), "a long, b long"))
    roots = stored(classes.join(components, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id")))
    return (described.join(roots, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def first_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their component; all columns stay."""
    found = similar_texts(docs, n, percent)
    later = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
