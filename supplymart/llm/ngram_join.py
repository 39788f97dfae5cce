"""Exact Jaccard join of whole documents on word shingles, and its components.

Two documents link when their shingle sets overlap by ``percent`` of the union.
Comparing all pairs is out of reach, so two steps narrow the search without
losing a link:

1. Keys. Linked sets of up to n shingles differ in at most D = n * (1 - t) /
   (1 + t) * 2 of them. When the shingles are dealt by hash into more than D
   parts, some part is equal in both sets. Every part with two shingles or more
   gives a key. If a set has so many smaller parts that only those might be
   equal, it is dealt again with another hash, until it has few enough; as the
   partner keeps its keys of the earlier deals, the two still meet. Documents
   that share a key belong to one family, by connected components.
2. Search. A family's distinct sets get an inverted index, and each set asks it
   which others reach the required overlap T (T-occurrence). With DivideSkip,
   the short lists are merged and counted; the few candidates left are looked
   up in the longest lists by binary search.

Families share a task while they are small. A large family is split into parts
and every pair of parts gets a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.components import connected_components
from supplymart.functions.lineage import Scratch

# Shingles that one search task holds of a large family, and of small ones together.
TASK_SHINGLES = 1_500_000
SHARED_SHINGLES = 300_000
BATCH_BYTES = 1_000_000
BATCH_KEYS = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_windows(words: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of texts, each text's bounds among them, and a hash of
    the ``size`` words from each place on, across the ends of texts too."""
    coded = words.flatten().dictionary_encode()
    known = pd.util.hash_array(pc.ascii_lower(coded.dictionary).to_numpy(zero_copy_only=False), categorize=False)
    hashes = known[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.uint64)
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    joined = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        joined = joined * _MIX + hashes[i:i + len(joined)]
    return hashes, bounds, _mixed(joined)


def least_shingles(texts: pa.Array, size: int, factors: np.ndarray) -> np.ndarray:
    """MinHash values: for each text (row) and factor, the least mixed hash of its shingles,
    which are those of ``shingle_sets``. Every text needs a word."""
    _, bounds, joined = word_windows(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.large_string()))), size)
    long = np.flatnonzero(np.diff(bounds) >= size)
    # Every second range is the gap up to the next text.
    ranges = np.stack([bounds[long], bounds[long + 1] - size + 1], axis=1).ravel()
    ranges = ranges[:-1] if len(ranges) and ranges[-1] == len(joined) else ranges
    short = np.setdiff1d(np.arange(len(texts)), long)
    single = [s[0] for s in shingle_sets(texts.take(pa.array(short)), size)] if len(short) else []
    least = np.empty((len(texts), len(factors)), np.uint64)
    for i, factor in enumerate(factors):
        if len(long):
            mixed = joined * factor
            least[long, i] = np.minimum.reduceat(mixed ^ (mixed >> np.uint64(32)), ranges)[::2]
        if len(short):
            mixed = np.array(single, np.uint64) * factor
            least[short, i] = mixed ^ (mixed >> np.uint64(32))
    return least


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct word shingles.

    Words lie between ASCII white space; A-Z count as a-z. A text with fewer
    than ``size`` words has one shingle of all its words, one without words none.
    """
    plain = pc.ascii_trim_whitespace(texts.fill_null("").cast(pa.large_string()))
    hashes, bounds, joined = word_windows(pc.ascii_split_whitespace(plain), size)
    sets = []
    for start, end, empty in zip(bounds[:-1].tolist(), bounds[1:].tolist(), pc.equal(plain, "").to_pylist()):
        if empty:
            sets.append(joined[:0])
        elif end - start >= size:
            sets.append(np.unique(joined[start:end - size + 1]))
        else:
            short = np.uint64(end - start)
            for h in hashes[start:end]:
                short = _mixed(np.array([short], np.uint64) * _MIX + h)[0]
            sets.append(np.array([short], np.uint64))
    return sets


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Begin and end of runs of items whose sizes add up to about ``most``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=0)).tolist()
    return ((a, b) for a, b in zip([0, *cuts], [*cuts, len(sizes)]) if a < b)


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in runs of about BATCH_BYTES."""
    for a, b in _runs(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), BATCH_BYTES):
        yield texts[a:b]


def _grade_starts(percent: int) -> list[int]:
    """Sizes at which a new grade of sets begins; each is about 1.3 times the last."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, starts[-1] * 13 // 10))
    return starts


def family_keys(shingles: np.ndarray, percent: int, starts: list[int]) -> np.ndarray:
    """Keys of which two linked sets share one at least."""
    n = len(shingles)
    if not n:
        return shingles
    grade = int(np.searchsorted(starts, n, side="right")) - 1
    keys = []
    # The larger set of a pair names the grade; a smaller partner may lie one grade below.
    for g in (grade, grade + 1):
        if g > grade and 100 * n < percent * starts[g]:
            continue
        differ = 2 * (starts[g + 1] - 1) * (100 - percent) // (100 + percent)
        if not differ:  # only equal sets can link
            keys.append(_mixed(shingles.sum(dtype=np.uint64, keepdims=True) + np.uint64(g)))
            continue
        parts, deal = differ + 2 + differ * 35 // 100, 0
        # This set's own partners are no larger than n / t, so they may differ in fewer.
        differ = (n + min(starts[g + 1] - 1, 100 * n // percent)) * (100 - percent) // (100 + percent)
        while True:
            salted = _mixed(shingles + np.uint64((deal * 1_000_003 + g) * 0x9E3779B97F4A7C15 % (1 << 64)))
            part = (salted % np.uint64(parts)).astype(np.int64)
            count = np.bincount(part, minlength=parts)
            # Sums of halves stay exact in floating point.
            low = np.bincount(part, salted & np.uint64(0xFFFFFFFF), minlength=parts).astype(np.uint64)
            high = np.bincount(part, salted >> np.uint64(32), minlength=parts).astype(np.uint64)
            full = np.flatnonzero(count > 1)
            keys.append(_mixed(low[full] + _mixed(high[full] + full.astype(np.uint64) * _MIX)))
            if len(full) > differ:  # more than can differ, so one of them is equal
                break
            deal += 1
    return np.concatenate(keys)


def _counted(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values below n, and how often each occurs."""
    if len(values) < n // 8:  # few enough to sort, which spares a pass over all n
        return np.unique(values, return_counts=True)
    counts = np.bincount(values, minlength=n)
    found = np.flatnonzero(counts)
    return found, counts[found]


class _Index:
    """Inverted lists over sets, searched by DivideSkip."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        _, self.shingle = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.places = np.sort(self.shingle * len(sets) + owner)  # (list, member), in order
        self.owners = self.places % len(sets)
        self.frequency = np.bincount(self.shingle)
        self.begin = np.cumsum(self.frequency) - self.frequency

    def overlaps(self, i: int, least: int, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sets of other components that share at least ``least`` shingles with set i, and how many."""
        lists = self.shingle[self.bounds[i]:self.bounds[i + 1]]
        lists = lists[self.frequency[lists] > 1]
        if len(lists) < least:
            return lists[:0], lists[:0]
        lists = lists[np.argsort(self.frequency[lists], kind="stable")]
        longest = self.frequency[lists[-1]]
        n_long = min(least - 1, int(least / (0.0085 * np.log2(longest) + 1)))
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        # Merge the short lists and count each member's occurrences.
        sizes = self.frequency[short]
        offset = np.repeat(self.begin[short] - (np.cumsum(sizes) - sizes), sizes)
        found, counts = _counted(self.owners[offset + np.arange(len(offset))], len(self.sizes))
        likely = (counts >= least - n_long) & (component[found] != component[i])
        found, counts = found[likely], counts[likely]
        # Look the candidates up in the long lists by binary search.
        if len(found) and n_long:
            sought = long[:, None] * len(self.sizes) + found
            at = np.minimum(np.searchsorted(self.places, sought), len(self.places) - 1)
            counts = counts + (self.places[at] == sought).sum(axis=0)
        return found[counts >= least], counts[counts >= least]


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among the sets that join all their components; links that would
    join nothing new are skipped."""
    if len(sets) < 2:
        return []
    index, component, links = _Index(sets), np.arange(len(sets)), []
    members = {i: [i] for i in range(len(sets))}
    for i, n in enumerate(index.sizes.tolist()):
        if not n:
            continue
        least = -(-percent * n // 100)
        found, shared = index.overlaps(i, least, component)
        union = n + index.sizes[found] - shared
        for j in found[100 * shared >= percent * union].tolist():
            if component[i] != component[j]:
                links.append((i, j))
                large, small = sorted((component[i], component[j]), key=lambda c: -len(members[c]))
                component[members[small]] = large
                members[large] += members.pop(small)
    return links


def _merged_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each key once, with the smallest of its ids in the batch; the key's other ids as links to that ``first`` one."""
    for batch in batches:
        counts = pc.list_value_length(batch["keys"]).fill_null(0).to_numpy(zero_copy_only=False)
        for a, b in _runs(counts, BATCH_KEYS):
            ids = np.repeat(batch["id"][a:b].to_numpy(), counts[a:b])
            keys = batch["keys"][a:b].flatten().to_numpy()
            order = np.lexsort((ids, keys))
            ids, keys = ids[order], keys[order]
            new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            first = ids[new][np.cumsum(new) - 1]
            links = np.unique(np.stack([ids, first])[:, ids != first], axis=1)
            is_link = np.repeat([False, True], [new.sum(), links.shape[1]])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(ids[new], links[0])),
                pa.array(np.append(keys[new], links[0]), mask=is_link),
                pa.array(np.append(ids[new], links[1]), mask=~is_link)], ["id", "key", "first"])


def _unchanged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return batches


def key_families(rows: DataFrame,
                 keyed: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = _unchanged) -> DataFrame:
    """(``id``, ``family``): components of ids that share a key. Ids that share none are left out.

    ``keyed`` turns batches of ``rows`` into batches of ``id``, never null, and ``keys``, an
    array; rows that have these columns need none. It runs in the Python worker that merges
    the keys, as a second function in the plan would take a second worker for every task.
    """
    # Batches merge their keys before the shuffle. So a key that very many ids have
    # reaches its task with one row per batch, and no key is shuffled twice.
    scratch = Scratch(rows.sparkSession)
    merged = scratch.write(rows.mapInArrow(lambda batches: _merged_keys(keyed(batches)), "id long, key long, first long"),
                           "merged-keys")
    met = (merged.filter("key is not null").select("id", F.min("id").over(Window.partitionBy("key")).alias("first"))
           .filter("id <> first"))
    families = connected_components(met.unionByName(merged.filter("key is null").select("id", "first"))).toDF("id", "family")
    scratch.release(merged)
    return families.unionByName(families.select(F.col("family").alias("id"), "family").distinct())


def search_families(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join the components inside each family.

    ``members`` has ``id``, ``family`` and ``n``, the id's number of shingles;
    ``texts`` has ``id`` and ``text``.
    """

    def search(table: pa.Table) -> pa.Table:
        ids = table["id"].to_pylist()
        links = linked_sets(shingle_sets(table["text"].combine_chunks(), size), percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})

    sizes = members.groupBy("family").agg(F.sum("n").alias("shingles"), F.count("*").alias("sets")).filter("sets > 1")
    total = sizes.agg(F.sum("shingles")).first()[0] or 0
    parts = F.ceil(F.col("shingles") / TASK_SHINGLES).cast("int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(
        F.col("family").alias("bin"), F.least(part, p).alias("low"), F.greatest(part, p).alias("high")))
    shared = F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(max(1, total // SHARED_SHINGLES))).alias("bin"),
                              F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    dealt = (members.join(sizes.withColumn("parts", parts), "family")
             .select("id", F.inline(F.when(F.col("parts") > 1, pairs).otherwise(shared)))
             .filter("low < high or low = -1"))
    # Families grow with the corpus, so they are never broadcast to its texts.
    return (dealt.hint("merge").join(texts, "id").groupBy("bin", "low", "high", "id", "text").agg(F.lit(1))
            .groupBy("bin", "low", "high").applyInArrow(search, "a long, b long"))


def link_components(docs: DataFrame, size: int = 4, percent: int = 85, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable by links, the own one
    included. Texts that are null or without words have no shingles and link
    with nothing. Rows that repeat an id are joined through it. Rows with a
    null id get a null component and link nothing. Other columns are left out.
    """
    starts = _grade_starts(percent)

    @F.arrow_udf("n long, digest long")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Only the sets of one slice are held at a time.
            found = [(len(s), int(_mixed(s).sum(dtype=np.uint64).view(np.int64)))
                     for part in text_slices(texts) for s in shingle_sets(part, size)]
            yield pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([digest for _, digest in found], pa.int64())], ["n", "digest"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [family_keys(s, percent, starts).view(np.int64) for part in text_slices(batch["text"])
                     for s in shingle_sets(part, size)]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found])])
            flat = np.concatenate(found) if found else np.empty(0, np.int64)
            keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], keys], ["id", "keys"])

    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    measured = scratch.write(texts.select("id", measure("text").alias("m")).select("id", "m.*"), "shingle-sets")

    families = key_families(texts.filter("id is not null"), keyed)

    # Equal sets link without a search; the smallest id of each stands for all.
    members = measured.filter("n > 0").join(families, "id")
    equal = scratch.write(members.groupBy("family", "digest", "n").agg(F.min("id").alias("id")), "distinct-sets")
    copies = (members.join(equal.withColumnRenamed("id", "first"), ["family", "digest", "n"])
              .select(F.col("id").alias("a"), F.col("first").alias("b")))

    found = search_families(equal, texts, size, percent)
    components = connected_components(copies.unionByName(found)).toDF("id", "component")
    return (measured.join(components, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
