"""Benchmark items inside training documents, found by BM25 and verified.

The items form an inverted index; every passage of every document is a query.
A score is divided by what the item scores against itself, so ``threshold`` is
the share of an item's weight that a passage holds. Items lie in blocks, and
each term keeps its highest impact per block. Following block-max WAND, a block
is skipped when the highest impacts of a passage's terms can't add up to the
threshold; only the other blocks are scored. The bound never falls below a
true score, so nothing above the threshold is missed.

Passages are windows twice as long as the longest item and overlap by half, so
some window holds an item whole wherever it stands. A retrieved item counts as
leaked when both its question (its first three quarters) and its answer (the
rest) reappear in the passage: 80 % of either's five-word shingles.

An index holds a bounded number of items and is broadcast; larger benchmarks
are searched index by index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEMS_PER_INDEX = 1_000
BLOCK = 4
SHINGLE, OVERLAP = 5, 0.8
K1, B = 1.2, 0.75
BATCH_BYTES = 4_000_000

_TRIMMED = ".,;:!?\"'()[]{}<>*_-#$%&|=+~^@/\\…“”„«»"

_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"


def _plain(words: pa.Array) -> pa.Array:
    """Words in lower case without punctuation around them."""
    return pc.utf8_trim(pc.utf8_lower(words), characters=_TRIMMED)


def _split(texts: pa.Array, unspaced: bool) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Each text's bounds among the words, and the words; with ``unspaced``, every sign of
    a script without spaces is a word."""
    texts = texts.fill_null("").cast(pa.large_string())
    if unspaced:
        texts = pc.replace_substring_regex(texts, pattern=_UNSPACED, replacement=r" \0 ")
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    return words.offsets.to_numpy() - words.offsets[0].as_py(), words.flatten().dictionary_encode()


def _shingles(words: list[int]) -> set[tuple[int, ...]]:
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}


class BenchmarkIndex:
    """BM25 impacts of up to ITEMS_PER_INDEX items, in postings and block maxima."""

    def __init__(self, item_ids: list[int], texts: list[str], threshold: float):
        # Documents are cut like the items, and only where an item needs it.
        self.unspaced = pc.any(pc.match_substring_regex(pa.array(texts, pa.string()), _UNSPACED)).as_py()
        bounds, coded = _split(pa.array(texts, pa.string()), self.unspaced)
        plain = _plain(coded.dictionary).dictionary_encode()
        unit = plain.indices.to_numpy()[coded.indices.to_numpy()]
        self.terms = plain.dictionary
        self.items = [unit[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        self.item_ids, self.threshold = item_ids, threshold
        blank = pc.index(self.terms, pa.scalar("", self.terms.type)).as_py()
        self.items = [[w for w in words if w != blank] for words in self.items]
        sizes = np.array([len(x) for x in self.items])
        item = np.repeat(np.arange(len(sizes)), sizes)
        term = np.concatenate([np.array(x, np.int64) for x in self.items])
        pairs, times = np.unique(term * len(sizes) + item, return_counts=True)
        term, item = pairs // len(sizes), pairs % len(sizes)
        df = np.bincount(term, minlength=len(self.terms))[term]
        weight = np.log(1 + (len(sizes) - df + 0.5) / (df + 0.5))
        impact = weight * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[item] / sizes.mean()))
        self.impact = impact / np.bincount(item, impact, minlength=len(sizes))[item]
        self.item = item
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.n_blocks = -(-len(sizes) // BLOCK)
        # The last row stands for words that no item has.
        self.maxima = np.zeros((len(self.terms) + 1, self.n_blocks), np.float32)
        np.maximum.at(self.maxima, (term, item // BLOCK), self.impact.astype(np.float32))
        self.stride = max(64, int(sizes.max()))

    def _score(self, terms: np.ndarray, block: int) -> list[int]:
        """Items of a block that reach the threshold for a passage's distinct terms."""
        scores = np.zeros(BLOCK)
        for t in terms[self.maxima[terms, block] > 0]:
            a, b = self.first[t], self.first[t + 1]
            a, b = a + np.searchsorted(self.item[a:b], [block * BLOCK, (block + 1) * BLOCK])
            scores[self.item[a:b] - block * BLOCK] += self.impact[a:b]
        return (np.flatnonzero(scores >= self.threshold) + block * BLOCK).tolist()

    def _leaked(self, item: int, passage: set[tuple[int, ...]], words: list[int]) -> bool:
        own = self.items[item]
        cut = max(1, len(own) * 3 // 4)
        for part in (own[:cut], own[cut:]):
            if not part:
                continue
            if len(part) < SHINGLE:  # too short for a shingle: its words in a row
                n = len(part)
                if not any(words[i:i + n] == part for i in range(len(words) - n + 1)):
                    return False
            else:
                sought = _shingles(part)
                if len(sought & passage) < OVERLAP * len(sought):
                    return False
        return True

    def search(self, texts: pa.Array) -> list[list[int]]:
        """Ids of the items that leaked into each text."""
        bounds, coded = _split(texts, self.unspaced)
        plain, words = _plain(coded.dictionary), coded.indices.to_numpy()
        known = pc.index_in(plain, value_set=self.terms).fill_null(len(self.terms)).to_numpy().astype(np.int64)
        # Bare symbols go first, as in the items, so that a stride holds as many words as an item.
        said = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[words]
        unit, bounds = known[words[said]], np.concatenate([[0], np.cumsum(said)])[bounds]
        size = np.diff(bounds)
        # Strides of each text; a passage is a stride with the next one.
        n = np.maximum(1, -(-size // self.stride))
        text = np.repeat(np.arange(len(size)), n)
        start = np.cumsum(n) - n
        stride = np.repeat(start, size) + (np.arange(len(unit)) - np.repeat(bounds[:-1], size)) // self.stride
        distinct = np.unique(stride[unit < len(self.terms)] * len(self.terms) + unit[unit < len(self.terms)])
        at, term = distinct // len(self.terms), distinct % len(self.terms)
        ends = np.searchsorted(at, np.arange(len(text) + 1))
        bound = np.zeros((len(text), self.n_blocks), np.float32)
        full = np.flatnonzero(ends[1:] > ends[:-1])
        if len(full):
            bound[full] = np.add.reduceat(self.maxima[term], ends[full], axis=0)
        follows = np.append(text[1:] == text[:-1], False)
        bound[follows] += bound[np.flatnonzero(follows) + 1]
        found: list[set[int]] = [set() for _ in range(len(size))]
        candidates = np.argwhere(bound >= self.threshold - 1e-4)
        words, shingles, last = [], set(), -1
        for passage, block in candidates.tolist():
            own = text[passage]
            if passage != last:
                terms = np.unique(term[ends[passage]:ends[passage + 1 + follows[passage]]])
                shingles, last = None, passage
            for item in self._score(terms, block):
                if shingles is None:
                    a = bounds[own] + (passage - start[own]) * self.stride
                    words = unit[a:min(a + 2 * self.stride, bounds[own + 1])].tolist()
                    shingles = _shingles(words)
                if self._leaked(item, shingles, words):
                    found[own].add(self.item_ids[item])
        return [sorted(x) for x in found]


def _search(text: str, index: Broadcast) -> Column:
    """Ids of one index's items in each text."""

    @F.arrow_udf("array<long>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0)).tolist()
            yield pa.array([x for a, b in zip([0, *cuts], [*cuts, len(texts)]) if a < b
                            for x in index.value.search(texts[a:b])], pa.list_(pa.int64()))

    return search(text)


def leaked_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, text: str = "text") -> DataFrame:
    """Add ``leaked_items``, the ids of the benchmark items that each text holds.

    Every row stays. Null and empty texts, and items without words, match
    nothing. An input column named ``leaked_items`` is replaced.
    """
    spark = docs.sparkSession
    items = (benchmark.select(F.col("item_id").cast("long"), "text")
             .filter(F.col("item_id").isNotNull() & F.col("text").rlike(r"[\p{L}\p{N}]")).distinct())
    n = items.count()
    shards = -(-n // (ITEMS_PER_INDEX // 2))  # by hash, so a shard stays well below the bound
    found = F.array().cast("array<long>")
    for shard in range(shards):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).toArrow()
        if not part.num_rows:
            continue
        part = part.sort_by([("item_id", "ascending"), ("text", "ascending")])
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(part["item_id"].to_pylist(), part["text"].to_pylist(), threshold))
        found = F.concat(found, _search(text, index))
    return docs.withColumn("leaked_items", F.array_sort(F.array_distinct(found)))
