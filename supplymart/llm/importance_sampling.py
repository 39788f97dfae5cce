"""Resampling of a corpus towards a target: texts whose n-grams the target favours are drawn more often.

N-grams of one or two words fall into a fixed number of buckets by crc32. A
bucket's gain is the log-ratio of its smoothed shares in the target and in the
corpus, and a document's weight the mean gain of its n-grams. A draw without
replacement adds seeded Gumbel noise to the weights and takes the highest sums.

Texts are cut, hashed and counted in numpy, a stretch at a time. A table per
stretch holds each distinct n-gram once, so that its bucket is computed once;
every occurrence then finds its bucket through its slot.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.functions.lineage import materialize
from supplymart.functions.ranking import global_rank

BUCKETS = 10_000

# Bytes of text handled at once. Longer texts are cut between words.
STRETCH = 500_000

# N-grams of this many bytes or more are rare; they are hashed and compared one by one.
LONG = 32

_GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_IS_WORD = np.array([_GAP.match(bytes([b])) is None for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Constants of the xxHash64 algorithm.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _crc_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a crc32 state's lowest byte adds to the next state, and what four more
    bytes make of its lower and of its upper half."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ (np.uint32(0xEDB88320) * (step & 1))
    halves = np.arange(1 << 16, dtype=np.uint32)
    tables = [halves, halves << 16]
    for _ in range(4):
        tables = [step[t & 255] ^ (t >> 8) for t in tables]
    return step, *tables


_CRC_STEP, _CRC_LOW, _CRC_HIGH = _crc_tables()


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Strings:
    """Strings that lie in one byte buffer, given by their starts and lengths."""

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray):
        self.data, self.starts, self.lengths = data, starts, lengths
        padded = data + bytes(LONG)
        # A word of eight or four bytes from every place of the buffer, without copies.
        self._eights = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
        self._fours = np.ndarray(len(data) + 8, "<u4", padded, strides=(1,))
        self._bytes = np.frombuffer(padded, np.uint8)

    def __getitem__(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.starts[i] + self.lengths[i]]

    def keys(self) -> np.ndarray:
        """xxHash64 of every string."""
        starts, lengths = self.starts, self.lengths
        keys = lengths.astype(np.uint64) + _P5
        for done in range(0, LONG - 8, 8):
            at = np.flatnonzero(lengths >= done + 8)
            lane = _rotate(self._eights[starts[at] + done] * _P2, 31) * _P1
            keys[at] = _rotate(keys[at] ^ lane, 27) * _P1 + _P4
        place, left = starts + (lengths & ~7), lengths & 7
        at = np.flatnonzero(left >= 4)
        keys[at] = _rotate(keys[at] ^ (self._fours[place[at]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        place, left = place + (left & 4), left & 3
        for i in range(3):
            at = np.flatnonzero(left > i)
            keys[at] = _rotate(keys[at] ^ (self._bytes[place[at] + i].astype(np.uint64) * _P5), 11) * _P1
        keys = (keys ^ (keys >> np.uint64(33))) * _P2
        keys = (keys ^ (keys >> np.uint64(29))) * _P3
        keys ^= keys >> np.uint64(32)
        for i in np.flatnonzero(lengths >= LONG):
            keys[i] = xxhash.xxh64_intdigest(self[i])
        return keys

    def crcs(self, among: np.ndarray) -> np.ndarray:
        """crc32 of the strings ``among``."""
        starts, lengths = self.starts[among], self.lengths[among]
        crcs = np.full(len(among), 0xFFFFFFFF, np.uint32)
        for done in range(0, LONG - 4, 4):
            at = np.flatnonzero(lengths >= done + 4)
            state = crcs[at] ^ self._fours[starts[at] + done]
            crcs[at] = _CRC_LOW[state & 0xFFFF] ^ _CRC_HIGH[state >> 16]
        place, left = starts + (lengths & ~3), lengths & 3
        for i in range(3):
            at = np.flatnonzero(left > i)
            crcs[at] = _CRC_STEP[(crcs[at] ^ self._bytes[place[at] + i]) & 255] ^ (crcs[at] >> 8)
        crcs = ~crcs
        for i in np.flatnonzero(lengths >= LONG):
            crcs[i] = zlib.crc32(self[among[i]])
        return crcs

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the strings ``a`` are the strings ``b``, byte by byte."""
        same = self.lengths[a] == self.lengths[b]
        for done in range(0, LONG, 8):
            at = np.flatnonzero(same & (self.lengths[a] > done))
            unused = np.maximum(done + 8 - self.lengths[a[at]], 0).astype(np.uint64) * np.uint64(8)
            differing = self._eights[self.starts[a[at]] + done] ^ self._eights[self.starts[b[at]] + done]
            same[at] = (differing << unused) == 0
        for i in np.flatnonzero(same & (self.lengths[a] >= LONG)):
            same[i] = self[a[i]] == self[b[i]]
        return same


class NgramTable:
    """Open-addressed table with a slot for each distinct string.

    ``slots`` gives each string's slot; ``buckets`` and ``counts`` belong to slots.
    """

    def __init__(self, strings: Strings):
        keys = strings.keys()
        size = 1 << (2 * len(keys) + 1).bit_length()
        holder = np.full(size, -1, np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(keys))
        while len(waiting):
            slots = self.slots[waiting]
            free = holder[slots] < 0
            holder[slots[free]] = waiting[free]
            held = holder[slots]
            found = keys[held] == keys[waiting]
            others = np.flatnonzero(found & (held != waiting))
            found[others] = strings.equal(held[others], waiting[others])
            waiting = waiting[~found]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        used = np.flatnonzero(holder >= 0)
        self.buckets[used] = strings.crcs(holder[used]) % BUCKETS


def _parts(text: bytes) -> Iterator[tuple[bytes, bool]]:
    """A text in parts of about ``STRETCH`` bytes. A later part begins with the last
    word of the one before, if there is one, and says so."""
    start, end, carried = 0, 0, False
    while gap := _GAP.search(text, end + STRETCH):
        end = gap.start()
        yield text[start:end], carried
        word_end = end
        while word_end > start and not _IS_WORD[text[word_end - 1]]:
            word_end -= 1
        begin = word_end
        while begin > start and _IS_WORD[text[begin - 1]]:
            begin -= 1
        start, carried = (begin, True) if begin < word_end else (end, False)
    yield text[start:], carried


def _stretches(texts: Iterable[bytes | None]) -> Iterator[list[tuple[int, bytes, bool]]]:
    stretch, size = [], 0
    for row, text in enumerate(texts):
        for part, carried in _parts(text or b""):
            stretch.append((row, part, carried))
            size += len(part)
            if size >= STRETCH:
                yield stretch
                stretch, size = [], 0
    yield stretch


def _ngrams(stretch: list[tuple[int, bytes, bool]]) -> tuple[NgramTable, np.ndarray, np.ndarray]:
    """Table of a stretch's n-grams, the row of each occurrence, and the row of each word."""
    rows, parts, carried = zip(*stretch)
    begins = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
    chars = _LOWER[np.frombuffer(b" ".join(parts) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(_IS_WORD[chars], prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    part = np.searchsorted(begins, starts, "right") - 1
    # Keep the words, each with one space behind it.
    keep = _IS_WORD[chars]
    keep[edges[1::2]] = True
    chars[edges[1::2]] = 32
    starts = np.cumsum(lengths + 1) - lengths - 1
    counted = ~(np.array(carried)[part] & np.diff(part, prepend=-1).astype(bool))
    pairs = np.flatnonzero(part[:-1] == part[1:])
    strings = Strings(chars[keep].tobytes(), np.concatenate([starts[counted], starts[pairs]]),
                      np.concatenate([lengths[counted], lengths[pairs] + lengths[pairs + 1] + 1]))
    word_rows = np.array(rows)[part]
    return NgramTable(strings), np.concatenate([word_rows[counted], word_rows[pairs]]), word_rows[counted]


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """N-grams of all texts in each bucket. Null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for stretch in filter(None, _stretches(batch["text"])):
                table, _, _ = _ngrams(stretch)
                np.add.at(totals, table.buckets, table.counts)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": totals})

    counts = (docs.select(F.col(text).cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    totals = np.zeros(BUCKETS, np.int64)
    totals[counts["bucket"]] = counts["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log-ratio of each bucket's smoothed share in the target to that in the corpus, floored."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def add_weights(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` (n-grams) and ``weight`` (their mean gain, floored).

    Every row stays. A text that is null or has no words has no n-grams and weight 0.
    """

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words, features, sums = np.zeros((3, len(texts)), np.int64)
            for stretch in filter(None, _stretches(texts)):
                table, rows, word_rows = _ngrams(stretch)
                first, last = stretch[0][0], stretch[-1][0] + 1
                count = lambda at, by=None: np.bincount(at - first, by, last - first).astype(np.int64)
                words[first:last] += count(word_rows)
                features[first:last] += count(rows)
                sums[first:last] += count(rows, gains[table.buckets][table.slots])
            yield pd.DataFrame({"n_words": words, "n_features": features, "weight": sums // np.maximum(features, 1)})

    return (docs.withColumn("_weighed", weigh(F.col(text).cast("binary")))
            .withColumns({c: F.col("_weighed")[c] for c in ("n_words", "n_features", "weight")}).drop("_weighed"))


def draw(weighed: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, doc_id: str = "doc_id") -> DataFrame:
    """Add ``score`` (weight and seeded noise) and ``rank`` (1 for the highest score; null if not drawn).

    Of the documents with ``min_words`` or more, ``percent`` are drawn. Ties go to
    the smaller id; rows that repeat an id get the same noise and are drawn one
    by one. Rows without an id have no score and are never drawn.
    """
    share = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((share.cast("double") + 0.5) / 4294967296.0)))
    scored = (weighed.withColumn("score", F.col("weight") + noise)
              .withColumn("_eligible", (F.col("n_words") >= min_words) & F.col(doc_id).isNotNull()))
    # Written out, because a sort reads its input twice.
    scored = materialize(scored, "scored-documents")
    ranked = global_rank(scored, [F.desc("_eligible"), F.desc("score"), F.asc(doc_id)])
    drawn = ranked.filter("_eligible").count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_eligible")
