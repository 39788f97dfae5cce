"""Passages that repeat across documents, found by MinHash banding of paragraphs.

A paragraph begins at every sentence and every line and runs on, over short lines
too, to the first end of one where it has ``MIN_WORDS`` words. So paragraphs overlap,
and a passage is cut the same way whatever stands before it.

Most paragraphs have no copy, so they are told apart first. Copies, near ones too, have a
run of ``RUN`` shingles in common: a changed word alters five of them, and a fifth may
differ at most. In every such run the shingle with the least hash is a mark. Only
paragraphs with a mark that also stands elsewhere are compared. A paragraph's
MinHash values over five-word shingles are grouped into bands. Paragraphs that
agree on a band are joined into families and verified by exact Jaccard
similarity. With BANDS bands of ROWS values, a pair at similarity 0.8 meets
with probability 1 - (1 - 0.8 ** ROWS) ** BANDS, over 98 %, and closer pairs
more surely. Connected components of verified links are clusters of copies; the
first place of each (by id, then position) stays and the others are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.components import connected_components
from supplymart.functions.lineage import Scratch
from supplymart.llm.ngram_join import key_families, least_shingles, search_families, text_slices, word_windows

MIN_WORDS = 12
SHINGLE, PERCENT = 5, 80
BANDS, ROWS = 6, 3
RUN = 7
_MARKS = pa.list_(pa.struct([("mark", pa.int64()), ("at", pa.int32())]))

# One character class in front lets the search run over other characters fast.
_END = re.compile(r"[\n.!?](?:(?<=\n)|(?=\s))")
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def paragraphs(text: str) -> list[tuple[int, int, int, int]]:
    """Where each paragraph of MIN_WORDS words or more begins and ends, in characters and in words."""
    parts, start = [], 0  # sentences and lines: begin, end, number of words
    for match in _END.finditer(text + "\n"):
        end = match.start() if match[0] == "\n" else match.end()
        said = text[start:end]
        if n := len(said.split()):
            parts.append((end - len(said.lstrip()), end, n))
        start = match.end()
    found, words, after, before = [], 0, 0, 0
    for begin, _, n in parts:
        while words < MIN_WORDS and after < len(parts):
            words += parts[after][2]
            after += 1
        if words < MIN_WORDS:
            break
        found.append((begin, parts[after - 1][1], before, before + words))
        before += n
        words -= n
    return found


def _band_keys(texts: pa.Array) -> np.ndarray:
    """A key per paragraph (row) and band."""
    least = least_shingles(texts, SHINGLE, _FACTORS)
    keys = np.zeros((len(texts), BANDS), np.uint64)
    for i in range(BANDS * ROWS):
        keys[:, i // ROWS] = (keys[:, i // ROWS] + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ least[:, i]
    return keys.view(np.int64)


def _marks(texts: pa.Array) -> pa.ListArray:
    """Marks of each text: hash and number of the first word."""
    words = pa.array([(t or "").split() for t in texts.to_pylist()], pa.list_(pa.string()))
    _, bounds, joined = word_windows(words, SHINGLE)
    if len(joined) < RUN:
        return pa.array([[]] * len(texts), _MARKS)
    runs = np.lib.stride_tricks.sliding_window_view(joined, RUN)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    # Runs that reach into the next text are none.
    least = np.where(owner[:len(runs)] == owner[RUN + SHINGLE - 2:], runs.min(axis=1), 0)
    marked = np.zeros(len(joined), bool)
    for i in range(RUN):
        marked[i:i + len(runs)] |= runs[:, i] == least
    at = np.flatnonzero(marked)
    ends = np.searchsorted(at, bounds).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
        [pa.array(joined[at].view(np.int64)), pa.array((at - bounds[owner[at]]).astype(np.int32))], ["mark", "at"]))


def _cut(texts: pa.Array, shared: pa.Array) -> pa.ListArray:
    """Paragraphs of each text that hold a shingle which begins at a ``shared`` word: place, hash and text."""
    counts, starts, ends, said = [0], [], [], []
    for text, marks in zip(texts, shared):
        t, found = text.as_py(), paragraphs(text.as_py() or "")
        first, last = np.array([f[2:] for f in found], np.int64).reshape(-1, 2).T
        marks = np.sort(marks.values.to_numpy())
        holds = np.searchsorted(marks, first) < np.searchsorted(marks, last - SHINGLE, side="right")
        for i in np.flatnonzero(holds).tolist():
            a, b = found[i][:2]
            starts.append(a), ends.append(b), said.append(t[a:b])
        counts.append(len(starts))
    ids = hash_array(np.array(said, dtype=object), categorize=False) if said else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(ids.view(np.int64)), pa.array(said, pa.string())],
        ["start", "end", "paragraph", "text"]))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``id`` and ``text`` with the band keys of each text."""
    for batch in batches:
        keys = [_band_keys(part).ravel() for part in text_slices(batch["text"])]
        keys = pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))
        ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(ends, keys)], ["id", "keys"])


def _joined(spans: str) -> Column:
    """Sorted spans with overlapping ones made one."""
    parted = lambda left, right: F.coalesce(left["end"] <= right["start"], F.lit(True))
    begins = F.filter(spans, lambda s, i: parted(F.get(spans, i - 1), s))
    ends = F.filter(spans, lambda s, i: parted(s, F.get(spans, i + 1)))
    return F.zip_with(begins, ends, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its passages that an earlier place holds: ``doc_id``, ``spans``
    (character offsets, end exclusive), ``copied_from`` (ids with the first
    copies) and ``n_repeated_chars``.

    One row per distinct id, with empty lists where nothing repeats. Null and
    empty texts hold no passages. Rows with a null id are left out; texts of
    rows that share an id count one after the other. Other columns are left out.
    """
    @F.arrow_udf("array<struct<mark:long,at:int>>")
    def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([_marks(part) for part in text_slices(texts)] or [_marks(texts)])

    @F.arrow_udf("array<struct<start:int,end:int,paragraph:long,text:string>>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, shared in batches:
            at = 0
            for part in text_slices(texts):
                yield _cut(part, shared[at:at + len(part)])
                at += len(part)

    scratch = Scratch(docs.sparkSession)
    whole = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).filter("doc is not null")
    marked = whole.select("doc", F.explode(marks("text")).alias("m")).select("doc", "m.*")
    shared = (marked.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("mark"))).filter("n > 1")
              .groupBy("doc").agg(F.collect_list("at").alias("shared")))
    # The outer form keeps the optimizer from running the function once more in a filter.
    placed = scratch.write(whole.hint("merge").join(shared, "doc")
                           .select("doc", F.explode_outer(cut("text", "shared")).alias("p")).filter("p is not null")
                           .select("doc", "p.*"), "paragraphs")
    spots, first = placed.select("doc", "start", "end", "paragraph"), F.struct("doc", "start", "end")

    # Equal paragraphs are compared once.
    texts = scratch.write(placed.select(F.col("paragraph").alias("id"), "text").dropDuplicates(["id"]), "passages")
    members = scratch.write(key_families(texts, _keyed).withColumn("n", F.lit(2 * MIN_WORDS)), "passage-families")
    links = connected_components(search_families(members, texts, SHINGLE, PERCENT)).toDF("paragraph", "cluster")
    links = scratch.write(links, "passage-clusters")

    clustered = spots.join(links, "paragraph", "left").withColumn("cluster", F.coalesce("cluster", "paragraph"))
    # Written out, they meet their copies in a plain join, which splits a cluster with very many.
    originals = scratch.write(clustered.groupBy("cluster").agg(F.min(first).alias("first"), F.max(first).alias("last"))
                              .filter("first <> last").select("cluster", "first"), "first-copies")
    # What overlaps the first copy is no copy of it.
    apart = (F.col("doc") != F.col("first.doc")) | (F.col("start") >= F.col("first.end"))
    removed = (clustered.join(originals, "cluster").filter(apart)
               .groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
                                   F.array_sort(F.collect_set("first.doc")).alias("copied_from"))
               .withColumn("spans", _joined("spans")))
    return (whole.select("doc").distinct().join(removed, "doc", "left").select(
        F.col("doc").alias("doc_id"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("copied_from", F.array().cast("array<long>")).alias("copied_from"))
        .withColumn("n_repeated_chars", F.aggregate("spans", F.lit(0).cast("long"),
                                                    lambda n, s: n + s["end"] - s["start"])))
