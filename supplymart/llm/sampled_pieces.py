"""Sampled segmentations of texts into SentencePiece ids, and exact decoding.

Every word has a lattice of the vocabulary pieces that spell it. A forward pass
sums the weight of all ways to reach each position; a backward pass then draws
one path, each piece with its exact share of that weight. The random numbers
are a hash of the row's key, the word's place and the step, so a row gets the
same segmentation on any cluster, in any batch and after any retry, while two
places of one word may be cut differently.

Pieces never cross a space, so words are independent and the forward pass runs
once per distinct word of a batch, for all of them together in numpy. Characters
outside the vocabulary are spelled as bytes, also a literal U+2581 (the mark
that stands for a space inside pieces), so decoding restores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.llm.substrings import code_points

SPACE_MARK = 0x2581
# Stands for a literal U+2581 of the text; no text can hold this number.
LITERAL_MARK = 0x110001

# Characters worked on at once; longer texts are worked on alone.
BATCH_CHARS = 300_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _longer(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Hashes of strings that go on with one more character each."""
    mixed = (hashes + chars + np.uint64(1)) * _BASE
    return mixed ^ (mixed >> np.uint64(32))


def _hashes(strings: list[str]) -> np.ndarray:
    """Hashes of strings of one length."""
    hashes = np.zeros(len(strings), np.uint64)
    for chars in code_points("".join(strings)).reshape(len(strings), -1).T:
        hashes = _longer(hashes, chars.astype(np.uint64))
    return hashes


def _uniform(seed: np.ndarray, place: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) that depend on nothing but the arguments (SplitMix64)."""
    x = seed + place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step * 0xD1342543DE82EF95 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53


class _Lattice(NamedTuple):
    """Ways to spell some words. The node before word w is w; behind character c of all, numbered
    first by their place in their word and then by the word, lies node ``len(words) + c``."""

    edges: np.ndarray  # first edge into the node behind each character; a node's edges lie together
    share: np.ndarray  # of each edge: its chance among those into the same node
    begin: np.ndarray  # of each edge: the node it comes from
    piece: np.ndarray  # of each edge: a piece id, or -1 - c for a character c spelled as bytes
    last: np.ndarray  # of each word: its last node


class _Beginnings:
    """Pieces of one length and beginnings of longer ones, found by hash."""

    def __init__(self, known: dict[str, tuple[int, float, bool]]):
        hashes = _hashes(list(known))
        order = np.argsort(hashes)
        self.ids, self.weights, self.longer = (np.array(x)[order] for x in zip(*known.values()))
        # No hash lies behind the last one, and few share their leading bits.
        self._hashes = np.append(hashes[order], np.uint64(2 ** 64 - 1))
        bits = len(known).bit_length() + 3
        self._shift = np.uint64(64 - bits)
        self._first = np.searchsorted(hashes[order], np.arange(1 << bits, dtype=np.uint64) << self._shift)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are known, and the number of each of those."""
        slot = self._first[hashes >> self._shift]
        known = self._hashes[slot]
        behind = np.flatnonzero(known < hashes)
        while len(behind):
            slot[behind] += 1
            known[behind] = self._hashes[slot[behind]]
            behind = behind[known[behind] < hashes[behind]]
        found = np.flatnonzero(known == hashes)
        return found, np.minimum(slot[found], len(self.ids) - 1)


class PieceSampler:
    """The pieces of one SentencePiece model, with weights for sampling.

    BPE models score a piece by its rank; following Zipf's law a piece of rank
    r weighs ``(r + 1) ** -alpha``. A small ``alpha`` gives more varied cuts.
    """

    def __init__(self, path: str, alpha: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._bytes, spelled = [0] * 256, []
        by_length: dict[int, dict] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
                continue
            spelled.append(piece.replace("▁", " ").encode())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or "▁" in piece[1:]):
                # Known at each length: the pieces, and the beginnings of longer ones (-1 until a piece is found).
                for n in range(1, len(piece)):
                    known = by_length.setdefault(n, {})
                    known[piece[:n]] = (*known.get(piece[:n], (-1, 0.0))[:2], True)
                known = by_length.setdefault(len(piece), {})
                known[piece] = (i, -alpha * np.log1p(-model.get_score(i)), known.get(piece, (0, 0, False))[2])
        self._spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self._spelled_size = np.array([len(x) for x in spelled])
        self._spelled_at = np.cumsum(self._spelled_size) - self._spelled_size
        self._unknown_weight = -4 * alpha * np.log1p(model.get_piece_size())
        self._tables = [_Beginnings(known) for _, known in sorted(by_length.items())]

    def _lattice(self, words: pa.Array) -> _Lattice:
        """The lattices of all words, longest first, with the chance of each edge to be the last of a path to its end."""
        lengths = pc.utf8_length(words).to_numpy() + 1  # with the mark in front
        n, size = len(words), int(lengths.sum())
        # Words that have a character at each place, and the number of that place's first one.
        width = np.append(np.searchsorted(-lengths, -np.arange(lengths[0])), 0)
        level = np.cumsum(width) - width
        place = np.arange(size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at = level[place] + np.repeat(np.arange(n), lengths)
        said = pc.binary_join(pa.ListArray.from_arrays([0, n], words), pa.scalar("", words.type))[0].as_py()
        said = code_points(said).astype(np.uint64)
        said[said == SPACE_MARK] = LITERAL_MARK
        chars = np.full(size, SPACE_MARK, np.uint64)
        chars[at[place > 0]] = said
        place = np.repeat(np.arange(len(level)), width)
        before = np.arange(size) + n - np.append(n, width)[place]
        after = np.arange(size) + width[place]
        after[after - level[place + 1] >= width[place + 1]] = -1

        begin, end, piece, weight = [], [], [], []
        single = np.zeros(size, dtype=bool)
        first = last = np.arange(size)
        hashes = _longer(np.zeros(1, np.uint64), chars)
        for table in self._tables:
            found, slot = table.find(hashes)
            whole = np.flatnonzero(table.ids[slot] >= 0)
            known = slot[whole]
            begin.append(before[first[found[whole]]]), end.append(last[found[whole]])
            piece.append(table.ids[known]), weight.append(table.weights[known])
            if len(begin) == 1:
                single[end[0]] = True
            found = found[table.longer[slot]]  # only there can a longer piece begin
            following = after[last[found]]
            inside = following >= 0
            found, last = found[inside], following[inside]
            first, hashes = first[found], _longer(hashes[found], chars[last])
        spelled = np.flatnonzero(~single)  # as bytes: a negative number stands for the character
        begin.append(before[spelled]), end.append(spelled), piece.append(-1 - chars[spelled].astype(np.int64))
        weight.append(np.full(len(spelled), self._unknown_weight))
        end = np.concatenate(end)
        order = np.argsort(end, kind="stable")
        begin, piece, share = (np.concatenate(x)[order] for x in (begin, piece, weight))
        incoming = np.bincount(end, minlength=size)
        edges = np.concatenate([[0], np.cumsum(incoming)])

        # Nodes of one place lie together, and so do their edges; each node has one at least.
        total = np.zeros(n + size)
        for a, b in zip(level[:-1].tolist(), level[1:].tolist()):
            own, into, starts = slice(edges[a], edges[b]), incoming[a:b], edges[a:b] - edges[a]
            paths = total[begin[own]] + share[own]
            most = np.maximum.reduceat(paths, starts)
            paths = np.exp(paths - np.repeat(most, into))
            summed = np.add.reduceat(paths, starts)
            share[own] = paths / np.repeat(summed, into)
            total[n + a:n + b] = most + np.log(summed)
        return _Lattice(edges, share, begin, piece, n + level[lengths - 1] + np.arange(n))

    def encode(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Sampled piece ids of each text, as a list array; a null text gives null."""
        cut = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), " ")
        offsets = cut.offsets.to_numpy()
        coded = cut.flatten().dictionary_encode()
        order = np.argsort(-pc.utf8_length(coded.dictionary).to_numpy(), kind="stable")
        lattice = self._lattice(coded.dictionary.take(pa.array(order)))
        unit = np.argsort(order)[coded.indices.to_numpy()]
        n = np.diff(offsets)
        seed = np.repeat(seeds.view(np.uint64), n)
        place = (np.arange(len(unit)) - np.repeat(offsets[:-1] - offsets[0], n)).astype(np.uint64)

        node, live = lattice.last[unit] - len(order), np.arange(len(unit))
        count, drawn = np.zeros(len(unit), dtype=np.int64), []
        while len(live):
            edge, end = lattice.edges[node], lattice.edges[node + 1] - 1
            rest = _uniform(seed[live], place[live], len(drawn)) - lattice.share[edge]
            moving = np.flatnonzero((rest >= 0) & (edge < end))
            while len(moving):
                edge[moving] += 1
                rest[moving] -= lattice.share[edge[moving]]
                moving = moving[(rest[moving] >= 0) & (edge[moving] < end[moving])]
            drawn.append((live, lattice.piece[edge]))
            count[live] += 1
            node = lattice.begin[edge] - len(order)
            going = node >= 0
            live, node = live[going], node[going]
        ends = np.cumsum(count)
        out = np.empty(ends[-1] if len(ends) else 0, dtype=np.int64)
        for step, (at, ids) in enumerate(drawn):
            out[ends[at] - 1 - step] = ids
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n)])]
        out, bounds = self._spell(out, bounds)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(out, pa.int32()),
                                        mask=texts.is_null())

    def _spell(self, out: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that stand as negative numbers by their bytes' pieces."""
        at = np.flatnonzero(out < 0)
        if not len(at):
            return out, bounds
        chars, which = np.unique(-1 - out[at], return_inverse=True)
        ids = [[self._bytes[b] for b in chr(SPACE_MARK if c == LITERAL_MARK else c).encode()] for c in chars.tolist()]
        sizes = np.ones(len(out), dtype=np.int64)
        sizes[at] = np.array([len(x) for x in ids])[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        spelled = np.repeat(out, sizes)
        for k in range(4):
            longer = np.array([len(x) > k for x in ids])[which]
            spelled[ends[at[longer]] + k] = np.array([x[min(k, len(x) - 1)] for x in ids])[which[longer]]
        return spelled, ends[bounds]

    def decode(self, pieces: pa.Array) -> pa.Array:
        """The texts that lists of piece ids spell."""
        offsets = pieces.offsets.to_numpy().astype(np.int64)
        ids = pieces.values.to_numpy()[offsets[0]:offsets[-1]]
        offsets -= offsets[0]
        begin, size = self._spelled_at[ids], self._spelled_size[ids]
        first = offsets[:-1][np.diff(offsets) > 0]  # every text begins with a space that isn't its own
        begin[first] += 1
        size[first] -= 1
        ends = np.concatenate([[0], np.cumsum(size)])
        spelled = self._spelled[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        texts = pa.LargeStringArray.from_buffers(len(pieces), pa.py_buffer(ends[offsets]), pa.py_buffer(spelled))
        return pc.if_else(pieces.is_valid(), texts, None)


@lru_cache(maxsize=2)
def _sampler(path: str, alpha: float) -> PieceSampler:
    return PieceSampler(path, alpha)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about BATCH_CHARS bytes, one row at least."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BATCH_CHARS, side="right")))
        yield start, end
        start = end


def sample_pieces(text: Column, key: Column, model_path: str, alpha: float = 0.5) -> Column:
    """Piece ids of each text, drawn with ``key`` (a long) as the seed."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sampler = _sampler(model_path, alpha)
        for texts, keys in batches:
            keys = keys.to_numpy(zero_copy_only=False)
            parts = [sampler.encode(texts[a:b], keys[a:b]) for a, b in _slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
            del parts
            pa.default_memory_pool().release_unused()

    return encode(text, key)


def decode_pieces(pieces: Column, model_path: str) -> Column:
    """The text that the piece ids spell; null for null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler = _sampler(model_path, 0.5)
        for pieces in batches:
            ends = pieces.offsets.to_numpy()[1:]
            cuts = np.flatnonzero(np.diff(ends // (BATCH_CHARS // 4), prepend=0)).tolist()
            parts = [sampler.decode(pieces[a:b]).cast(pa.string())
                     for a, b in zip([0, *cuts], [*cuts, len(pieces)]) if a < b]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(pieces)


def encode_documents(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text",
                     alpha: float = 0.5) -> DataFrame:
    """Add ``pieces`` (sampled ids) and ``n_pieces`` to every row.

    A null text gives null pieces, an empty one the lone space mark. Rows with
    equal key and text get equal pieces; a null key is a key like any other.
    Columns of the input with these names are replaced.
    """
    seed = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")))
    return (docs.withColumn("pieces", sample_pieces(F.col(text), seed, model_path, alpha))
            .withColumn("n_pieces", F.size("pieces").cast("long")))
