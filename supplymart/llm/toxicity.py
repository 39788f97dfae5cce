"""Toxicity of whole texts by a small bidirectional recurrent network.

A word enters the network as numbers: how strongly the word itself, and its
character n-grams of each length, lean towards toxic or clean texts in the
training sample, and its size. A gated recurrent layer reads windows of words
in both directions, attention pools its states, and a text's score is that of
its most toxic window. Windows overlap by half and cover the whole text.

The network is trained in numpy, by one task, on a bounded sample of labelled
texts (``per_class`` of each class, chosen by a hash of the id). Only whole texts
carry labels, so each text teaches through its currently worst window. The
leanings that a training text sees are taken from the other folds, as they
would otherwise betray its own label.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplymart.llm.substrings import WordChars

WINDOW, STRIDE = 32, 16
HIDDEN = 8
NGRAMS = range(3, 9)
TABLE_BITS = 19
WINDOWS_AT_ONCE = 4096
BATCH_BYTES = 500_000
FOLDS = 4
# Texts that must share a feature before its leaning outweighs chance.
SMOOTHING = 3.0

_TRIMMED = " \t\r\n.,;:!?\"'()[]{}<>*_-#%$&|/\\…“”„«»"
_START, _ESCAPED = 0x02, 0x110001


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each text's first word (one more at the end), each word's number, the distinct words."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts.fill_null("").cast(pa.large_string())))
    coded = words.flatten().dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=_TRIMMED).to_pylist()
    return words.offsets.to_numpy() - words.offsets[0].as_py(), coded.indices.to_numpy(), plain


def _slots(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For whole words, then n-grams of each length: table slots, and the word of each."""
    text = WordChars([f"{w}\x03" for w in words], _START, _ESCAPED)
    found = chain([(_whole(text), np.arange(len(words)))], ((h, text.word[at]) for at, h in map(text.substrings, NGRAMS)))
    # One length at a time is held in full; slots and words fit 32 bits.
    return [(((h ^ np.uint64(i * 0x5851F42D4C957F2D % (1 << 64))) * np.uint64(0xD1342543DE82EF95)
              >> np.uint64(64 - TABLE_BITS)).astype(np.int32), w.astype(np.int32)) for i, (h, w) in enumerate(found)]


def _whole(text: WordChars) -> np.ndarray:
    """A hash of each whole word."""
    keys = text.chars * np.uint64(0x9E3779B97F4A7C15)
    place = np.arange(len(keys)) - text.starts[text.word]
    return np.add.reduceat((keys ^ (keys >> np.uint64(29))) * (2 * place.astype(np.uint64) + np.uint64(1)), text.starts)


def _inputs(slots: list[tuple[np.ndarray, np.ndarray]], leaning: np.ndarray, words: list[str]) -> np.ndarray:
    """Numbers that stand for each word, then a row of zeros for padding."""
    rows = np.zeros((len(words) + 1, 2 * len(slots) + 1), dtype=np.float32)
    for i, (slot, word) in enumerate(slots):
        if len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            values = leaning[slot]
            rows[word[first], 2 * i] = np.maximum.reduceat(values, first)
            rows[word[first], 2 * i + 1] = np.minimum.reduceat(values, first)
    rows[:-1, -1] = np.minimum([len(w) for w in words], 20)
    rows[:, -1] /= 10
    return rows


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and its text; a text has one window at least."""
    size = np.diff(bounds)
    n = np.maximum(1, -(-(size - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(size)), n)
    return bounds[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)), text


def _gather(unit: np.ndarray, bounds: np.ndarray, first: np.ndarray, text: np.ndarray, padding: int) -> np.ndarray:
    """The words of each window (a column each); past a text's end comes padding."""
    at = first + np.arange(WINDOW)[:, None]
    inside = at < bounds[text + 1]
    return np.where(inside, np.append(unit, padding)[np.minimum(at, len(unit))], padding)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Gated recurrent layer in two directions, attention pooling, one logit."""

    def __init__(self, inputs: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"attention": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in ("ahead", "back"):
            self.weights |= {f"{side}_in": draw(inputs, 3 * HIDDEN), f"{side}_bias": np.zeros(3 * HIDDEN, np.float32),
                             f"{side}_state": draw(HIDDEN, 3 * HIDDEN)}

    def project(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates, the same wherever it stands."""
        return {s: rows @ self.weights[f"{s}_in"] + self.weights[f"{s}_bias"] for s in ("ahead", "back")}

    def forward(self, words: np.ndarray, projected: dict[str, np.ndarray], padding: int, keep: bool = False):
        """Logits of windows; with ``keep`` also what the backward pass needs."""
        real = (words != padding).astype(np.float32)[:, :, None]
        states = np.empty((*words.shape, 2 * HIDDEN), np.float32)
        steps = {"ahead": [], "back": []}
        for side, order in (("ahead", range(WINDOW)), ("back", range(WINDOW - 1, -1, -1))):
            own = slice(0, HIDDEN) if side == "ahead" else slice(HIDDEN, None)
            recurrent, h = self.weights[f"{side}_state"], np.zeros((words.shape[1], HIDDEN), np.float32)
            for t in order:
                given, said = projected[side][words[t]], h @ recurrent
                gates = _sigmoid(given[:, :2 * HIDDEN] + said[:, :2 * HIDDEN])
                reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(given[:, 2 * HIDDEN:] + reset * said[:, 2 * HIDDEN:])
                step = real[t] * (1 - update)
                if keep:
                    steps[side].append((t, h, reset, update, new, said[:, 2 * HIDDEN:]))
                h = h + step * (new - h)
                states[t, :, own] = h
        scores = np.where(real[:, :, 0] > 0, states @ self.weights["attention"], -1e9)
        shares = np.exp(scores - scores.max(axis=0))
        shares /= shares.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", shares, states)
        logits = pooled @ self.weights["out"] + self.weights["bias"]
        return (logits, (real, states, steps, shares, pooled)) if keep else logits

    def gradients(self, words: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over windows, by backpropagation through time."""
        used, words = np.unique(np.append(words, len(rows) - 1), return_inverse=True)  # padding stays last
        rows, words = rows[used], words[:-1].reshape(WINDOW, -1)
        logits, (real, states, steps, shares, pooled) = self.forward(words, self.project(rows), len(rows) - 1, True)
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.weights["out"]
        by_share = np.einsum("bh,tbh->tb", to_pooled, states)
        by_score = shares * (by_share - (shares * by_share).sum(axis=0))
        grads["attention"] = np.einsum("tb,tbh->h", by_score, states)
        to_states = shares[:, :, None] * to_pooled + by_score[:, :, None] * self.weights["attention"]
        for side in ("ahead", "back"):
            own = slice(0, HIDDEN) if side == "ahead" else slice(HIDDEN, None)
            recurrent = self.weights[f"{side}_state"]
            into, state = np.zeros((rows.shape[1], 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
            bias, carried = np.zeros(3 * HIDDEN, np.float32), 0
            for t, before, reset, update, new, said in reversed(steps[side]):
                to_h = to_states[t][:, own] + carried
                to_new = to_h * real[t] * (1 - update) * (1 - new * new)
                to_update = -to_h * real[t] * (new - before) * update * (1 - update)
                to_reset = to_new * said * reset * (1 - reset)
                to_given = np.hstack([to_reset, to_update, to_new])
                to_said = np.hstack([to_reset, to_update, to_new * reset])
                carried = to_h * (1 - real[t] * (1 - update)) + to_said @ recurrent.T
                into += rows[words[t]].T @ to_given
                bias += to_given.sum(axis=0)
                state += before.T @ to_said
            grads |= {f"{side}_in": into, f"{side}_bias": bias, f"{side}_state": state}
        return grads


class ToxicityModel:
    """The leanings' table and the network; ``None`` where a class had no examples."""

    def __init__(self, leaning: np.ndarray, network: Network | None):
        self.leaning, self.network = leaning, network

    def _logits(self, unit, bounds, first, text, rows) -> np.ndarray:
        projected, out = self.network.project(rows), np.empty(len(first), np.float32)
        for a in range(0, len(first), WINDOWS_AT_ONCE):
            part = slice(a, a + WINDOWS_AT_ONCE)
            words = _gather(unit, bounds, first[part], text[part], len(rows) - 1)
            out[part] = self.network.forward(words, projected, len(rows) - 1)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text, between 0 and 1."""
        if self.network is None or not len(texts):
            return np.zeros(len(texts))
        bounds, unit, words = _split(texts)
        first, text = _windows(bounds)
        logits = self._logits(unit, bounds, first, text, _inputs(_slots(words), self.leaning, words))
        return _sigmoid(np.maximum.reduceat(logits, np.flatnonzero(np.diff(text, prepend=-1))).astype(float))


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each begin up to its end, end to end."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)


def _leaning(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Smoothed log-odds of a feature's presence in toxic against clean texts."""
    expected = SMOOTHING * sizes[:, None] / sizes.mean()
    rates = (counts + expected) / (sizes[:, None] + 1)
    return np.log(rates[1] / rates[0]).astype(np.float32)


def train(texts: list[str | None], labels: list[int], rounds: int = 3, epochs: int = 5, seed: int = 7) -> ToxicityModel:
    """Fit on whole labelled texts. Without an example of both classes every score is 0."""
    labels = np.asarray(labels)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), None)
    bounds, unit, words = _split(pa.array(texts, pa.string()))
    slots = _slots(words)
    # Where each word's n-grams of one length begin and end; they lie in the order of the words.
    reach = [np.searchsorted(w, np.arange(len(words) + 1)) for _, w in slots]
    fold = np.random.default_rng(seed).permutation(len(labels)) % FOLDS
    counts, sizes = np.zeros((FOLDS, 2, 1 << TABLE_BITS), np.int32), np.zeros((FOLDS, 2))
    for i, label in enumerate(labels):
        own = np.unique(unit[bounds[i]:bounds[i + 1]])
        present = [slot[_ranges(at[own], at[own + 1])] for (slot, _), at in zip(slots, reach)]
        counts[fold[i], label][np.unique(np.concatenate(present))] += 1
        sizes[fold[i], label] += 1

    first, text = _windows(bounds)
    rows = [_inputs(slots, _leaning(counts.sum(0) - counts[k], sizes.sum(0) - sizes[k]), words) for k in range(FOLDS)]
    network = Network(rows[0].shape[1], seed)
    model = ToxicityModel(_leaning(counts.sum(0), sizes.sum(0)), network)
    rng, steps = np.random.default_rng(seed), 0
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    of_fold = [np.flatnonzero(fold[text] == k) for k in range(FOLDS)]
    for turn in range(rounds):
        logits = np.empty(len(first), np.float32)
        for k, at in enumerate(of_fold):
            if turn:
                logits[at] = model._logits(unit, bounds, first[at], text[at], rows[k])
            else:  # before any training the strongest word decides
                padded = _gather(unit, bounds, first[at], text[at], len(words))
                logits[at] = rows[k][:, 2:-1:2].max(axis=1)[padded].max(axis=0)
        worst = np.lexsort((-logits, text))[np.flatnonzero(np.diff(text, prepend=-1))]
        for _ in range(epochs):
            for k in rng.permutation(FOLDS):
                own = rng.permutation(np.flatnonzero(fold == k))
                for part in np.array_split(own, max(1, len(own) // 64)):
                    if not len(part):
                        continue
                    at, steps = worst[part], steps + 1
                    grads = network.gradients(_gather(unit, bounds, first[at], text[at], len(words)), rows[k],
                                              labels[part].astype(np.float32))
                    for name, g in grads.items():  # Adam
                        mean[name] = 0.9 * mean[name] + 0.1 * g
                        square[name] = 0.99 * square[name] + 0.01 * g * g
                        network.weights[name] -= (0.01 * (mean[name] / (1 - 0.9 ** steps)) / (
                            np.sqrt(square[name] / (1 - 0.99 ** steps)) + 1e-6)).astype(np.float32)
    return model


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and as many clean documents, none held out.

    An id with several labels counts as toxic if one of them says so; null ids
    and labels are left out. Documents that repeat an id may all take part.
    Only the model reaches the driver: training takes many times its memory.
    """
    def learn(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return pa.table({"model": [pickle.dumps(train(sample["text"].to_pylist(), sample["toxic"].to_pylist()))]})

    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    # At most 2 * per_class ids, so the broadcast is bounded; so is what the task gets.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    trained = sample.groupBy().applyInArrow(learn, "model binary").first()
    return pickle.loads(trained["model"]) if trained else train([], [])


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up) to every row.

    Null and empty texts are scored as one empty window. Columns of the input
    with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0))
            parts = [shared.value.score(texts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if a < b]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return docs.withColumn("score", score(text)).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
