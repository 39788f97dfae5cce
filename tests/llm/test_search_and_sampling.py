"""Vector search, conversation tries and importance resampling, against brute force on small rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from supplymart.llm import importance_sampling, prefix_trie, vector_search
from supplymart.session import ship_package


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def _best(queries, rows, k):
    """Scores in whole numbers of every query row against every other id."""
    scaled = lambda v: [math.floor(256 * x) for x in v]
    usable = lambda i, v: i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    found = []
    for i, v in queries:
        if usable(i, v):
            scores = [(-sum(a * b for a, b in zip(scaled(v), scaled(w))), j) for j, w in rows if usable(j, w) and j != i]
            found += [(i, r + 1, j, -s) for r, (s, j) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("block", [4_000_000, 40])
def test_matches_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)]) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(5)] + [rows[7], (None, rows[0][1]), (400, None), (401, []), (402, [1.0]),
             (403, [float("nan")] * 12), (404, [None, 1.0]), (405, [float("inf")]), (406, [3e7, -2e7])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, query string")
    queries = [r for r in rows if r[0] is not None and r[0] % 7 == 0]
    got = vector_search.top_matches(table.filter("vec_id % 7 = 0"), table.repartition(5), k=4)
    assert sorted(map(tuple, got.collect())) == _best(queries, rows, 4)


def test_no_vectors_have_no_matches(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_matches(empty, empty).collect() == []


def test_terms_that_cannot_matter_are_not_essential():
    """A row that only a small term would lift isn't looked up further, and the best rows stay exact."""
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(0, 60, (4000, 16)) * (1 + 9 * (np.arange(16) < 3)))
    best = vector_search.BestMatches(np.array([-1]), rows[:1], 5)
    for start in range(0, 4000, 500):
        best.add(np.arange(start, start + 500), rows[start:start + 500])
    scores = rows @ rows[0]
    assert best.scores[0].tolist() == sorted(scores, reverse=True)[:5]


def test_queue_spills_and_keeps_order():
    queue, rng = prefix_trie.SpillingQueue(limit=10), random.Random(2)
    items = [(rng.randrange(20), rng.randrange(5)) for _ in range(200)]
    for item in items:
        queue.push(item)
    assert list(queue.pop_until((9,))) == sorted(i for i in items if i[0] <= 9)
    queue.push((3, 3))
    assert list(queue.pop_until((99,))) == sorted([(3, 3)] + [i for i in items if i[0] > 9])


def _trie(rows):
    convs = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for c in sorted(convs):
        h = zlib.crc32(str(c).encode()) % 4
        path = tuple(convs.get(c - c % 20, [])[:h] + convs[c][h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = []
    for node, convs_here in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        children = sum(m[:-1] == node for m in members if m)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        out.append((convs_here[0], len(node), parent, len(convs_here), children, leaves, saved, digest))
    return sorted(out, key=str)


def test_ids_joined_in_several_texts_have_one_digest(monkeypatch):
    monkeypatch.setattr(prefix_trie, "JOINED", 3)
    names = [(1, 5, 5)] * 8 + [(1, 5, 6)]
    rows = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((*n, i) for i, n in enumerate(names)))], list("dabi"))
    joined = list(prefix_trie._join_ids(iter([rows.slice(0, 5), rows.slice(5)])))
    digests = [r for b in prefix_trie._digest_ids(iter(joined)) for r in b.to_pylist()]
    assert sum(map(len, joined)) == 4
    assert [d["ends_sha256"] for d in digests] == [hashlib.sha256(t).hexdigest() for t in (b"0,1,2,3,4,5,6,7", b"8")]


def test_trie_equals_brute_force(spark):
    rng = random.Random(4)
    # Made-up turns of few words, so that conversations share prefixes.
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["a", "a b", "b  a\nc", "", None]))
            for c in range(20, 90) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "user", "same") for c in range(100, 140) for t in range(2)]
    rows += [(141, None, "user", "first"), (141, 0, "user", "z"), (141, 0, "user", "y"), (141, 0, "user", "y"), (None, 0, "u", "x"),
             (165, 0, "user", "long " * 50_000), (5, 1, None, None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, depth string")
    got = prefix_trie.prefix_nodes(prefix_trie.shared_heads(turns.repartition(6)))
    assert sorted(map(tuple, got.collect()), key=str) == _trie(rows)
    assert prefix_trie.prefix_nodes(prefix_trie.shared_heads(turns.limit(0))).collect() == []


def _ngrams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


TEXTS = ["The cat, the CAT; the cat!", "Ünïcode ist ÜBERALL 12 x2", None, "", " .,- ", "w" * 100 + " " + "w" * 100 + " w",
         "one", " ".join(f"word{i % 700} and more" for i in range(3000)), "tab\tand\nline the cat", "the cat " * 40]


def test_weights_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, weight int")
    buckets = [Counter(zlib.crc32(f.encode()) % 10_000 for f in _ngrams(t)[1]) for t in TEXTS]
    counts = importance_sampling.bucket_counts(docs)
    assert dict(enumerate(counts.tolist())) == {b: sum(c[b] for c in buckets) for b in range(10_000)}
    gains = importance_sampling.bucket_gains(counts, importance_sampling.bucket_counts(docs.filter("doc_id = 0")))
    got = {r.doc_id: (r.n_words, r.n_features, r.weight) for r in importance_sampling.add_weights(docs, gains).collect()}
    for i, text in enumerate(TEXTS):
        words, ngrams = _ngrams(text)
        total = sum(int(gains[b]) * n for b, n in buckets[i].items())
        assert got[i] == (len(words), len(ngrams), total // len(ngrams) if ngrams else 0)
    assert gains[zlib.crc32(b"the cat") % 10_000] > gains[zlib.crc32(b"and more") % 10_000]


def test_texts_cut_between_words_lose_no_ngram(monkeypatch):
    monkeypatch.setattr(importance_sampling, "STRETCH", 50)
    found = [Counter() for _ in TEXTS]
    for stretch in filter(None, importance_sampling._stretches([t and t.encode() for t in TEXTS])):
        table, rows, _ = importance_sampling._ngrams(stretch)
        for row, bucket in zip(rows.tolist(), table.buckets[table.slots].tolist()):
            found[row][bucket] += 1
    assert found == [Counter(zlib.crc32(f.encode()) % 10_000 for f in _ngrams(t)[1]) for t in TEXTS]


def test_keys_are_those_of_the_hash_library():
    strings = [b"", b"a", b"abcd", b"abcdefgh", b"abcdefghijklmno", b"x" * 31, b"x" * 32, b"y" * 100]
    lengths = np.array([len(s) for s in strings])
    given = importance_sampling.Strings(b"".join(strings), np.cumsum(lengths) - lengths, lengths)
    assert given.keys().tolist() == [xxhash.xxh64_intdigest(s) for s in strings]
    assert given.crcs(np.arange(len(strings))).tolist() == [zlib.crc32(s) for s in strings]


def test_equal_keys_of_different_strings_get_slots_of_their_own(monkeypatch):
    monkeypatch.setattr(importance_sampling.Strings, "keys", lambda self: np.zeros(len(self.starts), np.uint64))
    data, n = b"aabbaacc" + b"z" * 40 + b"z" * 39 + b"y", 4
    starts, lengths = np.array([0, 2, 4, 6, 8, 48]), np.array([2] * n + [40, 40])
    table = importance_sampling.NgramTable(importance_sampling.Strings(data, starts, lengths))
    assert len(set(table.slots.tolist())) == 5 and table.slots[0] == table.slots[2]
    assert table.counts[table.slots].tolist() == [2, 1, 2, 1, 1, 1]


def test_draw_takes_the_highest_scores(spark):
    rows = [(i, 30 if i % 3 else 5, 100 * (i % 10)) for i in range(200)] + [(7, 30, 700), (None, 30, 9000)]
    got = importance_sampling.draw(spark.createDataFrame(rows, "doc_id long, n_words long, weight long")).collect()

    def score(i, weight):
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        return weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    assert all(r.score == (None if r.doc_id is None else score(r.doc_id, r.weight)) for r in got)
    able = sorted((-score(i, w), i) for i, n, w in rows if n >= 20 and i is not None)
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(able) // 4 + 1))
    assert [(-r.score, r.doc_id) for r in drawn] == able[:len(able) // 4]
    assert len(got) == len(rows)
    assert importance_sampling.draw(spark.createDataFrame([], "doc_id long, n_words long, weight long")).collect() == []
