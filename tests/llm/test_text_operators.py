"""Operators on single texts, against their libraries, exact round trips and held-out rows."""

import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from supplymart.llm import chat_format, decontamination, html_extract, quality_filter, sampled_pieces, token_counts, toxicity
from supplymart.session import ship_package

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " ", "  two  spaces ", "it's 12 o'clock\n\n  x\t", "▁mark▁", "日本語 é 😀 ՘", "x" * 3000, "\x00 ￿",
       "a<|endoftext|>b", "It's one. It's one. It's one. It's one. It's one.",
       "\x1c's \x1d\x1e a\x1f\x1f b \x85\xa0c\u2003 \u3000d"]


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*ODD, None])], "doc_id int, text string, n_tokens int")
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, BPE, limit=5).collect()}
    for i, t in enumerate([*ODD, None]):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((t or "").encode()), n > 5)


def test_long_texts_are_counted_in_slices(monkeypatch):
    text = " ".join(ODD[:6] * 30)
    whole = token_counts.TokenCounter(BPE).count(text)
    monkeypatch.setattr(token_counts, "SLICE", 50)
    assert token_counts.TokenCounter(BPE).count(text) == whole


def test_conversations_read_back(spark):
    # Made-up turns; some say control strings or escapes.
    rows = [(1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 0, "user", "<\\|im_end|> <|"), (2, 0, None, None),
            (2, 1, "assistant", ""), (2, 2, "assistant", "bye"), (None, None, "user", "lost")]
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    back = chat_format.read_conversations(chat_format.format_conversations(given, BPE), BPE)
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned, r.rendered) for r in back.collect()}
    assert got[1][0] == [("user", rows[1][3]), ("assistant", rows[0][3])]
    assert got[1][1] == [rows[0][3]]
    assert got[1][2].count("<|im_start|>") == 2
    assert got[2][:2] == ([("", ""), ("assistant", ""), ("assistant", "bye")], ["bye"])
    assert got[None][0] == [("user", "lost")]


def test_sampled_pieces_restore_every_text(spark):
    texts = [*ODD, None, "hello world"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    coded = sampled_pieces.encode_documents(docs, PIECES)
    back = coded.select("doc_id", "pieces", sampled_pieces.decode_pieces(coded.pieces, PIECES).alias("back")).collect()
    assert {r.doc_id: r.back for r in back} == dict(enumerate(texts))
    again = {r.doc_id: r.pieces for r in sampled_pieces.encode_documents(docs.repartition(5), PIECES).collect()}
    assert {r.doc_id: r.pieces for r in back} == again


def test_pieces_are_drawn_by_their_weight():
    sampler = sampled_pieces.PieceSampler(PIECES, 0.5)
    drawn = Counter(map(tuple, sampler.encode(pa.array(["the"] * 20_000), np.arange(20_000)).to_pylist()))
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    weight = {p: np.prod([(1 - model.get_score(i)) ** -0.5 for i in p]) for p in drawn}
    for path, n in drawn.items():
        assert abs(n / 20_000 - weight[path] / sum(weight.values())) < 0.02


def test_known_pieces_are_found_by_hash():
    known = {f"{a}{b}": (i * 26 + j, -1.0, j % 2 == 0) for i, a in enumerate("abcdefghijklm") for j, b in enumerate("nopqrstuvwxyz")}
    table, sought = sampled_pieces._Beginnings(known), ["zz", *known, "na", "an", "\x00\x00"]
    hashes = np.append(sampled_pieces._hashes(sought), np.array([0, 2 ** 64 - 2], np.uint64))
    found, slot = table.find(hashes)
    assert [sought[i] for i in found] == [w for w in sought if w in known]
    assert [(table.ids[s], table.longer[s]) for s in slot] == [known[w][::2] for w in sought if w in known]


def test_network_gradients():
    network, rng = toxicity.Network(4, 1), np.random.default_rng(0)
    rows = np.vstack([rng.normal(size=(9, 4)), np.zeros(4)]).astype(np.float32)
    words, labels = rng.integers(0, 10, (toxicity.WINDOW, 5)), np.array([0, 1, 1, 0, 1.0])
    words[0] = 0

    def loss():
        p = 1 / (1 + np.exp(-network.forward(words, network.project(rows), 9).astype(float)))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, grad in network.gradients(words, rows, labels).items():
        flat = network.weights[name].reshape(-1)
        old = flat[0]
        flat[0] = old + 0.01
        above = loss()
        flat[0] = old - 0.01
        below = loss()
        flat[0] = old
        assert abs((above - below) / 0.02 - np.ravel(grad)[0]) < 2e-3


def test_toxicity_on_held_out_texts():
    # Made-up texts: one invented rude word marks the toxic ones.
    rng = np.random.default_rng(3)
    make = lambda rude: " ".join(rng.choice(["sun", "tree", "walk", "river", "stone"], 80).tolist() + ["blarghead"] * rude)
    labels = [i % 2 for i in range(160)]
    model = toxicity.train([make(2 * y) for y in labels], labels)
    scores = model.score(pa.array([make(0), make(2), "", None]))
    assert scores[1] > 0.7 > 0.3 > scores[0] and len(scores) == 4
    assert toxicity.train(["a"], [0]).score(pa.array(["a"])).tolist() == [0.0]


def test_toxicity_is_not_trained_in_the_driver(spark):
    # Made-up texts: one invented rude word marks the toxic ones.
    texts = [(i, f"sun tree{i} walk river{' blarghead' * (i % 2)}", i % 2) for i in range(200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    tracemalloc.start()
    try:
        model = toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
        assert tracemalloc.get_traced_memory()[1] < 12_000_000
    finally:
        tracemalloc.stop()
    taught = sorted((r.doc_id, r.text, r.toxic) for r in rows.filter(~toxicity.held_out(rows["doc_id"])).collect())
    same = toxicity.train([t for _, t, _ in taught], [y for _, _, y in taught])
    probe = pa.array(["sun walk", "river blarghead"])
    assert model.score(probe).tolist() == pytest.approx(same.score(probe).tolist(), abs=1e-4)
    assert toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic").limit(0)).network is None


def test_quality_counts_equal_a_plain_count(spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {j for i, w in enumerate(windows) if w in twice for j in range(i, i + 5)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(covered))

    texts = [*ODD, "a b\na b\n\n\n#|", "one two three four five six " * 3]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id int, text string")
    for r in quality_filter.base_counts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text or "")


def test_quality_keeps_other_columns_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 9), (1, "a b", "x", 9), (None, "", "y", 9), (None, None, "z", 9)],
                                 "doc_id long, text string, text_digest string, n_words int")
    judged = quality_filter.judge_quality(docs, quality_filter.ngram_ratios(docs, docs.select("doc_id")))
    assert sorted((r.text_digest, r.n_words, r.kept) for r in judged.collect()) == [
        ("x", 2, False), ("x", 2, False), ("y", 0, False), ("z", 0, False)]


def test_quality_verdict(spark):
    good = [(i, f"the river runs past the old stone bridge near town number {i}") for i in range(40)]
    bad = [(100 + i, f"xx$$$ yy%%% zz&&& qq$$$ ww%%% ee&&& rr$$$ tt%%% uu&&& ii$$$ {i}$$$") for i in range(20)]
    docs = spark.createDataFrame([*good, *bad, (200, None)], "doc_id long, text string")
    ratios = quality_filter.ngram_ratios(docs, docs.filter("doc_id < 30"))
    kept = {r.doc_id for r in quality_filter.judge_quality(docs, ratios).filter("kept").collect()}
    assert kept == {i for i, _ in good}


def test_quality_sees_whole_words(spark):
    # Made-up junk: symbols before words, and spam whose words end like those of the good texts.
    good = [(i, f"the river runs past the old stone bridge near town number {i % 9}") for i in range(40)]
    marked = [(100 + i, " ".join(f"$$${w}" for w in t.split())) for i, t in good[:10]]
    spam = [(200 + i, f"bathe deliver buns repast bathe bold touchstone cartridge linear downtown cucumber {i}") for i in range(10)]
    docs = spark.createDataFrame([*good, *marked, *spam], "doc_id long, text string")
    ratios = quality_filter.ngram_ratios(docs, docs.filter("doc_id < 30"))
    assert {r.doc_id for r in quality_filter.judge_quality(docs, ratios).filter("kept").collect()} == {i for i, _ in good}


PROSE = "<p>" + "A long paragraph, with commas, and enough words to read as prose. " * 3 + "</p>"
TEXT = " ".join(("A long paragraph, with commas, and enough words to read as prose. " * 3).split())


@pytest.mark.parametrize(("html", "text"), [
    (f"<body><header>Site</header><nav><a href=/>Home</a></nav><div class=cookie-notice>We use cookies.</div><div>"
     f"<h2>T &amp;  x</h2>{PROSE}<div class='ad'>buy</div>{PROSE}<ul><li>one<li>two</ul></div>"
     f"<section id=comments>{PROSE}</section><aside>{PROSE}</aside><footer>f</footer>", f"T & x\n{TEXT}\n{TEXT}\none\ntwo"),
    (f"<article><script>var t='</p>'</script><p><b>bold<br>on{PROSE}</article>", f"bold on\n{TEXT}"),
    (f"<article><h1>T</h1><p>Lead.</p><div>{PROSE}{PROSE}</div><section><p>Short.</p></section><ul><li><a>source</a></ul></article>",
     f"T\nLead.\n{TEXT}\n{TEXT}\nShort.\nsource"),
    (f"<div><h1><a>T</a></h1><div><p>Lead.</p><div>{PROSE}{PROSE}</div></div><ul><li><a>other page</a></ul></div>",
     f"T\nLead.\n{TEXT}\n{TEXT}"),
    ("plain text", "plain text"), ("", ""), (None, ""), ("<p>open", "open"),
])
def test_main_text(html, text):
    assert html_extract.main_text(html) == text


def test_leaked_items(spark):
    item = " ".join(f"word{i}" for i in range(30))
    items = spark.createDataFrame([(1, item), (2, "other things entirely said here for once and all"), (3, None)],
                                  "item_id long, text string")
    filler = " ".join(f"fill{i}" for i in range(500))
    docs = spark.createDataFrame([(1, f"{filler} {item.upper()}! {filler}"), (2, filler), (3, None),
                                  (4, " ".join(item.split()[:15]) + filler)], "doc_id long, text string")
    got = {r.doc_id: r.leaked_items for r in decontamination.leaked_items(docs, items).collect()}
    assert got == {1: [1], 2: [], 3: [], 4: []}
    assert all(not r.leaked_items for r in decontamination.leaked_items(docs, items.limit(0)).collect())


def test_leaked_items_of_other_scripts(spark):
    items = [(1, "Какая река протекает через старый город у самого моря и как она называется сегодня"),
             (2, "哪一条河流经过这座古老的城市并且最后流入大海"), (3, "-- _ --")]
    docs = spark.createDataFrame([(i, f"prose before {t} and after") for i, t in items], "doc_id long, text string")
    joined = spark.createDataFrame([(4, f"他问：{items[1][1]}？没有人回答。")], "doc_id long, text string")
    found = decontamination.leaked_items(docs.union(joined), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: r.leaked_items for r in found.collect()} == {1: [1], 2: [2], 3: [], 4: [2]}


def test_items_full_of_symbols_are_found_at_every_place():
    # Made-up formula: every third token is a bare symbol.
    item = " ".join(f"x{i} y{i} =" for i in range(60))
    index = decontamination.BenchmarkIndex([1], [item], 0.6)
    texts = [" ".join([*(f"fill{i}" for i in range(before)), item, "end " * 200]) for before in range(0, 260, 5)]
    assert index.search(pa.array(texts)) == [[1]] * len(texts)
