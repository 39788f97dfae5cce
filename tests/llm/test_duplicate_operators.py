"""Operators that compare documents, against brute force on small rows."""

import random
import re

import pyarrow as pa
import pytest

from supplymart.llm import line_dedup, ngram_join, paragraph_dedup
from supplymart.session import ship_package

LONG = "x" * 60


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def test_later_copies_of_line_runs_go(spark):
    run = [c * 20 for c in "abc"]
    texts = {1: f"{LONG}\nab", 2: f"q\n {LONG} \n\nz", 3: "\n".join(run) + "\nnew", 4: "\n".join(["pre", *run, "end"]),
             5: None, 6: "", 7: "short\nshort", 8: f"{LONG}\n{LONG}", 9: "\n".join(run[:2])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == texts | {2: "q\n\nz", 4: "pre\nend", 8: ""}
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_line_dedup_keeps_columns_with_any_name(spark):
    line = "a line of text that is long enough to be a run of its own"
    docs = spark.createDataFrame([(1, "p", line, 5, 7), (2, "q", f"{line}\nnew", 6, 8), (3, "r", None, 6, 8)],
                                 "doc_id long, _id string, text string, removed int, n_removed_lines int")
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "p", line, 5, 0), (2, "q", "new", 6, 1), (3, "r", None, 6, 0)]


def test_short_lines_that_several_documents_hold_go(spark):
    texts = {1: "All rights reserved.\none\n}\n}\n}", 2: "two\nAll rights reserved.\n}\n}\n}", 3: "Home\nNews\nAbout us\nthree",
             4: "Home\nNews\nAbout us\nfour", 5: "la la la\nfive\nla la la", 6: "版权所有不得转载\n六", 7: "七\n版权所有不得转载"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == texts | {2: "two\n}\n}\n}", 4: "four", 7: "七"}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 8, 40, 150]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    texts += ["", None, "  ", "Same Words", "same words"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")

    sets = []
    for t in texts:
        words = re.findall(r"\S+", (t or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_components(docs, size, percent).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def test_a_common_key_is_merged_before_the_shuffle(spark):
    rows = [(i, [7, 100 + i, 200 + i // 2]) for i in range(50)] + [(60, [300]), (61, [300, 300]), (61, [300]), (62, [301]), (63, [])]
    batch = pa.RecordBatch.from_pylist([{"id": i, "keys": k} for i, k in rows])
    merged = pa.Table.from_batches(ngram_join._merged_keys(iter([batch]))).to_pylist()
    assert [r["id"] for r in merged if r["key"] == 7] == [0]
    keyed = spark.createDataFrame(rows, "id long, keys array<long>")
    got = sorted(map(tuple, ngram_join.key_families(keyed).collect()))
    assert got == [*((i, 0) for i in range(50)), (60, 60), (61, 60)]


def test_a_task_needs_one_python_worker(spark, monkeypatch):
    plans, write = [], ngram_join.Scratch.write

    def noted(self, df, *label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df, *label)

    monkeypatch.setattr(ngram_join.Scratch, "write", noted)
    docs = spark.createDataFrame([(1, "one text of six words here"), (2, "One text of six words here")], "doc_id long, text string")
    assert {r.component_id for r in ngram_join.link_components(docs).collect()} == {1}
    functions = [len(re.findall(r"(?:ArrowEvalPython|MapInArrow) ", p)) for p in plans]
    assert max(functions) == 1 and sum(functions) >= 2


def test_large_families_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", 100)
    base = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(9)], "doc_id long, text string")
    assert {r.component_id for r in ngram_join.link_components(docs).collect()} == {0}


def test_repeated_passages(spark):
    passage = " ".join(f"p{i}" for i in range(30)) + "."
    own = lambda k: " ".join(f"o{k}x{i}" for i in range(20)) + "."
    docs = spark.createDataFrame(
        [(1, f"{own(1)} {passage}\n{own(2)}"), (2, f"{own(3)}\n{own(4)} {passage.replace('p29', 'q')} {own(5)}"), (3, own(6)),
         (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in paragraph_dedup.repeated_passages(docs).collect()}
    assert got[2].copied_from == [1] and got[2].n_repeated_chars >= len(passage) - 5
    assert all(not got[i].spans for i in (1, 3, 4, 5))


def test_only_paragraphs_with_a_common_run_are_compared(spark, monkeypatch):
    compared, families = [], paragraph_dedup.key_families
    monkeypatch.setattr(paragraph_dedup, "key_families",
                        lambda rows, *keyed: compared.extend(r.text for r in rows.select("text").collect()) or families(rows, *keyed))
    own = lambda k: " ".join(" ".join(f"o{k}x{s}y{i}" for i in range(14)) + "." for s in range(20))
    words = [f"p{i}" for i in range(60)]
    near = [*words[:30], "other", *words[31:]]
    docs = [(1, f"{own(1)} {' '.join(words)}."), (2, f"{own(2)} {' '.join(near)}. {own(3)}"), (3, own(4))]
    got = {r.doc_id: r for r in paragraph_dedup.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert sorted(compared) == sorted([f"{' '.join(words)}.", f"{' '.join(near)}."])
    assert [docs[1][1][s.start:s.end] for s in got[2].spans] == [f"{' '.join(near)}."] and not got[1].spans and not got[3].spans


def test_passages_are_found_however_they_are_cut(spark):
    verse = "\n".join(f"v{i} w{i} x{i}" for i in range(12))
    eights = " ".join(" ".join(f"e{i}x{k}" for k in range(8)) + "." for i in range(7))
    long_end = "Only three words. " + " ".join(f"n{i}" for i in range(60)) + "."
    texts = [(1, f"one\n{verse}\nends"), (2, f"quite another start\n{verse}\nstops"), (3, eights),
             (4, f"These eight words stand before all the others. {eights}"), (5, long_end)]
    got = {r.doc_id: r for r in paragraph_dedup.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    said = {i: [t[s.start:s.end] for s in got[i].spans] for i, t in texts}
    assert said == {1: [], 2: [verse], 3: [], 4: [eights], 5: []}
    assert got[4].n_repeated_chars == len(eights) and got[4].copied_from == [3]
