"""Stages of the corpus preparation on small rows."""

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def _kept(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], COLUMNS)
    return sorted(((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str)


def test_near_copies_of_four_fifths_go(spark):
    words = [f"w{i}" for i in range(100)]
    near = [*words[:50], "other", *words[51:]]  # 91 of 101 five-word shingles
    nearer_to_the_limit = [*words[:30], "other", *words[31:60], "words", *words[61:]]  # 86 of 106, or 81 %
    texts = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(nearer_to_the_limit)), (4, "something else")]
    assert [i for i, _ in _kept(spark, texts)] == [1, 4]


def test_one_of_repeated_rows_stays(spark):
    batch = [(7, "a text that was loaded twice with its id"), (None, "a text without any id, loaded twice too"),
             (8, None), (None, None), (9, "one id"), (9, "but two quite different texts")]
    later_copy = [(3, "a text that was loaded twice with its id")]
    assert _kept(spark, batch * 2 + later_copy) == sorted([*later_copy, *batch[1:]], key=str)
