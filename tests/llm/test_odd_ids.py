"""Documents whose id is missing or repeated. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from corpus_pipeline import keep_one_near_duplicate, mix_to_weights, remove_repeated_lines
from starledger.llm.queries import exact_copies
from starledger.llm.repeated_passages import drop_repeated_passages
from starledger.llm.repeated_spans import drop_repeated_spans

A, B, C, D = (" ".join(f"{name}{i}" for i in range(20)) for name in "abcd")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, A), (1, A), (2, A), (None, B), (None, C), (None, A), (3, D)]
    return spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")


def texts(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_near_duplicate_stays(spark, docs):
    assert texts(keep_one_near_duplicate(spark, docs, "")) == sorted([(1, A), (None, B), (None, C), (3, D)], key=str)


def test_mixing_takes_each_row_once(spark, docs):
    assert texts(mix_to_weights(spark, docs, "")) == texts(docs)


@pytest.mark.parametrize("stage", [remove_repeated_lines, keep_one_near_duplicate, mix_to_weights])
def test_stages_keep_columns_of_any_name(spark, stage):
    names = ("row", "repeats", "copy", "n_removed", "n_lines", "others", "component_id")
    rows = [(i, text, "web", *(f"{i} {n}" for n in names)) for i, text in ((1, A), (2, B), (3, C))]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows


def test_exact_copies_have_a_row_each(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = exact_copies(spark, str(tmp_path)).collect()
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows), key=str)
    assert found == sorted([(1, 1, 4, True), (1, 1, 4, True), (2, 1, 4, False), (None, 1, 4, False), (None, None, 1, True), (None, None, 1, True), (3, 3, 1, True)], key=str)


def test_repeats_of_rows_that_share_or_lack_an_id(spark):
    some = lambda name, n: " ".join(f"{name}{i:03}" for i in range(n))
    passage = some("p", 60)
    texts = [(1, some("a", 9) + " " + passage), (1, some("b", 50)), (None, passage + " " + some("c", 7)), (None, some("d", 45)), (None, None), (2, "short")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    want = sorted([(i, (t or "").replace(passage, "").strip()) for i, t in texts], key=str)
    words = drop_repeated_passages(docs).collect()
    assert sorted(((r.doc_id, r.kept) for r in words), key=str) == want
    spans = drop_repeated_spans(docs).collect()
    assert sorted(((r.doc_id, bytes(r.kept).decode().strip()) for r in spans), key=str) == want
