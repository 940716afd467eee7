"""Tests for the corpus pipeline stages, in isolation and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from landloom.storage import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    make_random_text,
    table,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, output):
    # The email address is synthetic.
    texts = [
        f"{make_random_text(0, 50)} someone@example.com",
        *(make_random_text(n, 50 + n) for n in range(1, 40)),
    ]
    texts += [
        make_random_text(40, 3000),
        make_near_duplicate(texts[5], 1, 0),
        texts[6].upper(),
        texts[7],
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, None, "big" if n % 8 else "a", None) for n, text in enumerate(texts)
    ]
    docs = table(
        spark, [*rows, rows[1], (None, make_random_text(41, 50), "en", None, 1)], SCHEMA
    )
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = output.write_table(name, stage(spark, docs, output.path))
        results[name] = docs.collect()
        assert docs.columns == columns or name == "packing"
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert ids["quality"] == Counter([*range(42), 43, 1, None])
    assert ids["near_duplicates"] == ids["personal_data"] == Counter([*range(41), None])
    redacted = next(row for row in results["mixing"] if row.doc_id == 0)
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)
    assert max(ids["mixing"].values()) == 3 and len(ids["mixing"]) < 42
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == ids["mixing"]
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality", {9}),
        ("near_duplicates", {*range(6), 9, None}),
        ("personal_data", {*range(6), 9, None}),
        ("mixing", {*range(6), 9, None}),
        ("packing", {*range(6), 9, None}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, name, ids):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (9, make_random_text(0, 20_000)),
        (None, None),
    ]
    docs = table(spark, [(*row, None, None, None) for row in texts], SCHEMA)
    docs = docs.selectExpr("*", "map('a', 1) AS `odd.name`")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert {row.doc_id for row in result.collect()} == ids
    assert result.dtypes == docs.dtypes or name == "packing"


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    Folder(spark, str(tmp_path)).write_table(
        "documents.parquet", table(spark, [], SCHEMA)
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0 and packed.columns[-2:] == ["sequence_id", "offset"]
