"""Test the output of each corpus pipeline stage. All injected texts and PII are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, EDGE_CASE_TEXTS, random_text
from tests.samples import table
from textgate.llm.queries import PSEUDONYM_KEY_CONF, read_documents
from textgate.session import session_settings
from textgate.sources.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)
INJECTED_DOCUMENTS = {
    100: None,
    101: "1 2 3 " * 30,
    102: "совсем другой язык и алфавит "
    + " ".join(f"слово{'ы' * n}" for n in range(30)),
    103: random_text(3, 10),
    104: f"{random_text(4, 30)} " * 5,
    105: random_text(5, 100),
    106: random_text(6, 100) + " edited",
    107: random_text(70, 100) + " ann@example.org",
}
# The edge-case rows expected to remain when each stage runs in isolation.
EXPECTED_ROWS_BY_STAGE = {
    "language_id": [
        row for row in EDGE_CASE_ROWS if any(map(str.isalpha, row[1] or ""))
    ],
    "quality_rules": [
        *[(8, EDGE_CASE_TEXTS[8])] * 3,
        (9, LONG_TEXT),
        (None, random_text(3, 30)),
    ],
    "jaccard_join": [
        (0, None),
        *{row for row in EDGE_CASE_ROWS if (row[1] or "").strip()},
    ],
    "pii": EDGE_CASE_ROWS,
    "packing": EDGE_CASE_ROWS,
}


@pytest.fixture(autouse=True)
def key(spark):
    with session_settings(spark, {PSEUDONYM_KEY_CONF: "made up for these tests"}):
        yield


def test_stages_filter_or_rewrite_injected_documents(spark):
    clean_rows = [
        (doc_id, random_text(doc_id, 100), "xx", "a", None) for doc_id in range(30)
    ]
    injected_rows = [
        (doc_id, text, None, None, None) for doc_id, text in INJECTED_DOCUMENTS.items()
    ]
    docs = table(spark, "documents", clean_rows + injected_rows + clean_rows[:2])
    rows_by_stage = {}
    for name, stage in STAGES.items():
        docs = materialize(stage(spark, docs, ""), name).frame
        rows_by_stage[name] = sorted(docs.collect(), key=lambda row: row.doc_id)

    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in rows_by_stage.items()
    }
    assert {
        name: sorted(ids - set(range(30))) for name, ids in ids_by_stage.items()
    } == {
        "language_id": [103, 104, 105, 106, 107],
        "quality_rules": [105, 106, 107],
        "jaccard_join": [107],
        "pii": [107],
        "packing": [107],
    }
    *unchanged_rows, pseudonymized_row = rows_by_stage["pii"]
    assert (
        unchanged_rows == clean_rows and ids_by_stage["packing"] == ids_by_stage["pii"]
    )
    assert (
        pseudonymized_row.text.startswith(random_text(70, 100))
        and "ann@example" not in pseudonymized_row.text
    )


@pytest.mark.parametrize("name", STAGES)
@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_stage_handles_edge_case_rows_and_column_name_collisions(spark, name, rows):
    docs = table(spark, "documents", [(*row, None, None, None) for row in rows])
    extra_cols = {
        column: lit("extra")
        for column in ("score", "kept", "digest", "findings", "start")
    }
    result_df = STAGES[name](spark, docs.withColumns(extra_cols), "")
    expected = EXPECTED_ROWS_BY_STAGE[name] if rows else []
    if name == "packing":
        packed_doc_ids = [row.doc_id for row in result_df.collect() if row.start == 0]
        assert Counter(packed_doc_ids) == Counter(doc_id for doc_id, _ in expected)
    else:
        assert result_df.dtypes == docs.dtypes
        assert Counter(row[:2] for row in result_df.collect()) == Counter(expected)


def test_n_chars_matches_pseudonymized_text_length(spark):
    texts = [
        f"born on 1 May {year}, moved on 2 September {year}"
        for year in range(1990, 2000)
    ]
    docs = table(
        spark, "documents", [(1, text, None, None, len(text)) for text in texts]
    )
    rows = STAGES["pii"](spark, docs, "").collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    assert len({row.n_chars for row in rows}) > 1


def test_end_to_end_pipeline_packs_most_sample_documents(spark, tiny_data):
    n_packed = corpus_pipeline.run(spark, tiny_data).select("doc_id").distinct().count()
    assert 0.6 < n_packed / read_documents(spark, tiny_data).count() < 0.95
