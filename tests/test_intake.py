"""Tests for ingesting deliveries into a new corpus version. All files and defects are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json

import pytest

from tests.brute_force import CLASSES
from tests.compare import assert_no_text_leakage, run_sql
from tests.samples import START_TIME, make_corpus, table
from tests.test_cli import run as command
from textgate import InputError
from textgate.operators.data_gate import dataset_fingerprint
from textgate.plans.intake import ingest_deliveries, initialize_versions
from textgate.queries import deliveries as queries
from textgate.sources.corpus_versions import CorpusVersionStore

NEW_TEXT = "a complaint that nobody has made before"
VALID_FILES = {
    "data/b.csv": f"""urgency,id,patient_text_en,pain_score\r
low,1,known text,\r
\r
high,1,{NEW_TEXT},7\r
low,2,"two\nlines",3\r
LOW,3,only here,\r
low,4,"",\r
medium,x,,\r
low,5,unlabelled before,\r
""",
    "data/B.jsonl": f"""
{{"id": 6, "patient_text_en": "{NEW_TEXT}", "urgency": "low", "temperature_c": 37.5}}
\t
{{"id": 7, "patient_text_en": "cut
{{"id": 8, "patient_text_en": "Known text", "urgency": "medium"}}""",
}
REJECTED_FILE_CONTENT = "id,patient_text_en,urgency\n9,from a refused file,low\n"


def make_delivery(spark):
    """Build the file and pointer tables for `VALID_FILES` plus one file per rejection reason."""
    overrides = {
        "data/md5_mismatch.csv": {"md5": "0" * 32},
        "data/size_mismatch.csv": {"size": 1},
        "data/no_origin.csv": {"origin": " "},
        "data/no_version.csv": {"version": None},
        "data/no_license.csv": {"licenses": ["CC BY 4.0", "all rights reserved"]},
        "data/unknown_format.txt": {},
        "data/missing.csv": {},
        "models/weights.csv": {},
    }
    contents = (
        dict.fromkeys(overrides, REJECTED_FILE_CONTENT)
        | VALID_FILES
        | {"data/missing_columns.csv": "id,urgency"}
    )
    overrides["data/B.jsonl"] = {"licenses": ["CC BY 4.0", "CC BY-SA 4.0"]}
    pointers = []
    for path, content in contents.items():
        defaults = {
            "md5": hashlib.md5(content.encode()).hexdigest().upper(),
            "size": len(content),
        }
        defaults |= {"origin": "catalogue", "version": "v1", "licenses": ["CC BY 4.0"]}
        pointers.append(
            (
                len(pointers),
                path,
                *(defaults | overrides.get(path, {})).values(),
                START_TIME,
            )
        )
    contents["data/untracked.csv"] = contents.pop("data/missing.csv")
    stored_files = [
        (path, content.encode(), START_TIME) for path, content in contents.items()
    ]
    return table(spark, "stored_files", stored_files), table(
        spark, "file_pointers", pointers
    )


def create_first_version(spark, base_dir):
    store = CorpusVersionStore(spark, str(base_dir / "corpus"))
    initialize_versions(
        store, make_corpus(spark, ["known text", "unlabelled before"], ["high", None])
    )
    return store


def sha256(text):
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("intake")
    store = create_first_version(spark, base_dir)
    return (
        ingest_deliveries(*make_delivery(spark), store, base_dir / "out"),
        store,
        base_dir,
    )


def test_each_record_gets_first_matching_status(ingested):
    assert sorted(ingested[0].collect()) == [
        ("data/B.jsonl", 1, 6, "low", sha256(NEW_TEXT), "added"),
        ("data/B.jsonl", 2, None, None, None, "malformed"),
        ("data/B.jsonl", 3, 8, "medium", sha256("Known text"), "added"),
        ("data/b.csv", 1, 1, "low", sha256("known text"), "known"),
        ("data/b.csv", 2, 1, "high", sha256(NEW_TEXT), "copy"),
        ("data/b.csv", 3, 2, "low", sha256("two\nlines"), "added"),
        ("data/b.csv", 4, 3, "LOW", sha256("only here"), "invalid"),
        ("data/b.csv", 5, 4, "low", sha256(""), "invalid"),
        ("data/b.csv", 6, None, "medium", None, "invalid"),
        ("data/b.csv", 7, 5, "low", sha256("unlabelled before"), "added"),
    ]


def test_reports_list_rejections_without_leaking_text(spark, ingested):
    _, store, base_dir = ingested
    rejected = spark.read.parquet(str(base_dir / "out" / "refused_files")).collect()
    assert len(rejected) == 9 and all(
        path.startswith(f"data/{reason}.") for path, reason in rejected
    )
    assert spark.read.parquet(str(base_dir / "out" / "set_aside")).count() == 6
    assert_no_text_leakage(base_dir / "out", store.read())


def test_new_version_appends_complete_records(ingested):
    store = ingested[1]
    before, after = (sorted(store.read(version).collect()) for version in (0, 1))
    assert after[:2] == before
    assert [
        (row.row_pos, row.id, row.pain_score, row.temperature_c) for row in after[2:]
    ] == [
        (2, 6, None, 37.5),
        (3, 8, None, None),
        (4, 2, 3, None),
        (5, 5, None, None),
    ]
    assert store.record(1) | {"folder": None} == {
        "folder": None,
        "dataset_md5": dataset_fingerprint(store.read()),
        "records": 6,
        "class_counts": {"low": 3, "medium": 1, "high": 1},
        "added_by_license": {"CC BY 4.0": 2, "CC BY-SA 4.0": 2},
    }
    assert {row.path for row in store.folder(1).read("source_files").collect()} == set(
        VALID_FILES
    )


def test_ingestion_is_idempotent(spark, ingested, tmp_path):
    store = ingested[1]
    rerun_df = ingest_deliveries(*make_delivery(spark), store, tmp_path)
    assert (
        rerun_df.filter("status IN ('added', 'copy')").isEmpty() and store.latest() == 1
    )
    with pytest.raises(InputError, match="Another job"):
        store.publish(1, store.draft(), {})


def test_failure_before_publish_leaves_corpus_unchanged(
    spark, ingested, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    store = create_first_version(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CorpusVersionStore, "publish", raise_interrupted)
        ingest_deliveries(*make_delivery(spark), store, tmp_path / "stopped")
    assert store.read().count() == 2
    ingest_deliveries(*make_delivery(spark), store, tmp_path / "resumed")
    assert sorted(store.read().collect()) == sorted(ingested[1].read().collect())


def parse_reference_records(path, content):
    """Yield (text, label) for each record, or None for a malformed line."""
    text = content.decode("utf-8-sig")
    if path.endswith(".csv"):
        rows = csv.DictReader(io.StringIO(text, newline=""))
        if {"patient_text_en", "urgency"} <= set(rows.fieldnames or []):
            yield from ((row["patient_text_en"], row["urgency"]) for row in rows)
        return
    for line in filter(str.strip, text.split("\n")):
        try:
            yield tuple(map(json.loads(line).get, ("patient_text_en", "urgency")))
        except (ValueError, AttributeError):
            yield None


def test_sample_statuses_match_stdlib_parsers(spark, small_data, tmp_path):
    def is_valid(text, label):
        return isinstance(text, str) and text.strip() and label in CLASSES

    accepted_files_sql = f"""
        SELECT path, content FROM stored_files
        JOIN ({queries.VERIFY_CHECKSUMS_SQL}) USING (path)
        JOIN ({queries.PROVENANCE_CHECK_SQL}) USING (path)
        WHERE status = 'ok' AND passed ORDER BY path"""
    corpus = run_sql(
        small_data, "SELECT patient_text_en, urgency FROM complaints"
    ).to_pydict()
    seen = {
        text: "known" for text, label in zip(*corpus.values()) if is_valid(text, label)
    }
    expected = []
    for path, content in zip(
        *run_sql(small_data, accepted_files_sql).to_pydict().values()
    ):
        for record_no, record in enumerate(parse_reference_records(path, content), 1):
            if record is None or not is_valid(*record):
                expected.append((path, record_no, "invalid" if record else "malformed"))
            else:
                expected.append((path, record_no, seen.get(record[0], "added")))
                seen.setdefault(record[0], "copy")

    path_args = ("--out", tmp_path / "out", "--versions", tmp_path / "corpus")
    assert command(spark, "ingest", "--data", small_data, *path_args) == 0
    statuses_df = spark.read.parquet(str(tmp_path / "out" / "statuses"))
    assert (
        sorted(statuses_df.select("path", "record_no", "status").collect()) == expected
    )
    assert {status for *_, status in expected} >= {"added", "invalid", "malformed"}
