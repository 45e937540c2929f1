"""Tests for CSV, JSON Lines, keyed tables and scratch space. The malformed files are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tests.samples import EDGE_CASE_TEXTS, START_TIME, table
from textgate import InputError
from textgate.plans import ingest
from textgate.queries import deliveries as queries
from textgate.sources import deliveries, scratch
from textgate.sources.keyed_table import KeyedTable
from textgate.sources.reports import ReportStore
from textgate.sources.tables import create_literal_table, read_tables

COLUMNS = {"id": "bigint", "patient_text_en": "string", "urgency": "string"}
FIELDS = ("id", "patient_text_en", "urgency", "age_group")


def make_files_df(spark, files):
    return table(
        spark,
        "stored_files",
        [(path, content, START_TIME) for path, content in files.items()],
    )


def iter_verified_files(spark, data_dir, suffix):
    files_df, pointers_df = read_tables(
        spark, data_dir, "stored_files", "file_pointers"
    )
    checksums = {
        (row.path, row.md5.lower()) for row in pointers_df.collect() if row.md5
    }
    for path, content, _ in files_df.collect():
        if (
            path.endswith(suffix)
            and (path, hashlib.md5(content).hexdigest()) in checksums
        ):
            yield path, content.decode("utf-8-sig")


def test_csv_parser_handles_edge_case_fields(spark):
    long_text = 'say ""x"", ' * 20_000
    lines = [
        '\ufeffurgency,"id",patient_text_en\r\n',
        'low,1,"a,b\r\n""c"" \\"\r\n\r\n\n',
        ',x,""\n',
        ' high ,"2",5" nail,surplus\n',
        "short\n",
        f'low,2.5,"{long_text}"\n',
        'low,99999999999999999999,"cut off',
    ]
    multiline_header_csv = b'\n"two,\nlines",patient_text_en\n,lone\rreturn\r\n'
    files = {"a.csv": "".join(lines).encode(), "b.csv": multiline_header_csv}
    actual = (
        deliveries.parse_csv_records(make_files_df(spark, files), COLUMNS)
        .drop("path")
        .collect()
    )
    assert actual == [
        (1, 'a,b\r\n"c" \\', "low"),
        (None, "", None),
        (2, '5" nail', " high "),
        (None, None, "short"),
        (None, long_text.replace('""', '"'), "low"),
        (None, "cut off", "low"),
        (None, "lone\rreturn", None),
    ]


def test_jsonl_parser_requires_one_complete_object_per_line(spark):
    valid_lines = {
        '{"id": 1, "patient_text_en": " \\u00e9\\n", "other": [1]}\r': (
            1,
            " é\n",
            None,
        ),
        '{"id": "2", "patient_text_en": 3, "urgency": "low"}': (None, None, "low"),
        '{"id": 1.0, "Urgency": "low", "patient_text_en": {"a": 1}}': (
            None,
            None,
            None,
        ),
        '{"id": true, "urgency": null, "patient_text_en": ""}': (None, "", None),
        '{"id": 9223372036854775807, "urgency": "a", "urgency": "b"}': (
            2**63 - 1,
            None,
            "b",
        ),
        '{"id": 9223372036854775808, "urgency": ["low"]}': (None, None, None),
        " {} ": (None, None, None),
    }
    malformed_lines = ['{"id": 1', "{} {}", "{},{}", "{}x", "{}]", "[{}]", "null", "7"]
    malformed_lines += ["{'id': 1}", '{"id": 1,}']
    content = "\n".join([*valid_lines, "", " \t", *malformed_lines]).encode()
    parsed_df = deliveries.parse_jsonl_records(
        make_files_df(spark, {"a.jsonl": content}), COLUMNS
    )
    expected = [
        (line_number, False, *fields)
        for line_number, fields in enumerate(valid_lines.values(), start=1)
    ]
    expected += [
        (len(valid_lines) + 3 + index, True, None, None, None)
        for index in range(len(malformed_lines))
    ]
    assert [tuple(row) for row in parsed_df.drop("path").collect()] == expected


def test_reports_skipped_files_with_reason(spark, tmp_path):
    valid_csv = b"patient_text_en,urgency\nx,low\n"
    missing_columns_csv = b"id\n1\n"
    files = {
        "good.csv": valid_csv,
        "altered.csv": valid_csv + b"y",
        "bare.csv": missing_columns_csv,
    }
    files_df = make_files_df(spark, files)
    original_contents = {
        "good.csv": valid_csv,
        "altered.csv": valid_csv,
        "bare.csv": missing_columns_csv,
    }
    checksums = [
        (path, hashlib.md5(data).hexdigest().upper())
        for path, data in original_contents.items()
    ]
    pointers_df = create_literal_table(spark, checksums * 2, "path string, md5 string")
    records_df = ingest.load_csv_deliveries(
        files_df, pointers_df, tmp_path, columns=COLUMNS
    )
    assert records_df.collect() == [("good.csv", None, "x", "low")]
    skip_reasons = dict(spark.read.parquet(str(tmp_path / "skipped_files")).collect())
    assert skip_reasons == {"altered.csv": "unverified", "bare.csv": "missing_columns"}


def test_csv_scan_matches_stdlib_csv(spark, small_data):
    expected = Counter()
    for path, text in iter_verified_files(spark, small_data, ".csv"):
        for row in csv.DictReader(
            io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL
        ):
            if {"patient_text_en", "urgency"} <= row.keys():
                record_id, *string_values, temperature = map(
                    row.get, (*FIELDS, "temperature_c")
                )
                typed_values = (
                    record_id and int(record_id),
                    *string_values,
                    temperature and float(temperature),
                )
                expected[path, *typed_values] += 1
    actual = Counter(map(tuple, queries.csv_scan(spark, small_data).collect()))
    assert expected and actual == expected


def test_jsonl_scan_matches_stdlib_json(spark, small_data):
    def parse_line(line):
        try:
            values = map(json.loads(line).get, FIELDS)
        except ValueError:
            return True, None, None, None, None
        values_with_types = zip(values, (int, str, str, str))
        return False, *(
            value if type(value) is expected_type else None
            for value, expected_type in values_with_types
        )

    expected = [
        (path, line_number, *parse_line(line))
        for path, text in iter_verified_files(spark, small_data, ".jsonl")
        for line_number, line in enumerate(text.split("\n"), start=1)
        if line.strip()
    ]
    assert expected and sorted(
        queries.jsonl_scan(spark, small_data).collect()
    ) == sorted(expected)


def test_upserts_replace_keys_across_snapshots_and_ignore_replays(spark, tmp_path):
    schema = "key string, value long"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    assert keyed_table.read().isEmpty()
    for changes in (
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5)],
        [(None, 6)],
        [],
    ):
        keyed_table.upsert(create_literal_table(spark, changes, schema))
    keyed_table.upsert(create_literal_table(spark, [("b", 99)], schema), version=3)
    reopened_table = KeyedTable.open(spark, tmp_path)
    assert Counter(reopened_table.read().collect()) == Counter(
        [("a", 5), (None, 6), ("b", 4)]
    )
    assert dict(keyed_table.read(before=2).collect()) == {"a": 5, None: 3, "b": 4}
    assert keyed_table.changes(2).collect() == [(None, 6)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    keyed_table.upsert(spark.range(2))
    with pytest.raises(PySparkException):
        keyed_table.upsert(
            spark.range(100).filter(assert_true(col("id") < 99).isNull())
        )
    assert keyed_table.versions() == [0] and keyed_table.read().count() == 2


def test_rejects_non_empty_output_dir(spark, tmp_path):
    (tmp_path / "earlier.txt").write_text("keep")
    with pytest.raises(InputError, match="not empty"):
        ReportStore.create(spark, tmp_path)


def test_resolves_relative_output_dir_to_absolute_uri(spark):
    assert ReportStore.create(spark, "not/written").path("x").startswith("file:/")


def test_clear_scratch_removes_only_its_own_checkpoint_subdir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_OWN_FOLDER", "cleared-by-this-test")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "not-ours").mkdir()
    materialized = scratch.materialize(spark.range(10), "numbers", total=F.sum("id"))
    assert (materialized.rows, materialized.size, materialized.totals) == (
        10,
        80,
        {"total": 45},
    )
    paths_before = set(checkpoint_dir.iterdir())
    scratch.clear_scratch(spark)
    assert paths_before - set(checkpoint_dir.iterdir()) == {
        checkpoint_dir / "cleared-by-this-test"
    }


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )
