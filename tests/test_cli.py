"""Tests for the CLI commands and their exit codes."""

from __future__ import annotations

from textgate import cli


def run(spark, *args):
    return cli.run(spark, cli.parse_args([str(arg) for arg in args]))


def test_query_writes_result_to_output_dir(spark, tiny_data, tmp_path):
    path_args = ("--data", tiny_data, "--out", tmp_path)
    assert run(spark, "query", "--name", "class_imbalance", *path_args) == 0
    assert spark.read.parquet(str(tmp_path / "class_imbalance")).first().ratio > 1


def test_failed_gate_exits_with_1(spark, tiny_data, tmp_path, capsys):
    assert run(spark, "validate", "--data", tiny_data, "--out", tmp_path) == 1
    assert "valid_rows" in capsys.readouterr().err
    assert (tmp_path / "gate_report").is_dir()


def test_split_leakage_exits_with_1(spark, tiny_data):
    assert run(spark, "check-split", "--data", tiny_data) == 1


def test_missing_input_exits_with_2(spark, tmp_path, capsys):
    assert run(spark, "audit", "--csv", tmp_path / "absent.csv", "--out", tmp_path) == 2
    assert "Input not found" in capsys.readouterr().err


def test_spec_option_sets_column_roles(spark, tmp_path, capsys):
    (tmp_path / "notes.csv").write_text("body,mood\nhidden words,calm\n")
    path_args = ("--csv", tmp_path / "notes.csv", "--out", tmp_path / "out")
    assert (
        run(spark, "profile", *path_args, "--spec", '{"text": "body"}', "--drop") == 0
    )
    stdout = capsys.readouterr().out
    assert "calm" in stdout and "hidden words" not in stdout


def test_approximate_audit_reports_recall(spark, tmp_path):
    lines = [
        "id,patient_text_en,urgency,age_group",
        "1,a b,low,x",
        "2,a b q,low,x",
        "3,z,high,x",
    ]
    (tmp_path / "corpus.csv").write_text("\n".join(lines))
    path_args = ("--csv", tmp_path / "corpus.csv", "--out", tmp_path / "out")
    assert run(spark, "audit", *path_args, "--approximate") == 0
    summary, recall = (
        spark.read.parquet(str(tmp_path / "out" / name)).first()
        for name in ("summary", "recall")
    )
    assert (summary.near_pairs, summary.multi_record_clusters, recall.found_share) == (
        1,
        1,
        1,
    )
    histograms = [path.name for path in (tmp_path / "out").glob("*histogram")]
    assert histograms == ["approximate_similarity_histogram"]


def test_prepare_documents_with_custom_label_column(spark, tiny_data, tmp_path):
    options = ("--data", tiny_data, "--out", tmp_path, "--label-column", "source")
    assert run(spark, "prepare", *options) == 0
    documents_df = spark.read.parquet(f"{tiny_data}/documents.parquet")
    manifest_df, removed_df, recall_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("manifest", "removed", "recall")
    )
    assert manifest_df.count() + removed_df.count() == documents_df.count()
    assert "source" in manifest_df.columns and "text" not in manifest_df.columns
    assert recall_df.first().found_share >= 0.98
