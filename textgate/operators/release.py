"""Promotion gates for training runs and integrity checks for registered model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    lower,
    md5,
    struct,
    try_divide,
)

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.functions.logic import (
    all_of,
    explode_rows,
    null_as_false,
    alias_columns,
    hashes_equal,
)
from textgate.operators.artifacts import file_checksums, is_data_file
from textgate.operators.benchmarks import MEASURED_CALLS, latency_gate, latency_summary
from textgate.operators.evaluation import prediction_parity, quality_gate
from textgate.operators.joins import join_groups
from textgate.sources.scratch import materialize

MODEL_ARTIFACTS = ("vectorizer", "classifier")
STATUS_FINISHED = "finished"


def promotion_gates(
    runs: DataFrame,
    stored_files: DataFrame,
    predictions: DataFrame,
    timings: DataFrame,
    corpus: DataFrame,
    spec: CorpusSpec = COMPLAINTS,
) -> DataFrame:
    """Evaluate the data, quality, parity, latency and file integrity gates for every run.

    Each gate is aggregated to one row per run before the join. A gate with no results fails.
    """
    gate_results = {
        "data_ok": _get_runs_with_dataset(runs, stored_files),
        "quality_ok": quality_gate(predictions, corpus, spec),
        "parity_ok": prediction_parity(predictions, spec),
        "latency_ok": evaluate_variant_latency(timings).filter("passed"),
        "integrity_ok": _verify_artifact_checksums(runs, stored_files).withColumn(
            "passed", all_of(col(f"{artifact}_intact") for artifact in MODEL_ARTIFACTS)
        ),
    }
    evaluated_runs = runs.select("run_id", "status")
    for gate, result_df in gate_results.items():
        run_results = result_df.groupBy("run_id").agg(bool_and("passed").alias(gate))
        evaluated_runs = evaluated_runs.join(run_results, "run_id", "left")
    gate_flags = {gate: null_as_false(gate) for gate in gate_results}
    passed = null_as_false(col("status") == STATUS_FINISHED) & all_of(
        gate_flags.values()
    )
    return evaluated_runs.select("run_id", *alias_columns(**gate_flags, passed=passed))


def evaluate_variant_latency(timings: DataFrame) -> DataFrame:
    """Check that each variant passes the latency gate on every harness in its run's latest session.

    Returns:
        run_id, variant, the number of `harnesses` that timed it, its worst `median_ratio` and
        `p95_ratio` relative to the baseline, and passed.
    """
    sessions = timings.groupBy("run_id").agg(
        *alias_columns(latest=F.max("session_id"), calls=count("*"))
    )
    latest_timings = join_groups(
        timings,
        materialize(sessions, "sittings"),
        "run_id",
        size="calls",
        salt="latency_us",
    ).filter(col("session_id") == col("latest"))
    ratios = {
        f"{stat}_ratio": F.max(try_divide(f"{stat}_us", f"base_{stat}_us"))
        for stat in ("median", "p95")
    }
    passed = count_if("passed") == len(MEASURED_CALLS)
    return (
        latency_gate(latency_summary(latest_timings))
        .filter(col("harness").isin(*MEASURED_CALLS))
        .groupBy("run_id", "variant")
        .agg(*alias_columns(harnesses=count("*"), **ratios, passed=passed))
    )


def bundle_integrity(
    versions: DataFrame, runs: DataFrame, stored_files: DataFrame
) -> DataFrame:
    """Check that each version has its run's dataset and model checksums, and intact model files."""
    checksum_cols = [f"{name}_md5" for name in ("dataset", *MODEL_ARTIFACTS)]
    run = col("run")
    checks = {
        "run_found": run.isNotNull(),
        "dataset_ok": hashes_equal("dataset_md5", run["dataset_md5"]),
        **{
            f"{name}_ok": hashes_equal(f"{name}_md5", run[f"{name}_md5"])
            & null_as_false(f"{name}_intact")
            for name in MODEL_ARTIFACTS
        },
    }
    return (
        versions.join(
            runs.select("run_id", struct(*checksum_cols).alias("run")), "run_id", "left"
        )
        .join(_verify_artifact_checksums(runs, stored_files), "run_id", "left")
        .select(
            "model_version",
            "run_id",
            *alias_columns(**checks, passed=all_of(checks.values())),
        )
    )


def _verify_artifact_checksums(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Verify each run's model files against their recorded checksums. Only those files are hashed."""
    artifacts = explode_rows(
        {"part": name, "path": col(f"{name}_path"), "md5": col(f"{name}_md5")}
        for name in MODEL_ARTIFACTS
    )
    is_intact = hashes_equal("md5", md5("content"))
    flags = {
        f"{name}_intact": bool_or((col("part") == name) & is_intact)
        for name in MODEL_ARTIFACTS
    }
    return (
        runs.select("run_id", artifacts)
        .join(files, "path")
        .groupBy("run_id")
        .agg(*alias_columns(**flags))
    )


def _get_runs_with_dataset(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return the runs whose pinned dataset still exists in the artifact store."""
    run_datasets = runs.select(
        "run_id", *alias_columns(md5=lower("dataset_md5"), passed=lit(True))
    )
    return run_datasets.join(
        file_checksums(files.filter(is_data_file())).select("md5").distinct(), "md5"
    )
