"""Jobs that prepare a corpus for modelling: validation, deduplication and the model table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textgate.corpus import COMPLAINTS, TRAIN, CorpusSpec
from textgate.errors import GateFailed
from textgate.functions.text import model_terms
from textgate.operators.clusters import assign_clusters
from textgate.operators.data_gate import (
    MIN_VALID_ROWS,
    corpus_checks,
    file_checks,
    gate_report,
)
from textgate.operators.duplicates import deduplicate, keep_first
from textgate.operators.labels import map_labels, unmapped_labels
from textgate.operators.profile import label_distribution
from textgate.operators.similarity import fit_text_space
from textgate.operators.tfidf import (
    fit_vocabulary,
    compute_term_frequencies,
    compute_normalized_tfidf,
)
from textgate.session import run_concurrently
from textgate.sources.reports import ReportStore
from textgate.sources.scratch import store


@dataclass(frozen=True)
class GateResult:
    """A gate's report and the names of its failed checks."""

    report: DataFrame
    failed: list[str]

    def raise_if_failed(self) -> None:
        """Raise `GateFailed` unless every check passed."""
        if self.failed:
            raise GateFailed(f"The data gate failed on: {', '.join(self.failed)}")


def validate_data(
    corpus: DataFrame,
    stored_files: DataFrame,
    pointers: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    min_valid_rows: int = MIN_VALID_ROWS,
) -> GateResult:
    """Run data quality checks on a corpus and its source files.

    Writes `gate_report`, `schema.json` and `class_counts`, whether the gate passes or not.
    """
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    corpus_results, file_results = run_concurrently(
        corpus.sparkSession,
        lambda: corpus_checks(corpus, spec, min_valid_rows),
        lambda: file_checks(stored_files, pointers),
    )
    checks = corpus_results + file_results
    reports.write_record("schema", dict(corpus.dtypes))
    tables = {"gate_report": gate_report(corpus.sparkSession, checks)}
    if spec.label in corpus.columns:
        tables["class_counts"] = label_distribution(corpus, spec)
    failed_checks = [check.check_name for check in checks if not check.passed]
    return GateResult(reports.write_all(tables)["gate_report"], failed_checks)


def remove_exact_duplicates(
    corpus: DataFrame, output_dir: str, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Write and return `survivors`: the first record per distinct text, with a `removed` count."""
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    return reports.write("survivors", deduplicate(corpus, spec))


def remove_near_duplicates(
    corpus: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    approximate: bool = False,
) -> DataFrame:
    """Write and return `survivors`: the first record per cluster, with a `removed` count."""
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    clustered = assign_clusters(fit_text_space(corpus, spec), approximate=approximate)
    first_records = keep_first(clustered, col("cluster_pos"), spec)
    return reports.write("survivors", corpus.join(first_records, spec.position))


def build_model_table(
    corpus: DataFrame, output_dir: str, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Write and return `model_table`. Also writes the positions of `unmapped` records."""
    tables = {
        "model_table": map_labels(corpus, spec),
        "unmapped": unmapped_labels(corpus, spec),
    }
    return ReportStore.create(corpus.sparkSession, output_dir).write_all(tables)[
        "model_table"
    ]


def compute_train_only_tfidf(
    corpus: DataFrame, output_dir: str, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Fit a `vocabulary` on the training set, write it and return word TF-IDF for every record.

    Held-out text does not leak into the vocabulary or the IDF weights.
    """
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    terms = model_terms(spec.text)
    vocabulary_df = fit_vocabulary(corpus.filter(col(spec.split) == TRAIN), terms)
    vocabulary = store(vocabulary_df, reports.path("vocabulary"))
    return compute_normalized_tfidf(
        compute_term_frequencies(corpus, terms, spec), vocabulary, spec
    )
