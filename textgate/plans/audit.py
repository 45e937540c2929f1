"""Jobs that audit a corpus before modelling. Outputs contain IDs and metrics, never raw text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from textgate.corpus import COMPLAINTS, SPLITS, TEST, TRAIN, VALIDATION, CorpusSpec
from textgate.errors import require_columns
from textgate.functions.logic import alias_columns, null_as_zero
from textgate.operators import near_duplicates, neighbors, profile, shortcuts
from textgate.operators.clusters import (
    family_members,
    materialize_components,
    with_clusters,
)
from textgate.operators.duplicates import exact_duplicate_count
from textgate.operators.leakage import find_leaks
from textgate.operators.similarity import (
    NEAR_DUPLICATE_SIMILARITY,
    TEMPLATE_SIMILARITY,
    TextSpace,
    fit_text_space,
)
from textgate.operators.similarity.blocking import build_exact_groups
from textgate.operators.similarity.recall import (
    component_recall,
    pair_recall,
    source_recall,
)
from textgate.operators.similarity.search import compute_match_stats
from textgate.plans.splitting import PublishedSplit, publish_split_and_pairs
from textgate.session import run_concurrently
from textgate.sources.corpus_csv import read_corpus_csv
from textgate.sources.reports import ReportStore
from textgate.sources.scratch import materialize


def audit_dataset(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    approximate: bool = False,
) -> DataFrame:
    """Audit readiness, class balance, duplicates, label terms and subgroups, then split the corpus.

    Writes one table per check, plus the split's `manifest` and `split_counts`. Returns the
    summary metrics, which are also written as `summary`.

    The exact histogram takes quadratic time but does not block other outputs. `approximate` uses
    locality-sensitive hashing (LSH) instead and also writes its `recall`. Similarities below the
    template band are then underestimated, so the bands and histogram are written as
    `approximate_similarity_...`.
    """
    raw_corpus = read_corpus_csv(spark, csv_path, spec)
    require_columns(raw_corpus, spec.record_id, spec.text, spec.label, spec.subgroup)
    reports = ReportStore.create(spark, output_dir)
    corpus = materialize(raw_corpus, "corpus").frame
    summary, _ = run_concurrently(
        spark,
        lambda: _audit_similarity(fit_text_space(corpus, spec), reports, approximate),
        lambda: reports.write_all(_build_basic_reports(corpus, spec)),
    )
    return summary


def audit_class_balance(
    corpus: DataFrame, output_dir: str, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Write and return `class_report`: balance and potential shortcut features per class."""
    report = shortcuts.class_report(corpus, spec)
    return ReportStore.create(corpus.sparkSession, output_dir).write(
        "class_report", report
    )


def summarize_duplicates(corpus: DataFrame, spec: CorpusSpec = COMPLAINTS) -> DataFrame:
    """Return a single-row summary of duplication in the corpus.

    Counts exact duplicates, near-duplicate pairs, multi-record clusters and template candidates.
    """
    space = fit_text_space(corpus, spec)
    groups = build_exact_groups(space, TEMPLATE_SIMILARITY)
    match_stats = compute_match_stats(
        space, groups, TEMPLATE_SIMILARITY, NEAR_DUPLICATE_SIMILARITY
    )
    texts = materialize(
        match_stats.join(space.repeated_texts(), "doc", "full"), "alike-texts"
    ).frame
    has_exact_duplicates = col("copies").isNotNull()
    is_clustered = has_exact_duplicates | ~neighbors.in_template_band()
    is_representative = col("doc") == coalesce("component", "doc")
    metrics = alias_columns(
        multi_record_clusters=count_if(is_clustered & is_representative),
        template_candidates=count_if(~is_clustered),
    )
    return _combine_single_rows(
        exact_duplicate_count(corpus, spec),
        near_duplicates.count_record_pairs(space, texts, col("near")),
        texts.agg(*metrics),
    )


def summarize_readiness(corpus: DataFrame, spec: CorpusSpec = COMPLAINTS) -> DataFrame:
    """Summarize in one row the label terms and near-duplicate pairs to review before training."""
    space = fit_text_space(corpus, spec)
    num_record_pairs = col("left_copies") * col("right_copies")
    return _combine_single_rows(
        shortcuts.label_term_summary(corpus, spec),
        near_duplicates.count_record_pairs(
            space, near_duplicates.exact_text_pairs(space), num_record_pairs
        ),
    )


def find_approximate_pairs(
    corpus: DataFrame,
    output_dir: str,
    spec: CorpusSpec = COMPLAINTS,
    projected: bool = False,
) -> DataFrame:
    """Write and return the near-duplicate `pairs` found by LSH, and write the estimated `recall`.

    `projected` suits texts of more than a thousand characters; see `build_lsh_groups`.
    """
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    space = fit_text_space(corpus, spec)
    text_pairs = near_duplicates.hashed_text_pairs(
        space, projected=projected, with_ids=True
    )
    pairs = near_duplicates.record_pairs(space, text_pairs)
    saved_pairs = reports.write("pairs", pairs.withColumn("approximate", lit(True)))
    # A text's ID is its first record's position, so the saved record pairs include the text pairs.
    pair_columns = alias_columns(
        left=col("source_pos").cast("long"), right=col("neighbor_pos").cast("long")
    )
    reports.write("recall", pair_recall(space, saved_pairs.select(*pair_columns)))
    return saved_pairs


def find_leaked_records(
    corpus: DataFrame, output_dir: str, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Flag whether each valid validation and test record has a near duplicate in the training set.

    The search uses LSH. Writes and returns `leaks`, and writes the estimated `recall`.

    Returns:
        position, split, label, leaked, train_pos, train_<label>, similarity, approximate.
    """
    require_columns(corpus, spec.position, spec.text, spec.label, spec.split)
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    space = fit_text_space(corpus, spec)
    is_held_out = spec.is_valid_in(VALIDATION) | spec.is_valid_in(TEST)
    leaks = find_leaks(space, spec.is_valid_in(TRAIN), is_held_out, approximate=True)
    train_columns = {
        "train_pos": col("source_pos"),
        f"train_{spec.label}": col("source_label"),
    }
    flagged = leaks.records.select(
        spec.position,
        spec.split,
        spec.label,
        "leaked",
        *alias_columns(**train_columns),
        "similarity",
    )
    return _write_with_recall(
        reports, "leaks", flagged, lambda: source_recall(space, leaks.roles)
    )


def find_template_members(
    corpus: DataFrame, output_dir: str, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Assign every record to its template family using LSH.

    Writes and returns `members`, with the schema of `family_members` plus an `approximate` flag,
    and writes the estimated `recall`.
    """
    require_columns(corpus, spec.position, spec.text, spec.split)
    reports = ReportStore.create(corpus.sparkSession, output_dir)
    space = fit_text_space(corpus, spec)
    components = materialize_components(space, TEMPLATE_SIMILARITY, approximate=True)
    members = family_members(with_clusters(space, components), spec)
    return _write_with_recall(
        reports,
        "members",
        members,
        lambda: component_recall(space, components, TEMPLATE_SIMILARITY),
    )


def _write_with_recall(
    reports: ReportStore,
    name: str,
    results: DataFrame,
    estimate_recall: Callable[[], DataFrame],
) -> DataFrame:
    saved_results, _ = run_concurrently(
        reports.spark,
        lambda: reports.write(name, results.withColumn("approximate", lit(True))),
        lambda: reports.write("recall", estimate_recall()),
    )
    return saved_results


def _build_basic_reports(corpus: DataFrame, spec: CorpusSpec) -> dict[str, DataFrame]:
    """Build the reports that do not require a similarity search."""
    return {
        "field_readiness": profile.field_readiness(corpus, spec),
        "class_counts": profile.label_distribution(corpus, spec),
        "class_imbalance": profile.class_imbalance(corpus, spec),
        "length_boxplot": profile.length_boxplot(corpus, spec),
        "label_term_grid": shortcuts.term_target_counts(corpus, spec),
        "subgroup_shares": shortcuts.subgroup_prevalence(corpus, spec),
    }


def _audit_similarity(
    space: TextSpace, reports: ReportStore, approximate: bool
) -> DataFrame:
    """Write the similarity reports, the split and the `summary`, and return the summary."""
    if approximate:
        return _audit_with_lsh(space, reports)

    def write_histogram() -> None:
        nearest = neighbors.binned_similarity(space)
        reports.write("similarity_histogram", neighbors.similarity_histogram(nearest))

    return run_concurrently(
        reports.spark, lambda: _audit_with_prefix_keys(space, reports), write_histogram
    )[0]


def _audit_with_prefix_keys(space: TextSpace, reports: ReportStore) -> DataFrame:
    """Compute the similarity bands, clusters and summary from a single exact search.

    One search is enough because none of them needs scores below the template band.
    """
    groups = build_exact_groups(space, TEMPLATE_SIMILARITY)
    match_stats = compute_match_stats(
        space, groups, TEMPLATE_SIMILARITY, NEAR_DUPLICATE_SIMILARITY
    )
    materialized_stats = materialize(match_stats, "alike-texts").frame
    clustered = materialized_stats.filter(~neighbors.in_template_band())
    components = clustered.select("doc", "component").toDF("node", "component")

    def write_bands() -> DataFrame:
        nearest = neighbors.with_neighbors(
            space, materialized_stats.select("doc", "similarity")
        )
        return reports.write("similarity_bands", neighbors.similarity_bands(nearest))

    return _write_summary(
        space,
        reports,
        lambda: publish_split_and_pairs(space, components, reports),
        write_bands,
    )


def _audit_with_lsh(space: TextSpace, reports: ReportStore) -> DataFrame:
    def write_split() -> PublishedSplit:
        components = materialize_components(space, approximate=True)
        published = publish_split_and_pairs(
            space, components, reports, approximate=True
        )
        reports.write("recall", component_recall(space, components))
        return published

    def write_bands() -> DataFrame:
        nearest = materialize(neighbors.approximate_neighbors(space), "nearest").frame
        reports.write(
            "approximate_similarity_histogram", neighbors.similarity_histogram(nearest)
        )
        return reports.write(
            "approximate_similarity_bands", neighbors.similarity_bands(nearest)
        )

    return _write_summary(space, reports, write_split, write_bands)


def _write_summary(
    space: TextSpace,
    reports: ReportStore,
    write_split: Callable[[], PublishedSplit],
    write_bands: Callable[[], DataFrame],
) -> DataFrame:
    """Write the upstream reports concurrently, then write and return the summary metrics."""
    corpus, spec = space.corpus, space.spec
    (manifest, pairs), bands, label_terms = run_concurrently(
        reports.spark,
        write_split,
        write_bands,
        lambda: reports.write(
            "label_terms", shortcuts.label_term_summary(corpus, spec)
        ),
    )
    cluster_sizes = manifest.groupBy("duplicate_cluster").count()
    template_band = bands.filter(col("band") == neighbors.TEMPLATE_BAND)
    split_counts = (
        count_if(col("split") == name).alias(f"{name}_records") for name in SPLITS
    )
    summary = _combine_single_rows(
        exact_duplicate_count(corpus, spec),
        pairs.agg(count("*").alias("near_pairs")),
        cluster_sizes.agg(count_if(col("count") > 1).alias("multi_record_clusters")),
        template_band.agg(null_as_zero(F.sum("records")).alias("template_candidates")),
        label_terms,
        manifest.agg(*split_counts),
    )
    return reports.write("summary", summary)


def _combine_single_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    subqueries = {
        f"_{i}": other.select(struct("*")).scalar() for i, other in enumerate(others)
    }
    return first.withColumns(subqueries).select(
        *first.columns, *(f"{name}.*" for name in subqueries)
    )
