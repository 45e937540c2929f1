"""Jobs that register models and update the `champion` alias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.model.bundle import save_bundle
from textgate.model.classifier import ForestSettings, train
from textgate.model.registry import ModelRegistry
from textgate.model.run_log import bundle_path
from textgate.operators.data_gate import dataset_fingerprint
from textgate.session import run_concurrently

CHECKSUM_TAGS = ("dataset_md5", "vectorizer_md5", "classifier_md5")


def register_and_promote(
    registry: ModelRegistry, runs: DataFrame, gates: DataFrame
) -> DataFrame:
    """Register runs that passed `promotion_gates`, then promote the latest such version.

    Both steps check the stored state before writing, so the job is idempotent and safe to retry
    after an interruption. Returns the model versions read back from the registry.

    Raises:
        BundleError: The champion is servable but the latest version is not. The alias is unchanged.
    """
    approved_runs = runs.join(gates.filter("passed"), "run_id", "left_semi")
    bundle_path_col = bundle_path().alias("bundle_path")
    registry.register(
        approved_runs.select("run_id", "started_at", *CHECKSUM_TAGS, bundle_path_col)
    )
    latest_version = (
        registry.versions()
        .filter(~col("imported"))
        .agg(F.max("model_version"))
        .first()[0]
    )
    if latest_version is not None:
        registry.promote(latest_version)
    return registry.versions()


def bootstrap_champion(
    registry: ModelRegistry,
    corpus: DataFrame,
    bundle_path: str,
    run_id: int,
    spec: CorpusSpec = COMPLAINTS,
    settings: ForestSettings = ForestSettings(),
) -> int:
    """Train on all valid records, register the model as the champion and return its version.

    There is no holdout set, so no gate applies. This provides an initial model for a new
    deployment; use `plans.lifecycle` for gated promotion.
    """
    (classifier, _), dataset_md5 = run_concurrently(
        corpus.sparkSession,
        lambda: train(corpus.filter(spec.is_valid()), spec, settings),
        lambda: dataset_fingerprint(corpus, spec),
    )
    bundle = save_bundle(corpus.sparkSession, classifier, bundle_path)
    version = registry.register_bundle(bundle, run_id, dataset_md5)
    registry.promote(version)
    return version
