"""Shared fixtures, including the Spark session and the sample warehouse paths."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.samples import SMALL_FOREST, SYMPTOMS, make_corpus
from textgate.model.bundle import Bundle, save_bundle
from textgate.model.classifier import train
from textgate.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "textgate-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            # The sample traffic spans a DST transition in this zone; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_warehouse_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Path to a dataset of about 200 records, too few to pass the data quality gate."""
    return sample_warehouse_path("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to a dataset of about 2,000 records, just enough to train on."""
    return sample_warehouse_path("sf0.01")


@pytest.fixture(scope="session")
def small_bundle(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Bundle:
    """A saved model bundle trained on one symptom per class."""
    classifier, _ = train(make_corpus(spark, SYMPTOMS * 20), settings=SMALL_FOREST)
    return save_bundle(spark, classifier, str(tmp_path_factory.mktemp("bundle")))


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
