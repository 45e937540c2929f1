"""Small document tables that cover edge cases. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.samples import generate_words
from textgate.sources.tables import create_literal_table

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
WORDS = generate_words(random.Random(0), 3000)


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "a",
    "It's 12  o'clock,\n\n they'll say …",
    "İSTANBUL ΟΔΟΣ é 中文 🙂\0 <|endoftext|>end",
    "x" * 3000,
    "again and again\n" * 40,
    random_text(1, 60),
]
# Exceeds the chunk size that tasks process at a time.
LONG_TEXT = random_text(2, 170_000)
# Includes null ids, duplicate ids and fully duplicated rows.
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
    (None, random_text(3, 30)),
    (None, None),
    (3, "other"),
]
EDGE_CASE_ROWS += [(8, EDGE_CASE_TEXTS[8])] * 2


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_cols: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra dummy columns to test for name collisions."""
    df = create_literal_table(spark, rows, "doc_id bigint, text string")
    return df.withColumns({name: lit("extra") for name in ("odd.`name", *extra_cols)})


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(
    tokenizer: Tokenizer, texts: Iterable[str | None]
) -> list[list[int]]:
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
