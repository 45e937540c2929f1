"""Language identification with a string kernel.

The blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014) counts the distinct byte
n-grams, of every length up to a limit, that two lowercased texts share. It is normalized so that
self-similarity is 1. A one-vs-rest ridge regression is fitted for each language in the Nystroem
feature space spanned by a small set of landmark texts.

A text's scores are `presence @ (landmarks.T @ coefficients)`. The right-hand product is
precomputed, so scoring a batch takes a single multiplication with its presence matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
)

from textgate.errors import InputError, require_columns
from textgate.llm.arrays import (
    HashTable,
    byte_windows,
    iter_text_chunks,
    is_run_start,
    segment_ids,
    make_struct_array,
    unpack_binary,
)
from textgate.llm.columns import (
    WorkerSingleton,
    deterministic_uniform,
    map_texts,
    sanitized_text,
    with_struct_fields,
)
from textgate.session import get_core_count
from textgate.sources.scratch import materialize
from textgate.sources.tables import create_literal_table

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Block size of the dense presence matrices, in texts and n-grams.
BLOCK_TEXTS, BLOCK_GRAMS = 32, 1 << 15
# Cap the task count, since each task returns a landmarks-by-landmarks matrix to the driver.
MAX_TRAINING_TASKS = 16
# Minimum landmarks per language, even if that exceeds the configured count. The minimum is lowered
# as needed to keep the total within MAX_LANGUAGES.
LANGUAGE_LANDMARKS, MAX_LANGUAGES = 3, 2048


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters and size limits for the model and its training sample.

    Attributes:
        longest_gram: Maximum n-gram length, in bytes.
        landmarks: Number of sampled texts to use as landmarks, split evenly across languages.
            More are used if a language would otherwise have too few.
        landmark_bytes: Byte budget for landmarks, which bounds the model size. Landmarks are never
            truncated: selection stops once a language has used its share of the budget, and very
            long texts are considered last.
        training_rows: Maximum number of labelled training texts, split evenly across languages.
        ridge: L2 regularization strength.
    """

    longest_gram: int = 4
    landmarks: int = 256
    landmark_bytes: int = 4 << 20
    training_rows: int = 8_000
    ridge: float = 0.1

    def __post_init__(self) -> None:
        if (
            not 1 <= self.longest_gram <= 6
            or not 0 < self.landmarks <= self.training_rows
        ):
            raise ValueError(
                "Grams have 1 to 6 bytes, and landmarks are some of the training rows"
            )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier with one row of per-language weights for each landmark n-gram."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: HashTable
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return per-language scores for each text: near 1 for its language, otherwise near 0."""
        presence = NgramPresenceMatrix(texts, self.longest_gram)
        return presence.times(self.grams, self.weights.__getitem__, len(self.languages))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the `lang_pred` and `score` columns of `with_language` for a chunk of texts."""
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        scores = np.column_stack(
            [np.where(has_letter, -np.inf, np.inf), self.outputs(texts)]
        )
        best_idx = scores.round(9).argmax(axis=1)
        return make_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(best_idx),
            score=np.where(best_idx, scores.max(axis=1).clip(0, 1).round(6), 0.0),
        )


def with_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score`, clipped to [0, 1].

    Ties go to the language that sorts first. Texts that are null or contain no letters get `und`
    with a score of 0, as do all texts if the model had no training data. Languages not seen in
    training get low scores. Does not trigger a shuffle.
    """
    shared_model = WorkerSingleton(documents.sparkSession, lambda: model)
    predictions = map_texts(
        sanitized_text(documents, text),
        lambda chunk: shared_model.get().predict(chunk),
        "lang_pred string, score double",
    )
    return with_struct_fields(documents, predictions)


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    settings: KernelSettings = KernelSettings(),
) -> LanguageModel:
    """Fit a model on a bounded, deduplicated sample of the labelled texts that contain a letter.

    Sampling is based on a hash of the text, so row order and partitioning do not affect it.

    Raises:
        InputError: The number of languages exceeds `MAX_LANGUAGES` or `settings.training_rows`.
    """
    require_columns(labelled, label)
    examples_df = (
        labelled.select(sanitized_text(labelled, text), col(label).cast("string"))
        .toDF("text", "lang")
        .filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        .withColumn("draw", deterministic_uniform("text"))
    )
    counts_df = examples_df.groupBy("lang").agg(approx_count_distinct("draw"))
    max_languages = min(MAX_LANGUAGES, settings.training_rows)
    language_counts = sorted(counts_df.limit(max_languages + 1).collect())
    if len(language_counts) > max_languages:
        raise InputError(f"{label} has more than {max_languages} values")
    languages = tuple(language for language, _ in language_counts)
    if not languages:
        return LanguageModel((), settings.longest_gram, HashTable(0), np.zeros((0, 0)))

    sample_df = _sample_per_language(
        examples_df, language_counts, settings.training_rows // len(languages)
    )
    landmarks = Landmarks(
        _select_landmark_texts(sample_df, len(languages), settings),
        settings.longest_gram,
    )
    ktk, kty = _normal_equations(sample_df, landmarks, languages)
    weights = landmarks.gram_weights(landmarks.solve_ridge(ktk, kty, settings.ridge))
    return LanguageModel(languages, settings.longest_gram, landmarks.grams, weights)


def _sample_per_language(
    examples_df: DataFrame, language_counts: list[tuple[str, int]], quota: int
) -> DataFrame:
    """Return up to `quota` texts per language with the lowest `draw`, ranked in `place`.

    Rows are pre-filtered by sampling fraction, so few extra rows are shuffled.
    """
    fractions = [(language, 1.5 * quota / count) for language, count in language_counts]
    fractions_df = create_literal_table(
        examples_df.sparkSession, fractions, "lang string, share double"
    )
    sample_df = (
        examples_df.join(broadcast(fractions_df), "lang")
        .filter(col("draw") < col("share"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= quota)
    )
    return materialize(
        sample_df.select("lang", "text", "place"), "language-sample"
    ).frame


def _select_landmark_texts(
    sample_df: DataFrame, num_languages: int, settings: KernelSettings
) -> pa.Array:
    """Select untruncated texts to use as landmarks, at least one per language."""
    min_per_language = min(LANGUAGE_LANDMARKS, MAX_LANGUAGES // num_languages)
    quota = max(settings.landmarks // num_languages, min_per_language)
    text_bytes = octet_length("text")
    byte_budget = settings.landmark_bytes // num_languages
    window = Window.partitionBy("lang").orderBy(
        greatest(text_bytes, lit(byte_budget // 4)), "place"
    )
    ranked_df = sample_df.withColumns(
        {"turn": row_number().over(window), "used": F.sum(text_bytes).over(window)}
    )
    within_limits = (col("turn") <= quota) & (col("used") <= byte_budget)
    selected_rows = (
        ranked_df.filter(within_limits | (col("turn") == 1)).select("text").collect()
    )
    return pa.array(sorted(row.text for row in selected_rows))


def _normal_equations(
    sample_df: DataFrame, landmarks: Landmarks, languages: tuple[str, ...]
) -> list[np.ndarray]:
    """Compute `K.T @ K` and `K.T @ Y` for the sample-by-landmark kernel K and one-hot labels Y."""
    shared_landmarks = WorkerSingleton(sample_df.sparkSession, lambda: landmarks)
    shape = (landmarks.count, landmarks.count + len(languages))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            kernel = np.vstack(
                [
                    shared_landmarks.get().kernel(chunk)
                    for chunk in iter_text_chunks(batch["text"])
                ]
            )
            one_hot = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages))
            ]
            total += kernel.T @ np.hstack([kernel, one_hot])
        yield pa.record_batch({"total": [total.tobytes()]})

    num_partitions = min(get_core_count(sample_df.sparkSession), MAX_TRAINING_TASKS)
    partial_sums = (
        sample_df.repartition(num_partitions)
        .mapInArrow(aggregate_partition, "total binary")
        .collect()
    )
    total = sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
    return np.hsplit(total, [landmarks.count])


class NgramPresenceMatrix:
    """A sparse text-by-n-gram presence matrix for a chunk of texts, with L2-normalized rows.

    Each text is padded with one leading space and enough trailing spaces for an n-gram of every
    length to start at each of its bytes.
    """

    def __init__(self, texts: pa.Array, longest_gram: int) -> None:
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts), " " * (longest_gram - 1), ""
        )
        content, bounds = unpack_binary(padded)
        keys = byte_windows(content).byteswap() >> 8 * (8 - longest_gram)
        keys |= segment_ids(bounds).view(np.uint64) << 8 * longest_gram
        keys[bounds[1:, None] - np.arange(1, longest_gram)] = keys[bounds[:-1], None]
        keys.sort()
        # Shorter n-grams are prefixes of longer ones, so a single sort covers every length.
        self.by_length: list[tuple[np.ndarray, np.ndarray]] = []
        for bits in range(8 * longest_gram, 0, -8):
            keys = keys[is_run_start(keys)]
            self.by_length.append(
                ((keys >> bits).view(np.int64), keys & 2**bits - 1 | 2**bits)
            )
            keys = keys >> 8
        counts = sum(
            np.bincount(rows, minlength=len(texts)) for rows, _ in self.by_length
        )
        self.norms = np.sqrt(counts)

    def times(
        self,
        grams: HashTable,
        get_rows: Callable[[np.ndarray], np.ndarray],
        num_columns: int,
    ) -> np.ndarray:
        """Multiply by a matrix with one row per n-gram in `grams`, ignoring all other n-grams."""
        product = np.zeros((len(self.norms), num_columns))
        for start in range(0, len(product), BLOCK_TEXTS):
            block = product[start : start + BLOCK_TEXTS]
            present = np.zeros((len(block), grams.size + 1), bool)
            for rows, keys in self.by_length:
                block_slice = slice(
                    *np.searchsorted(rows, [start, start + BLOCK_TEXTS])
                )
                present[rows[block_slice] - start, grams.get(keys[block_slice])] = True
            nonzero_columns = np.flatnonzero(present[:, :-1].any(axis=0))
            for columns in np.split(
                nonzero_columns, range(BLOCK_GRAMS, len(nonzero_columns), BLOCK_GRAMS)
            ):
                block += present.take(columns, axis=1).astype(float) @ get_rows(columns)
        return product / self.norms[:, None]


class Landmarks:
    """The texts that span the Nystroem feature space, stored as an n-gram-by-landmark bitmap."""

    def __init__(self, texts: pa.Array, longest_gram: int) -> None:
        presence = NgramPresenceMatrix(texts, longest_gram)
        landmark_idx, keys = map(np.concatenate, zip(*presence.by_length))
        unique_keys, gram_idx = np.unique(keys, return_inverse=True)
        self.count = len(texts)
        self._longest = longest_gram
        self._norms = presence.norms
        self.grams = HashTable.of(unique_keys, np.arange(len(unique_keys)))
        self._bits = np.zeros((len(unique_keys), -(-self.count // 8)), np.uint8)
        np.add.at(
            self._bits,
            (gram_idx, landmark_idx // 8),
            (128 >> landmark_idx % 8).astype(np.uint8),
        )
        self._own_kernel = self.kernel(texts)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between `texts` and the landmarks."""
        presence = NgramPresenceMatrix(texts, self._longest)
        return presence.times(self.grams, self._holding, self.count) / self._norms

    def solve_ridge(self, ktk: np.ndarray, kty: np.ndarray, ridge: float) -> np.ndarray:
        """Solve the ridge normal equations for the landmark-by-language coefficient matrix."""
        eigenvalues, eigenvectors = np.linalg.eigh(self._own_kernel)
        is_positive = eigenvalues > 1e-9
        basis = eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])
        regularized = basis.T @ ktk @ basis + ridge * np.eye(is_positive.sum())
        return basis @ np.linalg.solve(regularized, basis.T @ kty)

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights."""
        scaled = coefficients / self._norms[:, None]
        blocks = np.array_split(
            np.arange(self.grams.size), self.grams.size // BLOCK_GRAMS + 1
        )
        return np.vstack([self._holding(gram_idx) @ scaled for gram_idx in blocks])

    def _holding(self, gram_idx: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[gram_idx], axis=1, count=self.count).astype(
            float
        )
