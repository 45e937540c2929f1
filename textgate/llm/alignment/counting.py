"""Count token links across a corpus with an external merge sort and aggregate them per document.

1. Each task aligns its texts and buffers their links. A full buffer is spilled: it is sorted and
   radix-partitioned by the low bits of the B id (the `digit`) into compressed runs, which are
   written to a scratch table.
2. The runs of each digit are merged in multiple passes until a single run holds its counts.
3. The merged run is cogrouped with the spilled runs, whose records map the counts back to documents.

Links and pairs stay packed in binary runs until the final output. Even a very frequent id takes only
one entry per paired id in each run, and no task receives more than about `fan_in` runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textgate.llm.alignment.links import Aligner
from textgate.llm.alignment.runs import (
    COUNTS_SCHEMA,
    DOCUMENT_BITS,
    ID_BITS,
    RECORDS_SCHEMA,
    PairCounts,
    expand,
    encode_link_records,
    merge,
    partition_into_runs,
)
from textgate.llm.alignment.sides import TokenizerAdapter
from textgate.llm.arrays import iter_row_chunks
from textgate.llm.columns import WorkerSingleton, select_id_and_text
from textgate.session import get_task_count
from textgate.sources.scratch import materialize

STATS_SCHEMA = "n_a long, n_b long, n_groups long, n_links long"
# Each row is either a document (`place` is its index within the spill) or a run (`digit` is set).
SPILL_SCHEMA = f"""
    spill long, place long, id long, {STATS_SCHEMA}, groups string, digit int, {COUNTS_SCHEMA}, {RECORDS_SCHEMA}"""
CONTRIBUTION_COLUMNS = ("n_best", "count_sum")
# Half of a record's document index range, leaving headroom for the last chunk of a spill.
MAX_SPILL_DOCUMENTS = 2**DOCUMENT_BITS // 2


@dataclass(frozen=True)
class SpillSettings:
    """Limits on per-task memory use. These never affect the results.

    Attributes:
        buffered_links: Number of buffered links (8 bytes each) that triggers a spill.
        radix_bits: Each spill is partitioned into up to `2**radix_bits` runs.
        fan_in: Approximate number of runs merged at a time.
    """

    buffered_links: int = 4_000_000
    radix_bits: int = 5
    fan_in: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.radix_bits <= 16 or self.fan_in < 2:
            raise ValueError(
                "A digit has 0 to 16 bits, and a merge takes at least two runs"
            )


class AlignmentResult(NamedTuple):
    """The output of `align_tokenizers`.

    Attributes:
        documents: One row per document, with `doc_id`; its token (`n_a`, `n_b`), group and link
            counts; `n_best`, the number of its links whose pair has `is_best` set; `count_sum`, the
            sum of its links' corpus-wide pair counts; and its serialized `groups`.
        pairs: One row per linked id pair, with `a_id`, `b_id`, the link `count`, and `is_best`:
            whether this is the highest count for that B id. The best pairs map B ids to A ids.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    documents: DataFrame,
    tokenizer_a: Callable[[], TokenizerAdapter],
    tokenizer_b: Callable[[], TokenizerAdapter],
    text_col: str = "text",
    id_col: str = "doc_id",
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    settings: SpillSettings = SpillSettings(),
) -> AlignmentResult:
    """Encode each text, prefixed with a space, with two tokenizers and link overlapping tokens.

    A group is the span between consecutive token boundaries shared by both tokenizers. A text that
    is null, empty or does not round-trip through both tokenizers has no tokens, and gets zero counts
    and empty `groups`. All pairs tied for a B id's highest count are marked as best. Every row is
    counted as a document, even if its id is null or duplicated. Other columns are dropped. Empty
    input produces empty DataFrames.

    Args:
        documents: The input corpus.
        tokenizer_a, tokenizer_b: Tokenizer factories from `load_tokenizer_adapter`.
        text_col, id_col: Names of the text and document id columns.
        keep_groups: Transform applied to the groups before they are stored, such as a digest. Groups
            are serialized as `a1,a2|b1;a3|b2,b3` and are several times larger than the text. By
            default they are stored in full.
        settings: Buffer and merge sizes.
    """
    spark = documents.sparkSession
    aligner = WorkerSingleton(spark, lambda: Aligner(tokenizer_a(), tokenizer_b()))
    spills_df = _align_and_spill(
        select_id_and_text(documents, id_col, text_col), aligner, settings
    )
    materialized = materialize(
        spills_df.withColumn("groups", keep_groups(col("groups"))),
        "spills",
        spills=count_if(col("place") == 0),
    )
    runs_df = materialized.frame.where(col("digit").isNotNull())
    num_bundles = max(1, math.ceil(materialized.totals["spills"] / settings.fan_in))
    counts_df = materialize(
        _merge(runs_df, num_bundles, settings.fan_in), "pair-counts"
    ).frame
    contributions_df = _sum_contributions(
        _compute_contributions(runs_df, counts_df, num_bundles)
    )
    doc_stats_df = (
        materialized.frame.where(col("place").isNotNull())
        .join(contributions_df.hint("merge"), ["spill", "place"], "left")
        .fillna(0, CONTRIBUTION_COLUMNS)
        .select(
            col("id").alias("doc_id"),
            *StructType.fromDDL(STATS_SCHEMA).names,
            *CONTRIBUTION_COLUMNS,
            "groups",
        )
    )
    return AlignmentResult(doc_stats_df, _unpack_pair_counts(counts_df))


def _align_and_spill(
    texts_df: DataFrame, aligner: WorkerSingleton[Aligner], settings: SpillSettings
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(SPILL_SCHEMA))

    def build_spill_batch(buffer: list[np.ndarray], spill_id: int) -> pa.RecordBatch:
        runs = partition_into_runs(np.concatenate(buffer), settings.radix_bits)
        return pa.RecordBatch.from_pylist(
            [run | {"spill": spill_id} for run in runs], schema
        )

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if aligner.get().id_count > 2**ID_BITS:
            raise ValueError(f"A tokenizer may have at most {2**ID_BITS} ids")
        spill_id = TaskContext.get().partitionId() << 32
        buffer = []
        num_docs = 0
        for rows, texts in iter_row_chunks(batches):
            a_ids, b_ids, stats = aligner.get().align(texts)
            doc_indices = num_docs + np.arange(len(rows))
            num_docs = num_docs + len(rows)
            buffer.append(
                encode_link_records(
                    a_ids, b_ids, np.repeat(doc_indices, stats["n_links"])
                )
            )
            key_columns = {
                "spill": pa.repeat(spill_id, len(rows)),
                "place": doc_indices,
                "id": rows["id"],
            }
            null_columns = {
                field.name: pa.nulls(len(rows), field.type) for field in schema
            }
            yield pa.record_batch(null_columns | key_columns | stats, schema)
            if (
                sum(map(len, buffer)) >= settings.buffered_links
                or num_docs >= MAX_SPILL_DOCUMENTS
            ):
                yield build_spill_batch(buffer, spill_id)
                spill_id, buffer, num_docs = spill_id + 1, [], 0
        if buffer:
            yield build_spill_batch(buffer, spill_id)

    return texts_df.mapInArrow(align_partition, SPILL_SCHEMA)


def _spill_bundle_id(num_bundles: int) -> Column:
    return pmod(xxhash64("spill"), num_bundles).cast("int").alias("bundle")


def _merge(runs_df: DataFrame, num_bundles: int, fan_in: int) -> DataFrame:
    """Merge the runs into one run of counts per digit. Each pass leaves one per digit and bundle."""

    def merge_bundle(key: tuple[pa.Scalar, pa.Scalar], bundle: pa.Table) -> pa.Table:
        merged = {"digit": key[0], "bundle": key[1]} | merge(bundle.to_pylist())
        return pa.table({name: [value] for name, value in merged.items()})

    level_df = runs_df.select("digit", _spill_bundle_id(num_bundles), "pairs", "links")
    while True:
        partitioned_df = level_df.repartition(
            get_task_count(runs_df.sparkSession), "digit", "bundle"
        )
        level_df = partitioned_df.groupBy("digit", "bundle").applyInArrow(
            merge_bundle, level_df.schema
        )
        if num_bundles == 1:
            return level_df.drop("bundle")
        num_bundles = math.ceil(num_bundles / fan_in)
        level_df = level_df.withColumn("bundle", col("bundle") % num_bundles)


def _compute_contributions(
    runs_df: DataFrame, counts_df: DataFrame, num_bundles: int
) -> DataFrame:
    """Compute each spilled run's partial sums of `CONTRIBUTION_COLUMNS` for its spill's documents."""
    output_ddl = "spill long, n_best binary, count_sum binary"
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def compute_partial_sums(bundle: pa.Table, merged: pa.Table) -> pa.Table:
        pair_counts = PairCounts(*merged.to_pylist())
        rows = [
            {"spill": run["spill"]} | pair_counts.contributions(run)
            for run in bundle.to_pylist()
        ]
        return pa.Table.from_pylist(rows, schema)

    records_df = runs_df.select(
        "digit",
        _spill_bundle_id(num_bundles),
        "spill",
        "pairs",
        *StructType.fromDDL(RECORDS_SCHEMA).names,
    )
    replicated_df = counts_df.withColumn(
        "bundle", explode(sequence(lit(0), lit(num_bundles - 1)))
    )
    cogrouped = records_df.groupBy("digit", "bundle").cogroup(
        replicated_df.groupBy("digit", "bundle")
    )
    return cogrouped.applyInArrow(compute_partial_sums, output_ddl)


def _sum_contributions(contributions_df: DataFrame) -> DataFrame:
    """Sum `CONTRIBUTION_COLUMNS` by `spill` and `place`, up to each spill's last linked document."""

    def sum_across_digits(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        partial_sums = {
            name: list(map(expand, table[name].to_pylist()))
            for name in CONTRIBUTION_COLUMNS
        }
        num_docs = max(map(len, partial_sums["count_sum"]))
        totals = {name: np.zeros(num_docs, np.int64) for name in CONTRIBUTION_COLUMNS}
        for name, total in totals.items():
            for partial_sum in partial_sums[name]:
                total[: len(partial_sum)] += partial_sum
        return pa.table(
            {"spill": pa.repeat(key[0], num_docs), "place": np.arange(num_docs)}
            | totals
        )

    schema = "spill long, place long, n_best long, count_sum long"
    return contributions_df.groupBy("spill").applyInArrow(sum_across_digits, schema)


def _unpack_pair_counts(counts_df: DataFrame) -> DataFrame:
    def unpack_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair_counts in map(PairCounts, batch.to_pylist()):
                columns = [
                    pair_counts.a_ids,
                    pair_counts.b_ids,
                    pair_counts.counts,
                    pair_counts.is_best,
                ]
                yield pa.record_batch(columns, ["a_id", "b_id", "count", "is_best"])

    return counts_df.mapInArrow(
        unpack_runs, "a_id long, b_id long, count long, is_best boolean"
    )
