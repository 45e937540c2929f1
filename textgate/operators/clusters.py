"""Near-duplicate clusters: connected components of the text similarity graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    replace,
    when,
)

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.functions.logic import null_as_false, alias_columns
from textgate.functions.text import digest
from textgate.operators.joins import join_groups
from textgate.operators.similarity import (
    NEAR_DUPLICATE_SIMILARITY,
    TEMPLATE_SIMILARITY,
    TextSpace,
)
from textgate.operators.similarity.blocking import (
    build_candidate_groups,
    build_component_groups,
)
from textgate.operators.similarity.search import (
    find_text_components,
    compute_match_stats,
)
from textgate.sources.scratch import materialize

NAME_PREFIX = "cluster-"


def cluster_name() -> Column:
    """Format `cluster_pos` as the `duplicate_cluster` name used in reports."""
    name = concat(lit(NAME_PREFIX), col("cluster_pos").cast("string"))
    return name.alias("duplicate_cluster")


def cluster_position() -> Column:
    """Parse `cluster_pos` from a `duplicate_cluster` name."""
    return replace("duplicate_cluster", lit(NAME_PREFIX)).cast("long")


def assign_clusters(
    space: TextSpace,
    threshold: float = NEAR_DUPLICATE_SIMILARITY,
    approximate: bool = False,
) -> DataFrame:
    """Return the corpus with `cluster_pos`, the minimum position in each record's cluster.

    Membership is transitive, so the similarity of two members may be below the threshold. A record
    with no matches, such as one with blank text, forms a singleton cluster.

    With `approximate`, the search runs in near-linear time. In rare cases it splits a true
    cluster, but it never merges distinct clusters.
    """
    groups = build_candidate_groups(space, threshold, approximate)
    return with_clusters(space, find_text_components(space, groups, threshold))


def materialize_components(
    space: TextSpace,
    threshold: float = NEAR_DUPLICATE_SIMILARITY,
    approximate: bool = False,
) -> DataFrame:
    """Materialize the texts' (node, component) table for reuse, using only spanning edges."""
    components = find_text_components(
        space, build_candidate_groups(space, threshold, approximate), threshold
    )
    return materialize(components, "components").frame


def with_clusters(space: TextSpace, components: DataFrame) -> DataFrame:
    """Add `cluster_pos` to the corpus from the (node, component) table of its texts."""
    doc_components = components.withColumnRenamed("node", "doc").join(
        space.repeated_texts().select("doc"), "doc", "full"
    )
    return (
        space.per_record(doc_components)
        .withColumn("cluster_pos", coalesce("component", "doc", space.spec.position))
        .drop("component", "doc", "copies")
    )


def with_cluster_sizes(
    clustered: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Add `cluster_size` to a DataFrame with the position and `cluster_pos` columns."""
    records = materialize(clustered, "clusters").frame
    sizes = (
        records.groupBy("cluster_pos")
        .agg(count("*").alias("cluster_size"))
        .filter(col("cluster_size") > 1)
    )
    return join_groups(
        records,
        materialize(sizes, "sizes"),
        "cluster_pos",
        size="cluster_size",
        salt=spec.position,
    ).fillna(1, "cluster_size")


def multi_record_clusters(
    clustered: DataFrame, spec: CorpusSpec = COMPLAINTS
) -> DataFrame:
    """Return clusters with multiple records, with class counts and a label conflict flag."""
    class_conditions = {
        f"{name}_records": col(spec.label) == name for name in spec.classes
    }
    num_classes = sum((col(column) > 0).cast("int") for column in class_conditions)
    return (
        clustered.groupBy("cluster_pos")
        .agg(
            count("*").alias("records"),
            count_distinct(digest(spec.text)).alias("distinct_texts"),
            *(
                count_if(condition).alias(column)
                for column, condition in class_conditions.items()
            ),
        )
        .filter(col("records") > 1)
        .select(
            cluster_name(),
            "records",
            "distinct_texts",
            *class_conditions,
            (num_classes > 1).alias("labels_clash"),
        )
    )


def template_families(space: TextSpace, approximate: bool = False) -> DataFrame:
    """Find families of two or more clusters connected at the template similarity threshold.

    Families, their clusters and their template pairs are computed in one pass over the candidates.
    With `approximate`, a family may be split in rare cases.

    Returns:
        first_pos, records, clusters, template_pairs, labels.
    """
    groups = build_candidate_groups(space, TEMPLATE_SIMILARITY, approximate)
    if not (groups.is_disjoint or groups.is_single):
        # Overlapping buckets would count a pair several times.
        groups = build_component_groups(
            space, find_text_components(space, groups, TEMPLATE_SIMILARITY)
        )
    match_stats = compute_match_stats(
        space,
        groups,
        TEMPLATE_SIMILARITY,
        NEAR_DUPLICATE_SIMILARITY,
        with_families=True,
    )
    doc_stats = match_stats.select(
        "doc",
        *alias_columns(
            first_pos=col("family"), _cluster=col("component"), _pairs=col("alike")
        ),
    )
    position = col(space.spec.position)
    return (
        space.per_record(doc_stats, "inner")
        .groupBy("first_pos")
        .agg(
            count("*").alias("records"),
            count_if(position == col("_cluster")).alias("clusters"),
            F.sum(when(position == col("doc"), col("_pairs"))).alias("template_pairs"),
            count_distinct(space.spec.label).alias("labels"),
        )
        .filter(col("clusters") > 1)
    )


def family_members(clustered: DataFrame, spec: CorpusSpec = COMPLAINTS) -> DataFrame:
    """Return each record's family and whether it spans more than one of the corpus's splits.

    Returns:
        position, first_pos (its `cluster_pos`), family_size, crosses_splits.
    """
    first_pos = col("cluster_pos").alias("first_pos")
    records = materialize(
        clustered.select(spec.position, first_pos, spec.split), "members"
    ).frame
    family_aggs = alias_columns(
        family_size=count("*"), crosses=F.min(spec.split) != F.max(spec.split)
    )
    families = (
        records.groupBy("first_pos").agg(*family_aggs).filter(col("family_size") > 1)
    )
    families_table = materialize(families, "families")
    return join_groups(
        records, families_table, "first_pos", size="family_size", salt=spec.position
    ).select(
        spec.position,
        "first_pos",
        *alias_columns(
            family_size=coalesce("family_size", lit(1)),
            crosses_splits=null_as_false("crosses"),
        ),
    )
