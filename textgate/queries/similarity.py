"""Text similarity queries: TF-IDF vectors, near-duplicate detection and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.functions.text import char_grams
from textgate.operators import clusters, near_duplicates, neighbors, tfidf
from textgate.operators.similarity import TEMPLATE_SIMILARITY, TextSpace, fit_text_space
from textgate.plans import audit, preparation
from textgate.queries.corpus import EXACT_DUPLICATE_COUNT_SQL, LABEL_TERM_SUMMARY_SQL
from textgate.queries.sql_parts import (
    WITH_CLUSTERS,
    WITH_SIMILARITY,
    build_component_cte,
    build_similarity_ctes,
)
from textgate.sources.scratch import new_scratch_path
from textgate.sources.tables import read_corpus, read_table

# Long reports are keyed by position, so record_id is reused to carry the label into each pair.
LONG_REPORTS_SPEC = CorpusSpec(
    position="doc_id", record_id="lang", text="text", label="lang"
)


def build_complaint_space(spark: SparkSession, data_dir: str) -> TextSpace:
    """Fit a vector space on the complaints corpus for similarity search."""
    return fit_text_space(read_corpus(spark, data_dir))


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character n-gram frequencies for each text."""
    return tfidf.compute_term_frequencies(
        read_corpus(spark, data_dir), char_grams(COMPLAINTS.text)
    )


CHAR_NGRAMS_SQL = f"{WITH_SIMILARITY} SELECT * FROM grams"


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the n-grams that occur in at least two records, with their IDF."""
    ngrams = char_grams(COMPLAINTS.text)
    return tfidf.fit_vocabulary(
        read_corpus(spark, data_dir), ngrams, tfidf.MIN_GRAM_DOC_FREQ
    )


NGRAM_VOCABULARY_SQL = f"{WITH_SIMILARITY} SELECT * FROM vocabulary"


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's L2-normalized character n-gram TF-IDF vector."""
    return build_complaint_space(spark, data_dir).weights()


TFIDF_WEIGHTS_SQL = f"{WITH_SIMILARITY} SELECT * FROM weights"


def train_only_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's word TF-IDF vector using a vocabulary fitted on the training split."""
    output_path = new_scratch_path(spark, "word-tfidf")
    return preparation.compute_train_only_tfidf(
        read_corpus(spark, data_dir), output_path
    )


TRAIN_ONLY_TFIDF_SQL = r"""
    WITH counts AS (
        SELECT row_pos, prior_split, term, count(*) AS tf FROM (
            SELECT *, unnest(regexp_extract_all(lower(patient_text_en), '[\pL\pN_]{2,}')) AS term
            FROM complaints) GROUP BY ALL),
    vocabulary AS (
        SELECT term, 1 + ln(
            (1 + (SELECT count(*) FROM complaints WHERE prior_split = 'train'))
            / (1 + count(*))) AS idf
        FROM counts WHERE prior_split = 'train' GROUP BY term)
    SELECT row_pos, term,
           tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY row_pos)) AS weight
    FROM counts JOIN vocabulary USING (term)"""


def nearest_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's exact nearest-neighbor similarity, excluding self-matches."""
    return neighbors.nearest_similarity(build_complaint_space(spark, data_dir))


NEAREST_SIMILARITY_SQL = f"{WITH_SIMILARITY} SELECT row_pos, similarity FROM nearest"


def nearest_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each record's approximate nearest neighbor. Reliable for duplicates and templates."""
    return neighbors.approximate_neighbors(build_complaint_space(spark, data_dir))


def similarity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by similarity band: near duplicate, template candidate or neither."""
    similarities = neighbors.nearest_similarity(
        build_complaint_space(spark, data_dir), exact_from=TEMPLATE_SIMILARITY
    )
    return neighbors.similarity_bands(similarities)


SIMILARITY_BANDS_SQL = f"""{WITH_SIMILARITY}
    SELECT CASE WHEN compared >= 0.9 THEN '>= 0.90' WHEN compared >= 0.8 THEN '0.80-0.89'
                ELSE '< 0.80' END AS band, count(*) AS records
    FROM nearest GROUP BY band"""


def similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of nearest-neighbor similarities with a bin width of 0.05."""
    binned = neighbors.binned_similarity(build_complaint_space(spark, data_dir))
    return neighbors.similarity_histogram(binned)


SIMILARITY_HISTOGRAM_SQL = f"""{WITH_SIMILARITY}
    SELECT bin, bin / 20 AS bin_start, (bin + 1) / 20 AS bin_end, count(*) AS records
    FROM (SELECT least(floor(compared * 20 + 1e-10), 19)::INT AS bin FROM nearest) GROUP BY bin"""


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all record pairs with a cosine similarity of at least 0.90."""
    return near_duplicates.near_duplicate_pairs(build_complaint_space(spark, data_dir))


NEAR_DUPLICATE_PAIRS_SQL = f"""{WITH_SIMILARITY}
    SELECT source_pos, neighbor_pos, a.id AS source_id, b.id AS neighbor_id, similarity FROM scores
    JOIN complaints a ON a.row_pos = source_pos JOIN complaints b ON b.row_pos = neighbor_pos
    WHERE compared >= 0.9"""


def near_duplicate_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate pairs with hash-based approximate search, which may miss a few."""
    output_path = new_scratch_path(spark, "approximate-pairs")
    pairs = audit.find_approximate_pairs(read_corpus(spark, data_dir), output_path)
    return pairs.select("source_pos", "neighbor_pos", "similarity")


def long_text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate pairs of long reports and flag whether their labels match."""
    space = fit_text_space(read_table(spark, data_dir, "documents"), LONG_REPORTS_SPEC)
    return _format_report_pairs(near_duplicates.near_duplicate_pairs(space))


LONG_TEXT_NEAR_DUPLICATES_SQL = f"""
    WITH {build_similarity_ctes("SELECT doc_id, text FROM documents")}
    SELECT a.doc_id AS source_id, b.doc_id AS neighbor_id, similarity,
           a.lang IS NOT DISTINCT FROM b.lang AS same_label
    FROM scores JOIN documents a ON a.doc_id = source_pos
                JOIN documents b ON b.doc_id = neighbor_pos
    WHERE compared >= 0.9"""


def long_text_near_duplicates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate pairs of long reports with hash-based approximate search.

    A few pairs may be missed. The speedup is largest when few texts are similar.
    """
    documents = read_table(spark, data_dir, "documents")
    output_path = new_scratch_path(spark, "long-pairs")
    pairs = audit.find_approximate_pairs(
        documents, output_path, LONG_REPORTS_SPEC, projected=True
    )
    return _format_report_pairs(pairs)


def _format_report_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        col("source_pos").alias("source_id"),
        col("neighbor_pos").alias("neighbor_id"),
        "similarity",
        col("source_id").eqNullSafe(col("neighbor_id")).alias("same_label"),
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's near-duplicate cluster and the cluster size."""
    clustered = clusters.assign_clusters(build_complaint_space(spark, data_dir))
    with_sizes = clusters.with_cluster_sizes(clustered.select("row_pos", "cluster_pos"))
    return with_sizes.select("row_pos", clusters.cluster_name(), "cluster_size")


DUPLICATE_CLUSTERS_SQL = f"""{WITH_CLUSTERS}
    SELECT row_pos, 'cluster-' || root AS duplicate_cluster,
           count(*) OVER (PARTITION BY root) AS cluster_size
    FROM clusters"""


def multi_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clusters with more than one record and flag label conflicts."""
    clustered = clusters.assign_clusters(build_complaint_space(spark, data_dir))
    return clusters.multi_record_clusters(clustered)


MULTI_RECORD_CLUSTERS_SQL = f"""{WITH_CLUSTERS}
    SELECT 'cluster-' || root AS duplicate_cluster, count(*) AS records,
           count(DISTINCT patient_text_en) AS distinct_texts,
           count(*) FILTER (urgency = 'low') AS low_records,
           count(*) FILTER (urgency = 'medium') AS medium_records,
           count(*) FILTER (urgency = 'high') AS high_records,
           sign(low_records) + sign(medium_records) + sign(high_records) > 1 AS labels_clash
    FROM clusters JOIN complaints USING (row_pos) GROUP BY root HAVING count(*) > 1"""


def deduplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each cluster, with the number of near duplicates removed."""
    output_path = new_scratch_path(spark, "deduplicated")
    deduplicated = preparation.remove_near_duplicates(
        read_corpus(spark, data_dir), output_path
    )
    return deduplicated.select("row_pos", "id", "urgency", "removed")


DEDUPLICATE_CLUSTERS_SQL = f"""{WITH_CLUSTERS}
    SELECT c.row_pos, id, urgency, count(*) - 1 AS removed
    FROM clusters JOIN complaints c ON c.row_pos = root GROUP BY ALL"""


def template_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of clusters that appear to be generated from the same template."""
    return clusters.template_families(build_complaint_space(spark, data_dir))


TEMPLATE_FAMILIES_SQL = f"""
    {WITH_CLUSTERS}, {build_component_cte("families", "scores WHERE compared >= 0.8")},
    band AS (
        SELECT root, count(*) AS template_pairs FROM scores JOIN families ON row_pos = source_pos
        WHERE compared >= 0.8 AND compared < 0.9 GROUP BY root)
    SELECT f.root AS first_pos, count(*) AS records, count(DISTINCT c.root) AS clusters,
           template_pairs, count(DISTINCT urgency) AS labels
    FROM families f JOIN clusters c USING (row_pos) JOIN complaints USING (row_pos)
    LEFT JOIN band ON band.root = f.root
    GROUP BY f.root, template_pairs HAVING count(DISTINCT c.root) > 1"""


def template_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to template families by hashing; flag families that span existing splits."""
    output_path = new_scratch_path(spark, "template-members")
    return audit.find_template_members(read_corpus(spark, data_dir), output_path).drop(
        "approximate"
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, near-duplicate pairs, clusters and template candidates in one row."""
    return audit.summarize_duplicates(read_corpus(spark, data_dir))


DUPLICATE_SUMMARY_SQL = f"""{WITH_CLUSTERS}
    SELECT *, (SELECT count(*) FROM scores WHERE compared >= 0.9) AS near_pairs,
        (SELECT count(DISTINCT root) FROM clusters WHERE root <> row_pos) AS multi_record_clusters,
        (SELECT count(*) FROM nearest WHERE compared >= 0.8 AND compared < 0.9)
            AS template_candidates
    FROM ({EXACT_DUPLICATE_COUNT_SQL})"""


def readiness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of label terms and near duplicates to review before training."""
    return audit.summarize_readiness(read_corpus(spark, data_dir))


READINESS_SUMMARY_SQL = f"""{WITH_SIMILARITY}
    SELECT *, (SELECT count(*) FROM scores WHERE compared >= 0.9) AS near_pairs
    FROM ({LABEL_TERM_SUMMARY_SQL})"""
