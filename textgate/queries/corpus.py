"""Corpus profiling queries: columns, classes, text lengths, label terms, subgroups, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgate.operators import duplicates, labels, ordering, profile, shortcuts
from textgate.plans import audit, ingest, preparation
from textgate.queries.sql_parts import (
    CLASSES,
    UNNEST_CLASSES,
    HAS_LABEL_TERM,
    HAS_OWN_LABEL_TERM,
    IS_VALID,
    contains_word,
)
from textgate.sources.corpus_csv import write_corpus_csv
from textgate.sources.scratch import new_scratch_path
from textgate.sources.tables import read_corpus


def export_corpus(spark: SparkSession, data_dir: str) -> str:
    """Write the unmodified corpus table in its published CSV format and return the path."""
    path = new_scratch_path(spark, "corpus-csv")
    write_corpus_csv(read_corpus(spark, data_dir), path)
    return path


def load_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each working column after a CSV round trip."""
    csv_path = export_corpus(spark, data_dir)
    return ingest.load_and_profile(spark, csv_path, new_scratch_path(spark, "profile"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute working column statistics directly from the table, without writing output."""
    working_df = profile.working_view(read_corpus(spark, data_dir))
    return profile.describe_columns(working_df.drop("row_pos"))


COLUMN_PROFILE_SQL = """
    WITH numbers AS (
        SELECT unnest(['id', 'symptom_days', 'pain_score', 'temperature_c']) AS column_name,
               nullif(unnest([id, symptom_days, pain_score, temperature_c]), 'NaN'::DOUBLE) AS v
        FROM complaints),
    strings AS (
        SELECT unnest(['patient_text_en', 'urgency', 'age_group', 'sex', 'channel', 'prior_split'])
                   AS column_name,
               unnest([patient_text_en, urgency, age_group, sex, channel, prior_split]) AS v
        FROM complaints)
    SELECT column_name, count(v) AS non_nulls, count(*) - count(v) AS nulls, avg(v) AS mean,
           stddev_samp(v) AS std, min(v) AS min_number,
           list(v ORDER BY v)[1 + floor((count(v) - 1) * 0.25 + 0.5)::BIGINT] AS q25,
           list(v ORDER BY v)[1 + floor((count(v) - 1) * 0.50 + 0.5)::BIGINT] AS q50,
           list(v ORDER BY v)[1 + floor((count(v) - 1) * 0.75 + 0.5)::BIGINT] AS q75,
           max(v) AS max_number, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
    FROM numbers GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, count(v) AS non_nulls, count(*) - count(v) AS nulls,
           min(v) FILTER (column_name <> 'patient_text_en') AS min_text,
           max(v) FILTER (column_name <> 'patient_text_en') AS max_text
    FROM strings GROUP BY column_name"""


def working_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus without its two translation columns."""
    return profile.working_view(read_corpus(spark, data_dir))


WORKING_VIEW_SQL = (
    "SELECT * EXCLUDE (patient_text_ckb, patient_text_fa) FROM complaints"
)


def corpus_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for the ID, text and numeric columns."""
    columns = ["id", "patient_text_en", "symptom_days", "pain_score", "temperature_c"]
    return profile.approximate_profile(read_corpus(spark, data_dir), columns)


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a zero-based index in file order."""
    records = read_corpus(spark, data_dir).select("row_pos", "id")
    return ordering.row_index(records, ["row_pos"]).select("row_pos", "row_index", "id")


ROW_INDEX_SQL = """
    SELECT row_pos, row_number() OVER (ORDER BY row_pos) - 1 AS row_index, id FROM complaints"""


def field_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields required for experiment design are available."""
    return profile.field_readiness(read_corpus(spark, data_dir))


FIELD_READINESS_SQL = """
    SELECT *, if(non_nulls > 0, 'Available', 'Missing') AS status FROM (
        SELECT unnest(['Text', 'Target', 'Record ID', 'Patient ID', 'Timestamp', 'Institution'])
                   AS field,
               unnest([1, 2, 3, 4, 5, 6]) AS field_order,
               unnest([count(patient_text_en), count(urgency), count(id), 0, 0, 0]) AS non_nulls
        FROM complaints)"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs and texts, identified by hash."""
    return duplicates.duplicate_keys(read_corpus(spark, data_dir))


DUPLICATE_KEYS_SQL = """
    SELECT column_name, sha256(v) AS key_hash, count(*) AS records, min(row_pos) AS first_pos,
           count(DISTINCT urgency) AS labels
    FROM (SELECT *, unnest(['id', 'patient_text_en']) AS column_name,
                 unnest([id::VARCHAR, patient_text_en]) AS v FROM complaints)
    WHERE v IS NOT NULL GROUP BY column_name, v HAVING count(*) > 1"""


def exact_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose text exactly duplicates that of an earlier record."""
    return duplicates.exact_duplicate_count(read_corpus(spark, data_dir))


EXACT_DUPLICATE_COUNT_SQL = """
    SELECT count(*) AS records, count(*) - count(DISTINCT [patient_text_en]) AS exact_duplicates
    FROM complaints"""


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the first record and counting the duplicates removed."""
    output_path = new_scratch_path(spark, "deduplicated")
    deduplicated = preparation.remove_exact_duplicates(
        read_corpus(spark, data_dir), output_path
    )
    return deduplicated.select("row_pos", "id", "patient_text_en", "urgency", "removed")


DEDUPLICATE_SQL = """
    SELECT row_pos, id, patient_text_en, urgency, count(*) OVER copies - 1 AS removed
    FROM complaints WINDOW copies AS (PARTITION BY patient_text_en)
    QUALIFY row_pos = min(row_pos) OVER copies"""


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table, mapping each label to its product class."""
    output_path = new_scratch_path(spark, "model-table")
    return preparation.build_model_table(read_corpus(spark, data_dir), output_path)


MAP_LABELS_SQL = """
    SELECT row_pos, patient_text_en AS text, urgency, classification FROM complaints
    JOIN (VALUES ('low', 'normal'), ('medium', 'atencao'), ('high', 'urgente'))
        AS names(urgency, classification) USING (urgency)"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and share for each label."""
    return profile.label_distribution(read_corpus(spark, data_dir))


LABEL_DISTRIBUTION_SQL = """
    SELECT urgency, count(*) AS records, count(*) / sum(count(*)) OVER () AS share
    FROM complaints GROUP BY urgency"""


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the largest class size to the smallest."""
    return profile.class_imbalance(read_corpus(spark, data_dir))


CLASS_IMBALANCE_SQL = f"""
    SELECT max(records) AS largest, min(records) AS smallest, max(records) / min(records) AS ratio
    FROM ({LABEL_DISTRIBUTION_SQL}) WHERE urgency IN {CLASSES}"""


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training set's majority class for every test record."""
    return labels.majority_baseline(read_corpus(spark, data_dir))


MAJORITY_BASELINE_SQL = f"""
    SELECT row_pos, urgency, (
        SELECT urgency FROM complaints WHERE prior_split = 'train' AND {IS_VALID}
        GROUP BY urgency ORDER BY count(*) DESC, urgency LIMIT 1) AS prediction
    FROM complaints WHERE prior_split = 'test' AND {IS_VALID}"""


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's text length and flag outliers within each label."""
    return profile.text_lengths(read_corpus(spark, data_dir))


TEXT_LENGTHS_SQL = """
    SELECT row_pos, urgency, characters,
           characters < q1 - 1.5 * (q3 - q1) OR characters > q3 + 1.5 * (q3 - q1) AS is_outlier
    FROM (SELECT *, quantile_cont(characters, 0.25) OVER (PARTITION BY urgency) AS q1,
                    quantile_cont(characters, 0.75) OVER (PARTITION BY urgency) AS q3
          FROM (SELECT *, length(patient_text_en) AS characters FROM complaints))"""


def length_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of text length per label."""
    return profile.length_boxplot(read_corpus(spark, data_dir))


LENGTH_BOXPLOT_SQL = f"""
    SELECT urgency, count(*) AS records, quantile_cont(characters, 0.25) AS q1,
           quantile_cont(characters, 0.5) AS median, quantile_cont(characters, 0.75) AS q3,
           min(characters) FILTER (NOT is_outlier) AS lower_whisker,
           max(characters) FILTER (NOT is_outlier) AS upper_whisker,
           count(*) FILTER (is_outlier) AS outliers
    FROM ({TEXT_LENGTHS_SQL}) WHERE characters IS NOT NULL GROUP BY urgency"""


def length_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median text length per label."""
    return length_boxplot(spark, data_dir).select("urgency", "median")


LENGTH_MEDIAN_SQL = f"SELECT urgency, median FROM ({LENGTH_BOXPLOT_SQL})"


def label_term_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each record's text contains any label term, and one matching its label."""
    return shortcuts.label_term_records(read_corpus(spark, data_dir))


LABEL_TERM_RECORDS_SQL = f"""
    SELECT row_pos, id, urgency, {HAS_LABEL_TERM} AS has_label_term,
           {HAS_OWN_LABEL_TERM} AS has_matching_label_term
    FROM complaints"""


def label_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records containing any label term, and those with a term matching their label."""
    return shortcuts.label_term_summary(read_corpus(spark, data_dir))


LABEL_TERM_SUMMARY_SQL = f"""
    SELECT count(*) FILTER (has_label_term) AS term_records,
           count(*) FILTER (has_matching_label_term) AS matching_term_records,
           matching_term_records / nullif(term_records, 0) AS matching_share
    FROM ({LABEL_TERM_RECORDS_SQL})"""


def term_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by detected label term and true label."""
    return shortcuts.term_target_counts(read_corpus(spark, data_dir))


TERM_TARGET_COUNTS_SQL = f"""
    SELECT term, urgency, count(*) FILTER ({contains_word("term")}) AS records
    FROM (SELECT *, {UNNEST_CLASSES} AS term FROM (SELECT {UNNEST_CLASSES} AS urgency))
    LEFT JOIN complaints USING (urgency) GROUP BY term, urgency"""


def subgroup_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label prevalence within each age group of at least 20 records."""
    return shortcuts.subgroup_prevalence(read_corpus(spark, data_dir))


SUBGROUP_PREVALENCE_SQL = """
    SELECT *, records / group_total AS share FROM (
        SELECT age_group, urgency, count(*) AS records,
               (sum(count(*)) OVER (PARTITION BY age_group))::BIGINT AS group_total
        FROM complaints GROUP BY age_group, urgency)
    WHERE group_total >= 20"""


def subgroup_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age groups with the highest and lowest prevalence of high urgency."""
    return shortcuts.subgroup_extremes(read_corpus(spark, data_dir))


SUBGROUP_EXTREMES_SQL = f"""
    WITH high AS (
        SELECT * EXCLUDE (urgency) FROM ({SUBGROUP_PREVALENCE_SQL}) WHERE urgency = 'high')
    (SELECT 'highest' AS extreme, * FROM high ORDER BY share DESC, age_group NULLS FIRST LIMIT 1)
    UNION ALL (SELECT 'lowest', * FROM high ORDER BY share, age_group NULLS FIRST LIMIT 1)"""


def balance_shortcut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit class balance and potential shortcut features for each class."""
    return audit.audit_class_balance(
        read_corpus(spark, data_dir), new_scratch_path(spark, "balance")
    )


BALANCE_SHORTCUT_AUDIT_SQL = f"""
    SELECT * FROM (
        SELECT urgency, count(*) AS records, count(*) / min(count(*)) OVER () AS ratio_to_smallest,
               quantile_cont(length(patient_text_en), 0.5) AS median_characters,
               count(*) FILTER ({HAS_LABEL_TERM}) AS term_records,
               count(*) FILTER ({HAS_OWN_LABEL_TERM}) AS matching_term_records
        FROM complaints WHERE urgency IN {CLASSES} GROUP BY urgency)
    LEFT JOIN (
        SELECT urgency,
               first(age_group ORDER BY share DESC, age_group NULLS FIRST) AS highest_age_group,
               max(share) AS highest_share,
               first(age_group ORDER BY share, age_group NULLS FIRST) AS lowest_age_group,
               min(share) AS lowest_share
        FROM ({SUBGROUP_PREVALENCE_SQL}) GROUP BY urgency) USING (urgency)"""
