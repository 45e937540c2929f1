"""Predefined reports that run each operator on a data directory's `documents` or `pages` table.

Tokenizer files are read from `$TOKENIZER_DIR`. Each `..._SQL` constant is the DuckDB equivalent of
the query defined above it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    when,
)

from textgate.llm.alignment.counting import align_tokenizers
from textgate.llm.alignment.sides import load_tokenizer_adapter
from textgate.llm.bpe import with_round_trip
from textgate.llm.columns import use_small_batches, sanitized_text
from textgate.llm.jaccard.join import cluster_documents
from textgate.llm.language_id import LanguageModel, fit_language_model, with_language
from textgate.llm.packing import PackingSettings, pack_documents
from textgate.llm.pseudonyms import with_pseudonyms
from textgate.llm.repetition import with_repetition_metrics
from textgate.llm.search.ranking import rank_documents
from textgate.llm.token_counts import with_token_counts
from textgate.llm.token_store.writer import StoreSettings, write_token_store
from textgate.llm.url_filter import ALLOW, BLOCK, UrlRule, with_url_verdicts
from textgate.llm.vocabulary import load_vocabulary
from textgate.session import ensure_parallelism
from textgate.sources.scratch import new_scratch_path
from textgate.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
PACKING_SETTINGS = PackingSettings(end_id=2)
STORE_SETTINGS = StoreSettings(end_id=1)
TOP_K_DOCUMENTS = 10
HELD_OUT_FOLDS = 5
# Spark redacts the value of any config key that contains "secret".
PSEUDONYM_KEY_CONF = "spark.textgate.pseudonyms.secret"

SITE_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Hostname patterns for gambling and drug spam. They apply only when no site rule matches.
SPAM_RULES = tuple(
    UrlRule(BLOCK, host, fallback=True)
    for host in ("*casino*", "*cheap?pills*", "*viagra*")
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning across all cores if it has only a few files.

    This is the reports' shared entry point, so it also applies `use_small_batches` to the session.
    """
    use_small_batches(spark)
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    counts_df = with_token_counts(
        read_documents(spark, data_dir), load_vocabulary(BYTE_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        octet_length(sanitized_text(counts_df, "text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_pretokens",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and the site `rule` or fallback `spam_pattern` that matched."""
    pages = read_table(spark, data_dir, "pages")
    verdicts_df = with_url_verdicts(pages, SITE_RULES + SPAM_RULES, bare_hosts=False)
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("spam_pattern"),
    )


URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), spam(pattern) AS (
    VALUES ('*casino*'), ('*cheap?pills*'), ('*viagra*')
), matched AS (
    SELECT *,
        (SELECT site || prefix FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
            ORDER BY length(site || prefix) DESC LIMIT 1) AS rule,
        (SELECT pattern FROM spam WHERE host GLOB pattern
            ORDER BY length(pattern) DESC, pattern LIMIT 1) AS pattern
    FROM parts
)
SELECT page_id, host, path, rule,
    coalesce(verdict, CASE WHEN pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
    CASE WHEN rule IS NULL THEN pattern END AS spam_pattern
FROM matched LEFT JOIN sites ON rule = site || prefix
"""


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from training. Null IDs are held out."""
    fold = crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS
    return coalesce(fold == 0, lit(True))


def language_model(documents: DataFrame) -> LanguageModel:
    """Train a language classifier on the `lang` labels, excluding held-out documents."""
    return fit_language_model(documents.filter(~is_held_out()))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Use the `held_out` rows to measure accuracy."""
    documents = read_documents(spark, data_dir)
    predictions_df = with_language(documents, language_model(documents))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and decoded text."""
    encoded_df = with_round_trip(
        read_documents(spark, data_dir), load_vocabulary(BYTE_TOKENIZER)
    )
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster ID and link count."""
    return cluster_documents(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


JACCARD_LINKS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[start:start + 4] FOR start IN range(1, greatest(len(words) - 4, 1) + 1)])
            AS shingle
    FROM words
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(partner) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""


def get_or_create_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key in the session's `PSEUDONYM_KEY_CONF`, storing a random one if it is unset.

    A generated key is lost when the session ends. After that, its pseudonyms cannot be reversed or
    linked to those of another run.
    """
    spark.conf.set(
        PSEUDONYM_KEY_CONF, spark.conf.get(PSEUDONYM_KEY_CONF, secrets.token_hex(32))
    )
    return spark.conf.get(PSEUDONYM_KEY_CONF).encode()


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the kind and span of each PII finding."""
    return with_pseudonyms(
        read_documents(spark, data_dir), get_or_create_pseudonym_key(spark)
    ).select(
        "doc_id",
        col("pseudonymized").alias("text"),
        size("findings").cast("long").alias("n_findings"),
        "findings",
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition metrics and its quality filter result."""
    return with_repetition_metrics(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_words",
        "longest_repeat",
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece's position and token ID CRC-32."""
    sequences_df = pack_documents(
        documents, load_vocabulary(WORD_TOKENIZER), PACKING_SETTINGS
    )
    piece_token_ids = substring("token_ids", 4 * col("offset") + 1, 4 * col("length"))
    return sequences_df.select("*", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context_size",
        "step_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_manifest` for all documents."""
    return packing_manifest(read_documents(spark, data_dir))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    adapters = load_tokenizer_adapter(BYTE_TOKENIZER), load_tokenizer_adapter(
        PIECE_TOKENIZER
    )
    alignment = align_tokenizers(
        read_documents(spark, data_dir), *adapters, keep_groups=hash_groups
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked documents for each `benchmark` item, to find possible contamination."""
    items = read_table(spark, data_dir, "benchmark")
    return rank_documents(read_documents(spark, data_dir), items, TOP_K_DOCUMENTS)


_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""
BENCHMARK_RANKINGS_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM counts
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus GROUP BY term, documents
), dampings AS (
    SELECT doc_id, 100 - 75 + 75 * sum(tf) * documents // terms AS m
    FROM counts, corpus GROUP BY doc_id, documents, terms
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN counts USING (term) JOIN weights USING (term) JOIN dampings USING (doc_id)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= {TOP_K_DOCUMENTS}
"""


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets, lengths and checksums."""
    documents = read_documents(spark, data_dir)
    store_path = new_scratch_path(spark, "token-store")
    store = write_token_store(
        documents, store_path, load_vocabulary(WORD_TOKENIZER), STORE_SETTINGS
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return store.read().select("doc_id", "start", "n_tokens", checksum)
