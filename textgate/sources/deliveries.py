"""Parse records from delivered files, given as a DataFrame of `path` and binary `content`.

Headers and parse errors vary between deliveries, and Spark's file readers cannot handle them per
file. The content is parsed with built-in expressions instead, so it never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_remove,
    col,
    concat,
    from_json,
    get,
    lit,
    make_valid_utf8,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    substr,
    substring_index,
    transform,
    try_variant_get,
    when,
)

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.functions.logic import null_as_false
from textgate.functions.text import has_content
from textgate.sources import files
from textgate.sources.tables import PUBLISHED_COLUMNS

CSV, JSONL = ".csv", ".jsonl"
BYTE_ORDER_MARK = "\ufeff"
# Possessive quantifiers match fields of any length without backtracking or recursion.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
CSV_RECORD_PATTERN = rf"({CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+)\r?(?:\n|\z)"
# JSON value types accepted for each column type.
JSON_TYPE_PATTERNS = {
    "string": "^STRING",
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_file_store(spark: SparkSession, root: str) -> DataFrame:
    """Read all non-empty files under `root` as relative `path`, `content` and `modified_at`."""
    prefix = files.qualify_path(spark, root) + "/"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(root))
    )
    return files_df.select(
        substr("path", lit(len(prefix) + 1)).alias("path"),
        "content",
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def parse_csv_header() -> Column:
    """Parse the first CSV record in `content` into an array of column names."""
    first_record = regexp_extract(
        _decode_content(), rf"\A(?:\r?\n)*+{CSV_RECORD_PATTERN}", 1
    )
    return transform(_fields(first_record), _unquote)


def has_csv_columns(*names: str) -> Column:
    """Check whether the CSV header in `content` contains all the given column names."""
    return size(array_except(lit(list(names)), parse_csv_header())) == 0


def parse_first_line_names() -> Column:
    """Parse the comma-separated names on the first line of `content`, ignoring the rest."""
    line = substring_index(col("content").cast("string"), "\n", 1)
    header = regexp_replace(make_valid_utf8(line), rf"\A{BYTE_ORDER_MARK}|\r\z", "")
    names = transform(
        split(header, ","), lambda name: regexp_replace(name, r'(?s)\A"(.*)"\z', "$1")
    )
    return when(header != "", names).otherwise(array())


def check_headers(
    files_df: DataFrame,
    expected_columns: Collection[str] = tuple(PUBLISHED_COLUMNS),
    spec: CorpusSpec = COMPLAINTS,
) -> DataFrame:
    """Validate each CSV file's header against the expected columns, ignoring order.

    A file passes if it has the text and label columns, the only ones a model requires.
    """
    has_text, has_label = (
        array_contains("names", name) for name in (spec.text, spec.label)
    )
    unexpected_columns = F.filter("names", lambda name: ~name.isin(*expected_columns))
    return (
        files_df.filter(col("path").endswith(CSV))
        .select("path", parse_first_line_names().alias("names"))
        .select(
            "path",
            size("names").alias("columns_found"),
            size(array_except(lit(list(expected_columns)), "names")).alias(
                "missing_columns"
            ),
            size(unexpected_columns).alias("unexpected_columns"),
            has_text.alias("has_text"),
            has_label.alias("has_label"),
            (has_text & has_label).alias("passed"),
        )
    )


def parse_csv_records(files_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse CSV files into one row per record, with `path` and the schema's columns.

    Columns are resolved by name from each file's header. Unquoted empty fields, missing columns and
    invalid numbers become null; quoted empty fields become empty strings. Empty lines are skipped.
    """
    return _parse_numbered_csv_records(files_df, schema).drop("record_no")


def _parse_numbered_csv_records(
    files_df: DataFrame, schema: Mapping[str, str]
) -> DataFrame:
    column_indices = [array_position("names", name).cast("int") - 1 for name in schema]
    values = (
        _try_cast_field(_unquote(get("fields", col("places")[index])), data_type).alias(
            name
        )
        for index, (name, data_type) in enumerate(schema.items())
    )
    records = array_remove(
        regexp_extract_all(_decode_content(), lit(CSV_RECORD_PATTERN), 1), ""
    )
    return (
        files_df.withColumn("names", parse_csv_header())
        .withColumn("places", array(*column_indices))
        .select("path", "places", posexplode(records).alias("number", "record"))
        .filter(col("number") > 0)
        .select("path", "places", "number", _fields(col("record")).alias("fields"))
        .select("path", col("number").cast("long").alias("record_no"), *values)
    )


def parse_jsonl_records(files_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse JSON Lines files into one row per non-blank line.

    A line that is not exactly one JSON object is flagged `malformed` and has null fields. A value
    of the wrong type becomes null without affecting the other fields.

    Returns:
        path, line_no (1-based, counting blank lines), malformed and the schema's columns.
    """
    return _parse_json_lines(files_df, split(_decode_content(), "\n"), schema)


def parse_numbered_records(files_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse CSV and JSON Lines files into numbered records, choosing the format by extension.

    See `parse_csv_records` and `parse_jsonl_records` for the parsing rules.

    Returns:
        path, record_no (1-based, excluding header and blank lines), malformed and the schema's
        columns.
    """
    csv_files, jsonl_files = (
        files_df.filter(col("path").endswith(ext)) for ext in (CSV, JSONL)
    )
    jsonl_df = _parse_json_lines(
        jsonl_files, F.filter(split(_decode_content(), "\n"), has_content), schema
    )
    csv_df = _parse_numbered_csv_records(csv_files, schema).withColumn(
        "malformed", lit(False)
    )
    return jsonl_df.withColumnRenamed("line_no", "record_no").unionByName(csv_df)


def _parse_json_lines(
    files_df: DataFrame, lines: Column, schema: Mapping[str, str]
) -> DataFrame:
    # Spark stops parsing after a line's first JSON value. To detect trailing content, wrap the
    # line in an object that must end with the line's own hash.
    line_hash = md5("line")
    wrapped_json = concat(
        lit('{"items":['), "line", lit('],"seal":"'), line_hash, lit('"}')
    )
    variant_fields = ", ".join(f"`{name}`: variant" for name in schema)
    parsed = from_json(
        wrapped_json,
        f"items array<struct<{variant_fields}>>, seal string",
        STRICT_JSON_OPTIONS,
    )
    is_single_value = null_as_false(
        (col("parsed.seal") == line_hash) & (size("parsed.items") == 1)
    )

    def extract_field(name: str, data_type: str) -> Column:
        variant = col("item")[name]
        type_matches = schema_of_variant(variant).rlike(JSON_TYPE_PATTERNS[data_type])
        return when(type_matches, try_variant_get(variant, "$", data_type)).alias(name)

    return (
        files_df.select("path", posexplode(lines).alias("number", "line"))
        .filter(has_content("line"))
        .withColumn("parsed", parsed)
        .withColumn("item", when(is_single_value, get("parsed.items", 0)))
        .select(
            "path",
            (col("number").cast("long") + 1).alias("line_no"),
            col("item").isNull().alias("malformed"),
            *(extract_field(name, data_type) for name, data_type in schema.items()),
        )
    )


def _decode_content() -> Column:
    text = make_valid_utf8(col("content").cast("string"))
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _fields(record: Column) -> Column:
    return regexp_extract_all(
        concat(lit(","), record), lit(f",({CSV_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({QUOTED_TEXT_PATTERN})"?', "$1")
    return when(field.startswith('"'), replace(unquoted, lit('""'), lit('"'))).when(
        field != "", field
    )


def _try_cast_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    return when(text.rlike(r"\A[-+.0-9eE]+\z"), text.try_cast(data_type))
