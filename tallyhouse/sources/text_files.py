"""Read CSV and JSON exports with a declared schema, preserving malformed records."""

import uuid

from pyspark.sql import DataFrame, SparkSession

RAW_RECORD = "_raw_record"

# RFC 4180: header row, quotes escaped by doubling and multiline fields. Whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_text_export(
    spark: SparkSession, path: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Read ``csv`` or ``json`` (JSON Lines) files in permissive mode.

    :data:`RAW_RECORD` holds the raw text of records that do not match the schema and is otherwise
    null. In CSV, an unquoted empty field is null and a quoted one is an empty string. Multiline
    CSV files are not splittable across tasks, so deliver large exports as multiple files.
    """
    if file_format == "csv":
        # Use a nullValue that matches no field, otherwise Spark reads empty strings as null.
        options = {**CSV_DIALECT, "nullValue": uuid.uuid4().hex, **options}
    elif file_format != "json":
        raise ValueError(f"Text exports are csv or json, not {file_format}")
    reader = spark.read.format(file_format).schema(f"{schema}, {RAW_RECORD} string")
    return reader.load(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD, **options
    )
