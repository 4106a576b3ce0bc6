"""Parse and validate raw export files, which arrive in mixed layouts and may be malformed.

Loading is all-or-nothing per file: a partial load would make the remaining records look missing.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    format_string,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from rostermend.operators.rows import ensure_parallelism
from rostermend.sources.file_text import (
    PARSERS_BY_LAYOUT,
    any_json_records,
    any_nested,
    is_blank,
    strip_byte_order_mark,
)
from rostermend.sources.formats import EXPORT_FORMATS, JSON_LINES, ExportFormat
from rostermend.storage.scratch import materialize
from rostermend.storage.stored_table import StoredTable

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_COLUMN = "missing_column"
NESTED_VALUE = "nested_value"


def scan_files(
    spark: SparkSession, path: str, export: ExportFormat, layout: str
) -> DataFrame:
    """Read each file under ``path`` as a row: ``file_id`` (its path), source, layout, content."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            col("path").alias("file_id"),
            lit(export.source).alias("source"),
            lit(layout).alias("layout"),
            col("content").cast("string").alias("content"),
        )
    )


def check_files(
    files: DataFrame, formats: Sequence[ExportFormat] = EXPORT_FORMATS
) -> DataFrame:
    """Parse each file without a shuffle and add a validation ``status``.

    An ``ok`` file gets its ``records``, record count and field ``names``. A rejected file retains
    its ``content`` and gets a ``reason``.
    """
    text = col("text")
    fields = col("expected.fields")
    layouts = dict.fromkeys(layout for export in formats for layout in export.layouts)
    layout_cases = (
        when(col("layout") == layout, PARSERS_BY_LAYOUT[layout](text, fields))
        for layout in layouts
    )
    return _with_validation_status(
        _parse_files(files, formats, coalesce(*layout_cases)), is_nested=lit(False)
    )


def check_unlabelled_files(
    files: DataFrame, formats: Sequence[ExportFormat]
) -> DataFrame:
    """Validate JSON files like ``check_files``, inferring ``layout`` from their content.

    A file with an object or array as a field value is rejected, as it may use a different layout.
    """
    parse_records = partial(any_json_records, col("text"), col("expected.fields"))
    parsed_df = _parse_files(
        files.withColumn("layout", lit(JSON_LINES)), formats, parse_records()
    )
    is_nested = any_nested(
        flatten("parsed.records"), flatten(parse_records("variant")["records"])
    )
    return _with_validation_status(
        parsed_df.withColumn("layout", col("parsed.layout")), is_nested
    )


def rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their status, reason and content."""
    return validated_df.filter(col("status") != OK).drop(
        "names", "records", "n_records"
    )


def accepted_records(
    validated_df: DataFrame,
    export: ExportFormat,
    *passthrough_columns: str,
    **defaults: str
) -> DataFrame:
    """Return the typed records from one source's valid files, with their ``file_id``.

    ``passthrough_columns`` lists additional file-level columns to keep. ``defaults`` supplies
    values for optional fields that a file omits.
    """

    def get_field_value(index: int, name: str) -> Column:
        raw_value = col("record")[index]
        if name in defaults:
            return when(array_contains("names", name), raw_value).otherwise(
                defaults[name]
            )
        return raw_value

    columns = (
        export.typed(name, get_field_value(i, name))
        for i, name in enumerate(export.columns)
    )
    # A plain explode makes Spark infer a filter that parses each file a second time.
    return (
        validated_df.filter(col("source") == export.source)
        .withColumn("record", explode_outer("records"))
        .filter(col("record").isNotNull())
        .select("file_id", *passthrough_columns, *columns)
    )


def screen_files(
    files: DataFrame,
    quarantine: StoredTable,
    *formats: ExportFormat,
    check: Callable = check_files
) -> DataFrame:
    """Validate the files of the given exports once and quarantine the rejected ones."""
    selected_df = files.filter(
        col("source").isin([export.source for export in formats])
    )
    validated_df = materialize(
        check(ensure_parallelism(selected_df), formats), "checked-files"
    )
    quarantine.replace(rejected_files(validated_df))
    return validated_df


def validate_all_files(files: DataFrame, quarantine: StoredTable) -> DataFrame:
    """Return the validation status of every file from any source, and quarantine rejected files."""
    validated_df = materialize(
        check_files(ensure_parallelism(files)).drop("records"), "file-verdicts"
    )
    quarantine.replace(rejected_files(validated_df))
    return validated_df.select("file_id", "source", "status", "n_records")


def _parse_files(
    files: DataFrame, formats: Sequence[ExportFormat], records: Column
) -> DataFrame:
    parser_inputs = {
        "text": strip_byte_order_mark(col("content")),
        "expected": _expected_fields(formats),
    }
    return files.withColumns(parser_inputs).withColumn(
        "parsed", when(isnotnull("expected"), records)
    )


def _with_validation_status(files: DataFrame, is_nested: Column) -> DataFrame:
    text = col("text")
    parsed = col("parsed")
    status = col("status")
    layout = coalesce("layout", lit("JSON"))
    missing_columns = array_except("expected.required", parsed["names"])
    # JSON without records has no field names, so skip the required-column check.
    has_header_or_records = size(parsed["names"]) + size(parsed["records"]) > 0
    has_missing_columns = has_header_or_records & (size(missing_columns) > 0)
    status_expr = (
        when(is_blank(text), EMPTY)
        .when(parsed.isNull(), MALFORMED)
        .when(has_missing_columns, MISSING_COLUMN)
        .when(is_nested, NESTED_VALUE)
        .otherwise(OK)
    )
    reason = (
        when(status == EMPTY, "the file has no content")
        .when(
            col("expected").isNull(),
            format_string("%s is never %s", "source", "layout"),
        )
        .when(status == MALFORMED, format_string("not well-formed %s", layout))
        .when(
            status == MISSING_COLUMN,
            concat(lit("lacks "), array_join(missing_columns, ", ")),
        )
        .when(status == NESTED_VALUE, "a field holds an object or an array")
    )
    records = when(status == OK, parsed["records"])
    return files.withColumn("status", status_expr).select(
        *(
            name
            for name in files.columns
            if name not in ("content", "text", "expected", "parsed")
        ),
        "status",
        reason.alias("reason"),
        when(status != OK, col("content")).alias("content"),
        parsed["names"].alias("names"),
        records.alias("records"),
        array_size(records).cast("bigint").alias("n_records"),
    )


def _expected_fields(formats: Sequence[ExportFormat]) -> Column:
    """Return a file's expected and required fields, or null if its layout is not allowed."""
    cases = (
        when(
            (col("source") == export.source) & col("layout").isin(*export.layouts),
            struct(
                lit(list(export.columns)).alias("fields"),
                lit(export.required).alias("required"),
            ),
        )
        for export in formats
    )
    return coalesce(*cases)
