"""Strict reader for JSON exports, where each file may use any supported layout.

All files are first read line by line, which Spark can split across tasks. Files with one flat
object on every line need no second pass. The rest are read whole, one task per file, and split into
record or column fragments that are parsed in parallel. The records are then materialized and
validated per file.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    bool_or,
    col,
    explode_outer,
    inline_outer,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_values,
    struct,
    transform,
    when,
)

from rostermend.operators.rows import ensure_parallelism, union_by_name
from rostermend.sources.file_text import (
    any_nested,
    is_blank,
    parse_json_value,
    strip_byte_order_mark,
)
from rostermend.sources.formats import (
    JSON_ARRAY,
    JSON_COLUMNS,
    JSON_LINES,
    ROWS_PER_ROW_GROUP,
    ExportError,
    ExportFormat,
)
from rostermend.storage.filesystem import escape_glob
from rostermend.storage.scratch import materialize

_OBJECT_TYPE = "map<string,string>"


def read_json_export(
    spark: SparkSession,
    path: str,
    export: ExportFormat,
    layout: str | None,
    may_be_blank: bool,
) -> DataFrame:
    """Read the records of all files as strings, keeping the export's field names.

    Raises ``ExportError`` if any file is invalid or, when ``layout`` is given, has another layout.
    """
    lines_df = spark.read.text(path)
    dfs = [_materialize_records(_parse_lines(lines_df, export))]
    summaries = _collect_file_summaries(dfs[0])
    if not may_be_blank and len(summaries) < max(len(lines_df.inputFiles()), 1):
        raise ExportError(
            f"the {export.source} export in {path} is blank or has a blank file"
        )
    if fallback_paths := [s.path for s in summaries if not _has_records(s)]:
        fallback_df = _materialize_records(
            _read_whole_files(spark, fallback_paths, export)
        )
        dfs = [dfs[0].filter(~col("path").isin(fallback_paths)), fallback_df]
        summaries = [s for s in summaries if _has_records(s)] + _collect_file_summaries(
            fallback_df
        )
    for summary in summaries:
        if error := _get_validation_error(summary, export, layout):
            raise ExportError(
                f"the {export.source} export in {unquote(summary.path)} {error}"
            )
    return union_by_name(dfs).dropna(subset="named").select(*export.columns)


def _materialize_records(df: DataFrame) -> DataFrame:
    return materialize(df, "json-records", group_rows=ROWS_PER_ROW_GROUP)


def _collect_file_summaries(df: DataFrame) -> list[Row]:
    """Collect one summary row per file, the same scale as Spark's own file listing.

    ``named`` is a bitmask of the export fields present in the file.
    """
    by_file = df.groupBy("path", "layout")
    has_errors = bool_or("is_faulty").alias("is_faulty")
    return sorted(by_file.agg(has_errors, bit_or("named").alias("named")).collect())


def _has_records(summary: Row) -> bool:
    """Check if a file parsed into valid records. False for ``{}``, an empty column-oriented file."""
    return not summary.is_faulty and summary.named != 0


def _get_validation_error(
    summary: Row, export: ExportFormat, layout: str | None
) -> str | None:
    if summary.is_faulty:
        return "is not well-formed JSON of flat records"
    if layout not in (None, summary.layout):
        return f"has the layout {summary.layout}"
    if summary.named is None:
        return None
    missing = [
        name for bit, name in enumerate(export.columns) if not summary.named >> bit & 1
    ]
    missing_required = [name for name in missing if name in export.required]
    return f"lacks {', '.join(missing_required)}" if missing_required else None


def _parse_lines(lines_df: DataFrame, export: ExportFormat) -> DataFrame:
    line = col("value")
    # Skip single-line arrays and column-oriented exports; the whole-file pass parses them.
    field_pattern = "|".join(export.columns)
    may_be_record = line.rlike(
        r'\A\s*+\{(?!\s*+"(?:' + field_pattern + r')"\s*+:\s*+\{)'
    )
    json_df = lines_df.filter(~is_blank(line)).select(
        input_file_name().alias("path"),
        lit(JSON_LINES).alias("layout"),
        when(may_be_record, line).alias("text"),
    )
    return _parse_objects(json_df, export)


def _read_whole_files(
    spark: SparkSession, paths: Sequence[str], export: ExportFormat
) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(
        [escape_glob(unquote(path)) for path in paths]
    )
    text = col("text")
    is_array = text.rlike(r"\A\s*+\[")
    elements = transform(
        parse_json_value(text, "array<string>"), lambda x: struct(lit(""), x)
    )
    entries = map_entries(parse_json_value(text, _OBJECT_TYPE))
    fragments = when(is_array, elements.cast("array<struct<key:string,value:string>>"))
    df = files_df.select(
        "path", strip_byte_order_mark(col("content").cast("string")).alias("text")
    )
    df = df.select(
        "path",
        when(is_array, JSON_ARRAY).otherwise(JSON_COLUMNS).alias("layout"),
        fragments.otherwise(entries).alias("pieces"),
    ).withColumn("is_faulty", isnull("pieces"))
    df = df.select(
        "path", "layout", "is_faulty", inline_outer("pieces").alias("field", "text")
    )
    df = materialize(ensure_parallelism(df), "json-pieces")
    has_fragment = isnotnull("field")
    return union_by_name(
        [
            _parse_objects(
                df.filter(has_fragment & (col("layout") == JSON_ARRAY)), export
            ),
            _parse_columns(
                df.filter(has_fragment & (col("layout") == JSON_COLUMNS)), export
            ),
            df.filter(~has_fragment).select("path", "layout", "is_faulty"),
        ]
    )


def _parse_objects(json_df: DataFrame, export: ExportFormat) -> DataFrame:
    """Parse each ``text`` into one record. It must be a JSON object with scalar export fields."""
    names = lit(list(export.columns))

    def get_export_values(obj: Column) -> Column:
        return map_values(map_filter(obj, lambda name, _: array_contains(names, name)))

    values = [col("object")[name] for name in export.columns]
    variants = get_export_values(parse_json_value(col("text"), "map<string,variant>"))
    return json_df.withColumn(
        "object", parse_json_value(col("text"), _OBJECT_TYPE)
    ).select(
        "path",
        "layout",
        (isnull("object") | any_nested(array(*values), variants)).alias("is_faulty"),
        _to_bitmask(
            [map_contains_key("object", name) for name in export.columns]
        ).alias("named"),
        *(
            value.alias(name)
            for name, value in zip(export.columns, values, strict=True)
        ),
    )


def _parse_columns(columns: DataFrame, export: ExportFormat) -> DataFrame:
    """Parse each ``field``'s ``text`` and pivot the values into one record per row label."""
    field, text = col("field"), col("text")
    variants = map_values(parse_json_value(text, "map<string,variant>"))
    is_nested = field.isin(*export.columns) & any_nested(map_values("object"), variants)
    exploded_df = (
        columns.withColumn("object", parse_json_value(text, _OBJECT_TYPE))
        .withColumn("is_faulty", isnull("object") | is_nested)
        .select("path", "layout", "is_faulty", "field", explode_outer("object"))
    )
    bitmask = when(
        isnotnull("key"), _to_bitmask([field == name for name in export.columns])
    )
    records_df = exploded_df.groupBy("path", "layout", "key").agg(
        bool_or("is_faulty").alias("is_faulty"),
        bit_or(bitmask).alias("named"),
        *(
            F.max(when(field == name, col("value"))).alias(name)
            for name in export.columns
        ),
    )
    return records_df.drop("key")


def _to_bitmask(conditions: Sequence[Column]) -> Column:
    return sum(
        condition.cast("int") * (1 << bit) for bit, condition in enumerate(conditions)
    )
