"""Column expressions that parse the full text of an export file into records.

Spark's file readers validate record by record and apply one header to all files. Exports must be
validated per file, each with its own columns, so these expressions take a column of file contents.

Each layout's parser returns a struct, or null if any part of the text is malformed. ``layout``
identifies the layout and ``names`` lists the fields present in the file. ``records`` holds one
array per record, with the values of the requested ``fields`` in order. JSON values are read as
strings unless ``kind`` specifies another data type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    concat,
    create_map,
    exists,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from rostermend.functions.text import empty_to_null
from rostermend.sources.formats import (
    CSV,
    JSON_ARRAY,
    JSON_COLUMNS,
    JSON_LINES,
    STRICT_JSON,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"(?:\r?\n|\z)"


def is_blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(r"(?U)\S")


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def json_array_records(text: Column, fields: Column, kind: str = "string") -> Column:
    """Parse a JSON array of objects: ``[{field: value}, ...]``."""
    return _records_from_objects(
        JSON_ARRAY, parse_json_value(text, f"array<map<string,{kind}>>"), fields
    )


def json_lines_records(text: Column, fields: Column, kind: str = "string") -> Column:
    """Parse JSON Lines: one ``{field: value}`` object per non-blank line."""
    lines = F.filter(split(text, "\n"), lambda line: ~is_blank(line))
    objects = transform(
        lines, lambda line: parse_json_value(line, f"map<string,{kind}>")
    )
    return _records_from_objects(JSON_LINES, objects, fields)


def json_columns_records(text: Column, fields: Column, kind: str = "string") -> Column:
    """Parse column-oriented JSON, ``{field: {row label: value}}``, into one record per label."""
    map_type = f"map<string,{kind}>"

    def transpose(columns: Column) -> Column:
        def append_field(records: Column, field: Column) -> Column:
            values = coalesce(columns[field], create_map().cast(map_type))
            return map_zip_with(
                records, values, lambda _, row, value: array_append(row, value)
            )

        # Zipping maps takes linear time, whereas a lookup per label would be quadratic.
        labels = array_distinct(flatten(transform(map_values(columns), map_keys)))
        empty_records = transform(labels, lambda label: struct(label, array()))
        initial = map_from_entries(empty_records).cast(f"map<string,array<{kind}>>")
        names = map_keys(map_filter(columns, lambda _, values: size(values) > 0))
        parsed = _parse_result(
            JSON_COLUMNS, names, map_values(aggregate(fields, initial, append_field))
        )
        return when(forall(map_values(columns), isnotnull), parsed)

    return _bind_once(parse_json_value(text, f"map<string,{map_type}>"), transpose)


def any_json_records(text: Column, fields: Column, kind: str = "string") -> Column:
    """Parse with the first layout that fits the full text: array, column-oriented or JSON Lines."""
    object_results = (
        parser(text, fields, kind)
        for parser in (json_columns_records, json_lines_records)
    )
    array_result = json_array_records(text, fields, kind)
    return when(text.rlike(r"\A\s*+\["), array_result).otherwise(
        coalesce(*object_results)
    )


def any_nested(strings: Column, variants: Column) -> Column:
    """Check whether any JSON value, given as both a string and a variant, is an object or array.

    Only the variant distinguishes a nested value from a string containing JSON. The variants are
    evaluated only if one of the strings starts with ``{`` or ``[``.
    """
    may_be_nested = exists(
        strings, lambda text: text.startswith("{") | text.startswith("[")
    )
    is_nested = exists(
        variants, lambda value: schema_of_variant(value).rlike("^(OBJECT|ARRAY)")
    )
    return when(may_be_nested, is_nested).eqNullSafe(True)


def csv_records(text: Column, fields: Column) -> Column:
    """Parse CSV in which every record has as many fields as the header.

    Empty lines are skipped and empty values become null.
    """

    def build_result(rows: Column) -> Column:
        header = get(rows, 0)
        body = F.slice(rows, 2, size(rows))
        positions = transform(
            fields, lambda field: array_position(header, field).cast("int") - 1
        )

        def select_fields(indices: Column) -> Column:
            return transform(
                body,
                lambda row: transform(indices, lambda i: empty_to_null(get(row, i))),
            )

        widths_match = forall(rows, lambda row: size(row) == size(header))
        return when(
            widths_match,
            _parse_result(CSV, header, _bind_once(positions, select_fields)),
        )

    lines = array_remove(
        regexp_extract_all(text, lit(rf"\G({_RECORD}){_RECORD_END}")), ""
    )
    quotes_balanced = text.rlike(rf"\A(?:{_RECORD}{_RECORD_END})*+\z")
    return when(
        quotes_balanced, _bind_once(transform(lines, _parse_csv_values), build_result)
    )


PARSERS_BY_LAYOUT = {
    JSON_ARRAY: json_array_records,
    JSON_LINES: json_lines_records,
    JSON_COLUMNS: json_columns_records,
    CSV: csv_records,
}


def _parse_csv_values(record: Column) -> Column:
    def unquote(value: Column) -> Column:
        stripped = regexp_replace(value, r'\A"((?:[^"]++|"")*+)"', "$1")
        unescaped = replace(stripped, lit('""'), lit('"'))
        return when(value.startswith('"'), unescaped).otherwise(value)

    values = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"))
    split_values = split(record, ",")
    return when(record.contains('"'), transform(values, unquote)).otherwise(
        split_values
    )


def parse_json_value(text: Column, kind: str) -> Column:
    """Parse the text as exactly one JSON value, returning null if it is anything else.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an envelope
    where trailing content either causes a syntax error or prevents the ``seal`` field from being
    read. That field is a checksum of the text, so the input cannot forge the end of the envelope.
    """
    checksum = sha2(text, 256)
    envelope = from_json(
        concat(lit('{"enclosed":['), text, lit(',null],"seal":"'), checksum, lit('"}')),
        f"enclosed array<{kind}>, seal string, corrupt string",
        {**STRICT_JSON, "columnNameOfCorruptRecord": "corrupt"},
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (parsed["seal"] == checksum)
        return when(is_valid & (size(parsed["enclosed"]) == 2), parsed["enclosed"][0])

    return _bind_once(envelope, unwrap)


def _records_from_objects(layout: str, objects: Column, fields: Column) -> Column:
    def build_result(records: Column) -> Column:
        names = array_distinct(flatten(transform(records, map_keys)))
        values = transform(
            records, lambda row: transform(fields, lambda field: row[field])
        )
        return when(forall(records, isnotnull), _parse_result(layout, names, values))

    return _bind_once(objects, build_result)


def _parse_result(layout: str, names: Column, records: Column) -> Column:
    return struct(
        lit(layout).alias("layout"), names.alias("names"), records.alias("records")
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside conditionals.
    """
    return transform(array(value), func)[0]
