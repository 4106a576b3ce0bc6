"""Tests for raw export file validation and parsing. All corrupt inputs are synthetic."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from rostermend.catalog import all_queries
from rostermend.sources import formats, raw_files
from rostermend.storage.stored_table import StoredTable
from tests import by_hand
from tests.support import to_multiset, column, create_df, read_rows

QUERIES = all_queries()
GRANT_JSON = '{"user": "a", "OU": "/", "region": "N"}'
GRANTS_CSV_HEADER = "assignedToUser,orgUnit"

VALIDATION_CASES = [
    ("json_array", None, "empty", None),
    ("json_array", "\ufeff \r\n\t", "empty", None),
    ("json_array", "[]", "ok", 0),
    ("json_array", f"\ufeff [{GRANT_JSON}, {{}}]\n", "ok", 2),
    (
        "json_array",
        '[{"user": null}, {"OU": null, "region": {"nested": [1]}}]',
        "ok",
        2,
    ),
    ("json_array", "[{}]", "missing_column", None),
    ("json_array", f"[{GRANT_JSON.replace('OU', 'ou')}]", "missing_column", None),
    ("json_array", GRANT_JSON, "malformed", None),
    ("json_array", "null", "malformed", None),
    ("json_array", f"[{GRANT_JSON},]", "malformed", None),
    ("json_array", f"[{GRANT_JSON}, null]", "malformed", None),
    ("json_array", f"[{GRANT_JSON}, 1]", "malformed", None),
    ("json_array", f'[{GRANT_JSON}, ""]', "malformed", None),
    ("json_array", f"[[{GRANT_JSON}]]", "malformed", None),
    ("json_array", f"[{GRANT_JSON}] done", "malformed", None),
    ("json_array", f"[{GRANT_JSON}]]}}", "malformed", None),
    (
        "json_array",
        f'[{GRANT_JSON}],null],"is_sealed":true,"seal":""}} junk',
        "malformed",
        None,
    ),
    ("json_array", f"[{GRANT_JSON}],[{GRANT_JSON}]", "malformed", None),
    ("json_array", f"[{GRANT_JSON}]".replace('"', "'"), "malformed", None),
    ("json_array", f"[{GRANT_JSON}]".replace('"N"', "NaN"), "malformed", None),
    ("json_array", f"[{GRANT_JSON}]".replace('"N"', "007"), "malformed", None),
    ("json_array", f"[{GRANT_JSON}]".replace("N", "N\n"), "malformed", None),
    ("json_array", f"[{GRANT_JSON}]".replace("N", "\\x"), "malformed", None),
    ("json_lines", f"{GRANT_JSON}\r\n \r\n{GRANT_JSON}", "ok", 2),
    ("json_lines", f"{GRANT_JSON}{GRANT_JSON}", "malformed", None),
    ("json_lines", f"{GRANT_JSON},\n{GRANT_JSON}", "malformed", None),
    ("json_lines", f"[{GRANT_JSON}]", "malformed", None),
    ("json_lines", GRANT_JSON.replace(",", ",\n"), "malformed", None),
    ("json_columns", "{}", "ok", 0),
    ("json_columns", '{"user": {}}', "ok", 0),
    (
        "json_columns",
        '{"user":{"a":1}, "OU":{"b":1}, "region":{"a":1}, "x":{"c":1}}',
        "ok",
        3,
    ),
    (
        "json_columns",
        '{"user": {"a": 1}, "OU": {"a": 1}, "region": {}}',
        "missing_column",
        None,
    ),
    (
        "json_columns",
        '{"user": {"a": 1}, "OU": {"a": 1}, "region": null}',
        "malformed",
        None,
    ),
    ("json_columns", GRANT_JSON, "malformed", None),
    ("csv", GRANTS_CSV_HEADER, "ok", 0),
    ("csv", f'\n{GRANTS_CSV_HEADER}\r\n\r\n"a\n\nb",\n,\n5" disk,/', "ok", 3),
    ("csv", "try again later\n", "missing_column", None),
    ("csv", f" {GRANTS_CSV_HEADER}\n", "missing_column", None),
    ("csv", f"{GRANTS_CSV_HEADER}\na", "malformed", None),
    ("csv", f"{GRANTS_CSV_HEADER}\na,b,", "malformed", None),
    ("csv", f"{GRANTS_CSV_HEADER}\na,b\n \n", "malformed", None),
    ("csv", f'{GRANTS_CSV_HEADER}\na,"b\n', "malformed", None),
    ("csv", f'{GRANTS_CSV_HEADER}\na,"b""', "malformed", None),
    ("csv", "orgUnit\na,b", "malformed", None),
    ("xml", "<grants/>", "malformed", None),
]


def files(spark, *layouts_and_texts):
    rows = [
        (
            file_id,
            "held_grants" if layout == "csv" else "wanted_grants",
            layout,
            None,
            text,
        )
        for file_id, (layout, text) in enumerate(layouts_and_texts)
    ]
    return create_df(spark, "export_files", rows)


def test_validation_assigns_status_and_quarantines_invalid_files(spark, folder):
    quarantine = StoredTable(spark, folder)
    validated_df = raw_files.validate_all_files(
        files(spark, *(case[:2] for case in VALIDATION_CASES)), quarantine
    )
    actual = [
        (*VALIDATION_CASES[row.file_id][:2], row.status, row.n_records)
        for row in validated_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(VALIDATION_CASES)
    rejected = [
        (text, status) for _, text, status, _ in VALIDATION_CASES if status != "ok"
    ]
    assert to_multiset(quarantine.read().select("content", "status")) == to_multiset(
        rejected
    )
    assert {"lacks OU", "wanted_grants is never xml"} < set(
        column(quarantine.read(), "reason")
    )


def test_validates_files_scanned_from_storage(spark, tmp_path, folder):
    (tmp_path / "whole.json").write_text(f"[{GRANT_JSON}]")
    (tmp_path / "twice.json").write_text(f"[{GRANT_JSON}]" * 2)
    files_df = raw_files.scan_files(
        spark, folder, formats.WANTED_GRANTS, formats.JSON_ARRAY
    )
    status_df = raw_files.check_files(files_df).selectExpr(
        "right(file_id, 10)", "status"
    )
    assert to_multiset(status_df) == to_multiset(
        [("whole.json", "ok"), ("twice.json", "malformed")]
    )


def test_json_scalars_are_parsed_as_strings(spark):
    text = (
        '[{"user": 12345678901234567890123, "OU": true, "region": " 007 \\u00e9\\n"}]'
    )
    validated_df = raw_files.check_files(files(spark, ("json_array", text)))
    assert to_multiset(
        raw_files.accepted_records(validated_df, formats.WANTED_GRANTS)
    ) == to_multiset([(0, "12345678901234567890123", "true", " 007 é\n")])


def test_default_role_applies_only_when_role_column_is_missing(spark):
    texts = [
        f'{GRANTS_CSV_HEADER}\n" a ""b"",\\",""',
        f"role,{GRANTS_CSV_HEADER}\n,NA,null",
    ]
    validated_df = raw_files.check_files(
        files(spark, *(("csv", text) for text in texts))
    )
    assert to_multiset(
        raw_files.accepted_records(validated_df, formats.HELD_GRANTS, role="Desk")
    ) == to_multiset([(0, ' a "b",\\', None, "Desk"), (1, "NA", "null", None)])


def test_files_with_many_records_or_long_values_are_not_truncated(spark):
    size = 50_000
    columns = {
        name: {i: f"{name}{i}" for i in range(size)}
        for name in ("user", "OU", "region")
    }
    long_value = '"' + 'x"",\n' * size + '"'
    large_files_df = files(
        spark,
        ("json_columns", json.dumps(columns)),
        ("json_lines", f"{GRANT_JSON}\n" * size),
        ("csv", f"{GRANTS_CSV_HEADER}\n{long_value},/\n" + '"a",/\n' * (size - 1)),
    )
    assert column(raw_files.check_files(large_files_df), "n_records") == [size] * 3


@pytest.mark.parametrize(
    ("query", "source"),
    [
        ("read_roster_exports", "roster"),
        ("read_account_exports", "accounts"),
        ("read_wanted_grant_exports", "wanted_grants"),
        ("read_held_grant_exports", "held_grants"),
    ],
)
def test_parsed_records_match_stdlib_reference(spark, data_dir, query, source):
    expected = by_hand.load_valid_rows(read_rows(data_dir, "export_files"), source)
    assert expected
    assert to_multiset(QUERIES[query](spark, data_dir)) == to_multiset(expected)


def test_validation_statuses_and_ingest_counts_match_stdlib_reference(spark, data_dir):
    expected_statuses = []
    n_files = Counter()
    n_records = Counter()
    for file in read_rows(data_dir, "export_files"):
        status, records = by_hand.parse_file(file)
        record_count = None if records is None else len(records)
        expected_statuses.append(
            (file["file_id"], file["source"], status, record_count)
        )
        n_files[file["source"], status] += 1
        n_records[file["source"], status] += len(records or [])
    expected_totals = [(*key, count, n_records[key]) for key, count in n_files.items()]
    assert to_multiset(
        QUERIES["validate_export_files"](spark, data_dir)
    ) == to_multiset(expected_statuses)
    assert to_multiset(QUERIES["stream_export_ingest"](spark, data_dir)) == to_multiset(
        expected_totals
    )


def test_detects_layout_from_content_and_rejects_nested_values(spark):
    columnar_json = '{"user": {"0": "a"}, "OU": {"0": "/"}, "region": {"0": "N"}}'
    cases = [
        (f"\ufeff [{GRANT_JSON}]", "json_array", "ok"),
        (columnar_json, "json_columns", "ok"),
        (GRANT_JSON, "json_lines", "ok"),
        (GRANT_JSON.replace('"N"', '"[N]", "extra": {"a": []}'), "json_lines", "ok"),
        (GRANT_JSON.replace('"N"', '["N"]'), "json_lines", "nested_value"),
        (f"[{GRANT_JSON}]".replace('"N"', "{}"), "json_array", "nested_value"),
        (columnar_json.replace('"N"', "[]"), "json_columns", "nested_value"),
        (f"{columnar_json}\n{columnar_json}", "json_lines", "nested_value"),
        ('[{"user": "a"}]', "json_array", "missing_column"),
        (f"[{GRANT_JSON}]\n[{GRANT_JSON}]", None, "malformed"),
        (None, None, "empty"),
    ]
    rows = [
        (file_id, "wanted_grants", "csv", None, case[0])
        for file_id, case in enumerate(cases)
    ]
    files_df = create_df(spark, "export_files", rows)
    validated_df = raw_files.check_unlabelled_files(
        files_df, [formats.WANTED_GRANTS]
    ).sort("file_id")
    assert [(row.layout, row.status) for row in validated_df.collect()] == [
        case[1:] for case in cases
    ]


def test_unlabelled_and_labelled_files_yield_same_records(spark, sample_tables):
    records_df = QUERIES["load_unlabelled_exports"](spark, sample_tables).drop(
        "detected_layout"
    )
    users_df, grants_df = (
        records_df.filter(records_df.source == name)
        for name in ("roster", "wanted_grants")
    )
    assert to_multiset(users_df.drop("source")) == to_multiset(
        QUERIES["read_roster_exports"](spark, sample_tables)
    )
    assert to_multiset(
        grants_df.select("file_id", "email", "org", "region")
    ) == to_multiset(QUERIES["read_wanted_grant_exports"](spark, sample_tables))
