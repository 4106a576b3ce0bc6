"""Tests for reading and writing export files. The malformed files are synthetic test data."""

import json

import pytest

from rostermend.sources import exports, formats
from rostermend.sources.exports import ExportError
from tests import school
from tests.support import to_multiset, create_df

RECORDS = [dict(zip(formats.ROSTER.columns, row)) for row in school.ROSTER]
ACCOUNTS_HEADER = ",".join(formats.ACCOUNTS.columns)


def to_json(records, layout):
    if layout == formats.JSON_LINES:
        return "\n".join(map(json.dumps, records))
    if layout == formats.JSON_ARRAY:
        return json.dumps(records, indent=1)
    return json.dumps(
        {name: dict(enumerate(row[name] for row in records)) for name in records[0]}
    )


@pytest.mark.parametrize("layout", formats.JSON_LAYOUTS)
def test_every_json_layout_yields_same_roster(spark, tmp_path, folder, layout):
    (tmp_path / "first.json").write_text("\ufeff" + to_json(RECORDS[:4], layout))
    (tmp_path / "second.json").write_text(
        to_json([{"x": 1, **r} for r in RECORDS[4:]], layout)
    )
    assert to_multiset(exports.read_roster(spark, folder, layout)) == to_multiset(
        school.ROSTER
    )


def test_mixed_json_layouts_are_auto_detected(spark, tmp_path, folder):
    for i, layout in enumerate(formats.JSON_LAYOUTS):
        (tmp_path / f"50% of [{layout}] ü.json").write_text(
            to_json(RECORDS[i::3], layout)
        )
    (tmp_path / "no records.json").write_text("[]")
    (tmp_path / "no columns.json").write_text("{}")
    assert to_multiset(exports.read_roster(spark, folder)) == to_multiset(school.ROSTER)


def test_empty_export_round_trips(spark, folder):
    exports.write_export(create_df(spark, "roster", []), formats.ROSTER, folder)
    assert exports.read_roster(spark, folder).isEmpty()


@pytest.mark.parametrize("layout", formats.JSON_LAYOUTS)
def test_missing_json_field_fails_but_null_is_allowed(spark, tmp_path, layout):
    (tmp_path / "null").write_text(
        to_json([{"user": "a", "OU": None, "region": 7}], layout)
    )
    (tmp_path / "absent").write_text(to_json([{"user": "a", "region": 7}], layout))
    null_field_df = exports.read_wanted_grants(spark, f"{tmp_path}/null", layout)
    assert to_multiset(null_field_df) == to_multiset([("a", None, "7")])
    with pytest.raises(Exception, match="lacks OU"):
        exports.read_wanted_grants(spark, f"{tmp_path}/absent", layout).collect()


@pytest.mark.parametrize("layout", formats.JSON_LAYOUTS)
def test_truncated_json_export_fails(spark, tmp_path, folder, layout):
    (tmp_path / "roster.json").write_text(to_json(RECORDS, layout)[:-9])
    with pytest.raises(Exception, match="not well-formed|FAILED_READ_FILE"):
        exports.read_roster(spark, folder, layout).collect()


@pytest.mark.parametrize("layout", [formats.JSON_LINES, formats.JSON_ARRAY])
def test_column_oriented_json_is_not_parsed_as_single_record(
    spark, tmp_path, folder, layout
):
    (tmp_path / "roster.json").write_text(to_json(RECORDS, formats.JSON_COLUMNS))
    with pytest.raises(ExportError, match="json_columns"):
        exports.read_roster(spark, folder, layout)


def test_csv_columns_are_resolved_by_name_without_type_inference(
    spark, tmp_path, folder
):
    (tmp_path / "accounts.csv").write_bytes(
        "\ufeffsuspended,name.familyName,id,orgUnitPath,name.givenName,primaryEmail\r\n"
        'True,NA,1,/,"007",a@s.example\r\n'
        'yes,null,2,""," B, ""b"" ",b@s.example\r\n'.encode()
    )
    assert to_multiset(exports.read_accounts(spark, folder)) == to_multiset(
        [
            ("a@s.example", "007", "NA", "/", True),
            ("b@s.example", ' B, "b" ', "null", None, None),
        ]
    )


@pytest.mark.parametrize(
    "text", ["primaryEmail,suspended\na,False\n", "try again later\n", ""]
)
def test_csv_export_missing_required_columns_fails(spark, tmp_path, folder, text):
    (tmp_path / "accounts.csv").write_text(text)
    with pytest.raises(ExportError, match="name.givenName"):
        exports.read_accounts(spark, folder)


def test_files_with_different_headers_fail_instead_of_swapping_columns(
    spark, tmp_path, folder
):
    (tmp_path / "first.csv").write_text("assignedToUser,orgUnit\na,/\n")
    (tmp_path / "second.csv").write_text("orgUnit,assignedToUser\n/,b\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        exports.read_held_grants(spark, folder, "Desk").collect()


def test_grant_export_without_role_column_defaults_to_given_role(
    spark, tmp_path, folder
):
    (tmp_path / "grants.csv").write_text("assignedToUser,orgUnit\nA,/\n")
    assert to_multiset(exports.read_held_grants(spark, folder, "Desk")) == to_multiset(
        [("A", "/", "Desk")]
    )


def test_snapshot_uses_directory_header_and_overwrites_previous(
    spark, tmp_path, folder
):
    exports.write_export(
        create_df(spark, "accounts", school.ACCOUNTS), formats.ACCOUNTS, folder
    )
    assert to_multiset(exports.read_accounts(spark, folder)) == to_multiset(
        school.ACCOUNTS
    )
    exports.write_export(create_df(spark, "accounts", []), formats.ACCOUNTS, folder)
    assert exports.read_accounts(spark, folder).isEmpty()
    headers = {file.read_text().splitlines()[0] for file in tmp_path.rglob("*.csv")}
    assert headers == {ACCOUNTS_HEADER}
