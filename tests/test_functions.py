import unicodedata
from datetime import date, datetime, timedelta, timezone
from itertools import product

from pyspark.sql.functions import col

from rostermend.functions import org_paths, text, times
from tests.support import to_multiset, column, create_df

PATHS = [
    "".join(chars) for length in range(5) for chars in product("/aA", repeat=length)
]


def unit_contains_path(unit, path):
    return (
        path == unit
        or path.startswith(unit + "/")
        or (unit == "/" and path.startswith("/"))
    )


def test_ancestor_units_match_reference_implementation(spark):
    paths_df = create_df(spark, "path string", [(path,) for path in [*PATHS, None]])
    pairs_df = create_df(spark, "path string, unit string", product(PATHS, PATHS))
    expected = to_multiset(
        [
            (path, unit)
            for path, unit in product(PATHS, PATHS)
            if unit_contains_path(unit, path)
        ]
    )
    assert to_multiset(org_paths.explode_ancestor_units(paths_df, "path")) == expected
    assert (
        to_multiset(pairs_df.filter(org_paths.is_ancestor_or_self("unit", "path")))
        == expected
    )


def test_top_level_unit_is_direct_child_of_root(spark):
    expected = [
        ("/Students/North/A", "North"),
        ("/Students/North", "North"),
        ("/Students/", ""),
        ("/Students", None),
        ("/students/North", None),
        (None, None),
    ]
    paths_df = create_df(spark, "path string, branch string", expected)
    assert to_multiset(
        paths_df.select("path", org_paths.top_level_unit("path", "/Students"))
    ) == to_multiset(expected)


def test_null_region_maps_to_null_unit_instead_of_root(spark):
    regions_df = create_df(spark, "region string", [("North",), (None,)])
    units_df = regions_df.select(org_paths.region_unit("region", "/").alias("unit"))
    assert column(units_df, "unit") == [None, "/North"]


def test_normalize_nfc_matches_unicodedata(spark):
    values = [
        "plain",
        "",
        "e\u0301",
        "é",
        "\u1112\u1161\u11ab",
        "\u212b",
        "\ufb01",
        "\u30cf\u309a",
    ]
    values_df = create_df(
        spark, "value string", [(value,) for value in [*values, None]]
    )
    expected = [(unicodedata.normalize("NFC", value),) for value in values]
    assert to_multiset(values_df.select(text.normalize_nfc("value"))) == to_multiset(
        [*expected, (None,)]
    )


def test_differs_is_true_when_either_side_is_null(spark):
    pairs_df = create_df(
        spark, "a string, b string", product(["x", "y", None], repeat=2)
    )
    assert to_multiset(
        pairs_df.filter(~text.differs(col("a"), col("b")))
    ) == to_multiset(["xx", "yy"])


def test_time_functions_use_utc_across_dst_transition(spark):
    saturday = datetime(2025, 9, 27, 12, 59, 59, 999999, timezone.utc)
    timestamps_df = create_df(spark, "at timestamp", [(saturday,)])
    shifted_ts = times.add_duration("at", timedelta(hours=48))
    result_df = timestamps_df.select(
        times.utc_date("at"),
        times.utc_hour("at"),
        times.utc_week_start("at"),
        shifted_ts,
        times.seconds_between(
            times.add_duration("at", timedelta(microseconds=1)), "at"
        ),
    )
    expected = (
        saturday.date(),
        12,
        date(2025, 9, 22),
        saturday + timedelta(days=2),
        -1,
    )
    assert to_multiset(result_df) == to_multiset([expected])
