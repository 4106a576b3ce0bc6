import csv
from datetime import datetime, timezone
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import StructType

from rostermend.sources.change_sets import (
    ChangeSet,
    get_current_plan,
    read_changes,
    write_changes,
)
from tests.support import to_multiset, column, create_df

NOTES_SCHEMA = "note string, region string"
SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "#", "\0", "\ufeff", "a"]


def write(spark, folder, rows):
    return write_changes({"notes": create_df(spark, NOTES_SCHEMA, rows)}, folder)


def read_pending_notes(spark, folder, region=None, action="notes"):
    return column(
        read_changes(spark, folder, action, StructType.fromDDL(NOTES_SCHEMA), region),
        "note",
    )


def test_special_characters_round_trip_through_spark_and_python_csv_readers(
    spark, folder
):
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(SPECIAL_CHARS, repeat=size)
    ]
    rows = [(text, "North") for text in [*texts, "NA", "null", "007", "x" * 100_000]]
    plan = write(spark, folder, rows)
    assert to_multiset(plan.read("notes").drop("region_key")) == to_multiset(rows)
    (csv_path,) = Path(folder).rglob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert to_multiset(csv.reader(csv_file)) == to_multiset(
            [("note", "region"), *rows]
        )


@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.text()), min_size=5, max_size=20
    )
)
def test_written_and_skipped_counts_sum_to_input_count(spark, tmp_path_factory, rows):
    plan = write(spark, str(tmp_path_factory.mktemp("changes")), rows)
    expected_rows = [(note or None, region) for note, region in rows if region]
    assert to_multiset(plan.read("notes").drop("region_key")) == to_multiset(
        expected_rows
    )
    assert sum(change_set.n_rows for change_set in plan.written) == len(expected_rows)
    assert plan.skipped.get("notes", 0) == len(rows) - len(expected_rows)


def test_primitive_types_round_trip_with_custom_partition_column(spark, folder):
    timestamp = datetime(1901, 2, 3, 4, 5, 6, 789012, timezone.utc)
    rows = [(2**63 - 1, 0.1, timestamp, timestamp.date(), True, "Site")]
    schema = "id bigint, x double, at timestamp, day date, ok boolean, site string"
    plan = write_changes({"rows": create_df(spark, schema, rows)}, folder, by="site")
    assert to_multiset(plan.read("rows")) == to_multiset([("site", *rows[0])])


def test_writes_one_partition_directory_per_region_under_output(spark, tmp_path):
    regions = [
        "North",
        "North ",
        "007",
        "7",
        "../x",
        "a=%41*[b]",
        "Süd",
        "r" * 300,
        "nul\0",
    ]
    output_dir = str(tmp_path / "output")
    plan = write(
        spark, output_dir, [(region, region) for region in [*regions, "NORTH"]]
    )
    partition_dirs = {file.parent for file in tmp_path.rglob("*.csv")}
    assert len(partition_dirs) == len(regions)
    assert {path.parent for path in partition_dirs} == {Path(plan.folder("notes"))}
    assert read_pending_notes(spark, output_dir, "north") == ["NORTH", "North"]
    for region in regions[1:]:
        assert read_pending_notes(spark, output_dir, region) == [region]


def test_partition_directory_uses_region_name_unless_too_long(spark, tmp_path):
    within_limit = ["r" * 100, "é" * 122, "/" * 81]
    too_long = ["r" * 245, "/" * 82]
    plan = write(
        spark,
        str(tmp_path / "w[1]"),
        [("note", region) for region in within_limit + too_long],
    )
    keys = {
        change_set.region_key: Path(file).parent.name[11:]
        for change_set, file in plan.pending_files()
    }
    assert [keys[region] for region in within_limit] == [
        "r" * 100,
        "é" * 122,
        "%2F" * 81,
    ]
    assert [len(keys[region]) for region in too_long] == [64, 64]
    assert plan.read("notes").count() == plan.read_pending("notes").count() == 5


def test_reading_one_region_prunes_other_partitions(spark, tmp_path, folder):
    write(spark, folder, [("n", "North"), ("s", "South")])
    (south_path,) = tmp_path.rglob("region_key=south/*.csv")
    # Deliberately corrupt this file so that any read of it fails.
    south_path.write_text("wrong,header,altogether\n")
    assert read_pending_notes(spark, folder, "North") == ["n"]


def test_missing_plan_action_or_region_returns_no_rows(spark, folder):
    assert read_pending_notes(spark, folder) == []
    write(spark, folder, [("n", "North")])
    assert (
        read_pending_notes(spark, folder, "West")
        == read_pending_notes(spark, folder, action="other")
        == []
    )


def test_new_plan_replaces_previous_plan_even_when_empty(spark, folder):
    write(spark, folder, [("n", "North"), ("s", "South")])
    write(spark, folder, [("again", "North")])
    assert read_pending_notes(spark, folder) == ["again"]
    plan = write(spark, folder, [("nowhere", "")])
    assert read_pending_notes(spark, folder) == []
    assert plan.read("notes").isEmpty()
    assert plan.describe() == ["notes: nothing to write; 1 rows had no region"]


def test_partially_written_plan_is_not_committed(spark, folder):
    write(spark, folder, [("whole", "North")])
    notes_df = create_df(spark, NOTES_SCHEMA, [("half", "North")])
    failing_df = notes_df.repartition(1).withColumn(
        "note", raise_error(col("note")).cast("string")
    )
    with pytest.raises(Exception, match="half"):
        write_changes({"notes": notes_df, "failing": failing_df}, folder)
    assert read_pending_notes(spark, folder) == ["whole"]
    write(spark, folder, [("next", "North")])
    assert read_pending_notes(spark, folder) == ["next"]


def test_retired_change_set_is_no_longer_pending(spark, folder):
    write(spark, folder, [("n", "North"), ("s", "South")]).retire(
        [ChangeSet("notes", "north", 1)]
    )
    assert get_current_plan(spark, folder).pending("notes") == [
        ChangeSet("notes", "south", 1)
    ]
    assert read_pending_notes(spark, folder) == ["s"]
