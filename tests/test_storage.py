from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col

from rostermend.concurrency import run_concurrently
from rostermend.operators.rows import latest_per_key
from rostermend.session import SHUFFLE_PARTITIONS, task_count
from rostermend.storage.filesystem import FileSystem
from rostermend.storage.scratch import (
    materialize,
    materialize_steps,
    scratch_folder,
    scratch_scope,
)
from rostermend.storage.stored_table import KeyedTable, StoredTable, UnmergedTableError
from rostermend.storage.versions import VersionedFolder
from tests.support import Stop, to_multiset, column, create_df


def get_input_dirs(df):
    return {Path(urlparse(file).path).parent for file in df.inputFiles()}


def test_table_can_be_overwritten_from_its_own_rows(spark, folder):
    table = StoredTable(spark, folder)
    table.replace(spark.range(3), step="first")
    table.replace(table.read().select((col("id") + 10).alias("id")), step="second")
    assert column(table.read(), "id") == [10, 11, 12]
    assert table.note("step") == "second"


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = StoredTable(spark, folder)
    table.replace(spark.range(1))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "broke off").isNull())
    with pytest.raises(Exception, match="broke off"):
        table.replace(failing_df)
    assert column(table.read(), "id") == [0]


def test_seeding_from_parquet_does_not_modify_source_or_reset_table(spark, folder):
    spark.range(2).write.parquet(f"{folder}/given")
    table = StoredTable(spark, f"{folder}/table").start_from(
        f"{folder}/given", "id bigint"
    )
    table.replace(table.read().filter("id > 0"))
    assert column(table.start_from(f"{folder}/given", "id bigint").read(), "id") == [1]
    assert column(spark.read.parquet(f"{folder}/given"), "id") == [0, 1]


def test_first_append_copies_seed_rows_under_table_root(spark, folder):
    spark.range(2).write.parquet(f"{folder}/given")
    table = StoredTable(spark, f"{folder}/table").start_from(
        f"{folder}/given", "id bigint"
    )
    table.append(spark.range(2, 3))
    assert column(table.read(), "id") == [0, 1, 2]
    assert {input_dir.parent for input_dir in get_input_dirs(table.read())} == {
        Path(table.root)
    }


def test_reading_missing_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, folder).read()


def test_upserts_merge_by_key_and_are_compacted(spark, folder):
    table = KeyedTable(
        spark, folder, merge=lambda df: latest_per_key(df, ["key"], ["at"])
    )
    for step in range(10):
        table.append(
            create_df(spark, "key int, at int", [(step % 3, step), (10 + step, step)])
        )
    insert_only_rows = [(10 + step, step) for step in range(10)]
    assert to_multiset(table.read()) == to_multiset(
        [(0, 9), (1, 7), (2, 8), *insert_only_rows]
    )
    assert len(get_input_dirs(table.read())) == 3
    with pytest.raises(UnmergedTableError):
        StoredTable(spark, folder).read()


def test_scratch_scope_removes_only_dirs_created_within_it(spark):
    (outer_dir,) = get_input_dirs(materialize(spark.range(1), "outside"))
    with scratch_scope(spark):
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(1), "inside"))
        (inner_dir,) = get_input_dirs(df)
    assert (
        outer_dir.parent
        == inner_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert outer_dir.exists()
    assert not inner_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_only_versions_without_current_rows_are_superseded(spark, folder):
    table = StoredTable(spark, folder)
    versions = VersionedFolder(spark, folder)
    for _ in range(2):
        table.replace(spark.range(1))
    table.append(spark.range(1, 2))
    with pytest.raises(Stop), versions.publishing() as uncommitted:
        Path(uncommitted.path).mkdir()
        raise Stop
    assert versions.superseded() == [f"{folder}/v00000001"]
    versions.publish_notes(adds=True)
    assert versions.superseded() == []


def test_task_count_uses_shuffle_partitions_before_executors_register():
    spark_context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        task_count(
            SimpleNamespace(conf={SHUFFLE_PARTITIONS: "90"}, sparkContext=spark_context)
        )
        == 90
    )


def test_glob_characters_in_table_path_are_treated_literally(spark, folder):
    table = StoredTable(spark, f"{folder}/w[1]{{a,b}}*")
    table.replace(spark.range(1))
    table.append(spark.range(1, 2))
    assert column(table.read(), "id") == [0, 1]


def test_commit_avoids_directory_listing_with_many_versions(spark, folder, monkeypatch):
    versions = VersionedFolder(spark, folder)
    for _ in range(10):
        versions.publish_notes()
    with pytest.raises(Stop), versions.publishing() as uncommitted:
        Path(uncommitted.path).mkdir()
        raise Stop
    with monkeypatch.context() as patch:
        patch.delattr(FileSystem, "names_descending")
        assert versions.current().number == 10
        assert versions.publish_notes() == versions.current()
    Path(folder, "_recent").write_text("")
    assert versions.current().number == 12


def test_materialize_steps_removes_intermediate_results(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(3), "first"))
        return intermediate_dfs[0].filter("id > 0")

    assert column(materialize_steps(spark, "second", build_result), "id") == [1, 2]
    assert not any(
        input_dir.exists() for input_dir in get_input_dirs(intermediate_dfs[0])
    )
