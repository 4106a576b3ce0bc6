import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rostermend import defaults
from rostermend.cli import main
from rostermend.jobs.applying import ADDED_BY
from rostermend.session import configured
from rostermend.sources import formats
from rostermend.sources.change_sets import ChangeSet, get_current_plan, write_changes
from rostermend.sources.exports import write_export
from rostermend.storage.stored_table import StoredTable
from rostermend.streaming.roster_state import RosterState
from rostermend.tables import Tables
from tests import school
from tests.support import create_arrow_table, to_multiset, column, create_df


def run(*words, **paths):
    return main([*words, *(f"--{name}={path}" for name, path in paths.items())])


def test_change_sets_are_planned_from_files_and_applied_later(spark, folder):
    records = [
        dict(zip(formats.WANTED_GRANTS.columns, row)) for row in school.DESIRED_GRANTS
    ]
    desired_path = Path(folder, "wanted.json")
    current_path = Path(folder, "held.csv")
    desired_path.write_text(json.dumps(records))
    current_path.write_text(
        "assignedToUser,orgUnit\nAMY@staff.example,/Students/South\n"
    )
    output = f"{folder}/changes"
    assert (
        run(
            "plan-grants",
            "--layout=json_array",
            wanted=desired_path,
            held=current_path,
            output=output,
        )
        == 0
    )
    written = get_current_plan(spark, output).written
    assert [change_set[1:] for change_set in written] == [("north", 5), ("south", 1)]

    grants = StoredTable(spark, f"{folder}/grants")
    grants.replace(create_df(spark, "held_grants", school.CURRENT_GRANTS))
    assert run("apply-grants", changes=output, grants=grants.root) == 0
    assert run("read-table", table=grants.root, output=f"{folder}/copy") == 0
    added_df = spark.read.parquet(f"{folder}/copy").dropna(subset=ADDED_BY)
    assert column(added_df, "assignee") == ["eli@staff.example"]


def test_pending_prints_readable_file_paths_in_order(spark, folder, capsys):
    df = create_df(spark, "region string", [("North",), ("../50% Süd",), ("South",)])
    plan = write_changes(
        {"first": df, "empty": df.limit(0), "also": df.limit(1)}, folder
    )
    plan.retire([ChangeSet("first", "south", 1)])
    assert run("pending", changes=folder) == 0
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    actual = [
        (action, Path(file).read_text("utf-8").splitlines()[1])
        for action, file in lines
    ]
    assert actual == [("first", "../50% Süd"), ("first", "North"), ("also", "North")]
    assert run("pending", changes=f"{folder}/nowhere") == 1


def test_wrong_plan_type_is_rejected_and_left_unfinished(spark, folder, capsys):
    grants = {"admin_create": create_df(spark, "wanted_grants", school.DESIRED_GRANTS)}
    plan = write_changes(grants, folder)
    assert run("apply-users", changes=folder, accounts=f"{folder}/accounts") == 1
    assert not plan.is_finished()
    write_changes(grants, folder)
    assert run("superseded", folder=folder) == 0
    assert capsys.readouterr().out.split() == [plan.version.path]
    write_changes(grants, folder, adds=True)
    assert run("apply-grants", changes=folder, grants=f"{folder}/grants") == 1
    assert "one plan per batch" in capsys.readouterr().err


def list_pending_partitions(folder, capsys):
    assert run("pending", changes=folder) == 0
    files = (Path(line.split("\t")[1]) for line in capsys.readouterr().out.splitlines())
    return [
        "/".join(file.parts[-4:-1]).replace("region_key=", "")[8:] for file in files
    ]


def test_retire_targets_one_action_and_region_and_skips_groups(spark, folder, capsys):
    df = create_df(spark, "region string", [("North",), ("North ",)])
    write_changes({"user_create": df, "group": df.filter("region = 'North'")}, folder)
    retire_args = [
        ("user_create", "NORTH"),
        ("user_create", "North"),
        ("group", "North"),
        ("x", "y"),
    ]
    assert [run("retire", *args, changes=folder) for args in retire_args] == [0] * 4
    assert (
        capsys.readouterr().out == f"{folder}/v00000001/user_create/region_key=north\n"
    )
    assert list_pending_partitions(folder, capsys) == [
        "1/user_create/north ",
        "1/group/north",
    ]


def test_stream_batches_are_listed_without_reading_and_retired_individually(
    spark, folder, capsys
):
    for _ in range(3):
        write_changes(
            {"user_create": create_df(spark, "region string", [("N",)])},
            folder,
            adds=True,
        )
    for file in Path(folder).rglob("*.csv"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("wrong,header,altogether\n")
    assert run("retire", "user_create", "N", changes=folder) == 1
    assert run("retire", "user_create", "N", "--version=2", changes=folder) == 0
    capsys.readouterr()
    assert list_pending_partitions(folder, capsys) == [
        "1/user_create/n",
        "3/user_create/n",
    ]


def test_invalid_export_is_reported_without_traceback(spark, folder, capsys):
    roster_path = write_export(
        create_df(spark, "roster", school.ROSTER), formats.ROSTER, f"{folder}/roster"
    )
    accounts_path = Path(folder, "accounts.csv")
    accounts_path.write_text("primaryEmail\n")
    assert (
        run(
            "plan-users",
            roster=roster_path,
            accounts=accounts_path,
            output=f"{folder}/changes",
        )
        == 1
    )
    assert "lacks name.givenName" in capsys.readouterr().err


def test_missing_or_truncated_export_is_reported_without_traceback(
    spark, folder, capsys
):
    desired_path = Path(folder, "wanted.json")
    current_path = Path(folder, "held.csv")
    current_path.write_text("assignedToUser,orgUnit\n")
    paths = {
        "wanted": desired_path,
        "held": current_path,
        "output": f"{folder}/changes",
    }
    assert run("plan-grants", "--layout=json_array", **paths) == 1
    assert "Path does not exist" in capsys.readouterr().err
    # Simulate a truncated export.
    desired_path.write_text('[{"user": ')
    assert run("plan-grants", "--layout=json_array", **paths) == 1
    assert re.search(
        r"rostermend: .*wanted\.json is not well-formed", capsys.readouterr().err
    )


def test_stored_tables_are_initialized_and_synced(spark, folder):
    initial_rows = {
        "accounts": school.ACCOUNTS,
        "members": school.MEMBERS,
        "held_grants": school.CURRENT_GRANTS,
    }
    table_paths = {name: f"{folder}/{name}" for name in initial_rows}
    for name, rows in initial_rows.items():
        pq.write_table(create_arrow_table(name, rows), f"{folder}/{name}.parquet")
        assert (
            run(
                "init-table",
                name,
                parquet=f"{folder}/{name}.parquet",
                table=table_paths[name],
            )
            == 0
        )
    desired = [
        (formats.ROSTER, school.ROSTER),
        (formats.WANTED_GRANTS, school.DESIRED_GRANTS),
    ]
    roster_path, desired_grants_path = (
        write_export(
            create_df(spark, export.source, rows), export, f"{folder}/{export.source}"
        )
        for export, rows in desired
    )
    user_table_paths = {
        "accounts": table_paths["accounts"],
        "members": table_paths["members"],
    }
    assert run("sync-users", roster=roster_path, work=folder, **user_table_paths) == 0
    assert (
        run(
            "sync-grants",
            wanted=desired_grants_path,
            work=folder,
            grants=table_paths["held_grants"],
        )
        == 0
    )
    assert [
        StoredTable(spark, path).read().count() for path in table_paths.values()
    ] == [15, 19, 9]


def test_stream_processes_available_input_files(spark, small_tables, folder):
    Tables(spark, small_tables)["roster_changes"].write.parquet(
        f"{folder}/roster_changes.parquet"
    )
    assert run("stream", "roster-state", tables=folder, work=f"{folder}/job") == 0
    result = to_multiset(RosterState(spark, f"{folder}/job").result())
    assert result
    paths = {"tables": folder, "work": f"{folder}/job", "output": f"{folder}/copy"}
    assert run("read-stream", "roster-state", **paths) == 0
    assert to_multiset(spark.read.parquet(paths["output"])) == result
    assert run("read-table", table=f"{folder}/job/users") == 1


def test_queries_are_listed_and_run(spark, small_tables, folder, capsys):
    assert run("list") == 0
    assert "user_creates: The accounts to create" in capsys.readouterr().out
    assert (
        run("query", "desired_members", tables=small_tables, output=f"{folder}/result")
        == 0
    )
    assert spark.read.parquet(f"{folder}/result").columns == [
        "group_email",
        "member_email",
    ]


def test_list_prints_full_query_description(capsys):
    assert run("list", "user_creates") == 0
    assert "initial passwords" in capsys.readouterr().out


def test_query_domain_option_overrides_session_config(spark, small_tables, folder):
    paths = {"tables": small_tables, "output": f"{folder}/staff"}
    with configured(spark, {defaults.SETTINGS["domain"]: "overruled.example"}):
        assert run("query", "scoped_accounts", "--domain=staff.example", **paths) == 0
    emails = column(spark.read.parquet(paths["output"]), "primary_email")
    assert {email.lower().partition("@")[2] for email in emails} == {"staff.example"}


def test_query_persists_state_in_work_directory(spark, small_tables, folder, capsys):
    for output in ("first", "second"):
        paths = {
            "tables": small_tables,
            "work": f"{folder}/work",
            "output": f"{folder}/{output}",
        }
        assert run("query", "sync_admin_grants", **paths) == 0
    first_df, second_df = (
        spark.read.parquet(f"{folder}/{output}") for output in ("first", "second")
    )
    assert any(column(first_df, "is_new"))
    assert not any(column(second_df, "is_new"))
    assert (
        StoredTable(spark, f"{folder}/work/held_grants").read().count()
        == first_df.count()
    )
    assert run("query", "user_creates", tables=small_tables, work=folder) == 1
    assert "user_creates does not take --work" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("query", "kind"),
    [("learn_account_links", "links"), ("predict_apply_failures", "commands")],
)
def test_saved_model_reproduces_scores_from_training_run(
    spark, small_tables, folder, query, kind
):
    model_path, train_output, score_output = (
        f"{folder}/{name}" for name in ("model", "trained", "scored")
    )
    train_args = ("query", query, "--held-out-from=2025-09-15")
    assert (
        run(*train_args, tables=small_tables, work=model_path, output=train_output) == 0
    )
    score_args = ("score", kind, "--since=2025-09-15")
    assert (
        run(*score_args, tables=small_tables, model=model_path, output=score_output)
        == 0
    )
    scores = to_multiset(spark.read.parquet(train_output))
    assert scores
    assert to_multiset(spark.read.parquet(score_output)) == scores
