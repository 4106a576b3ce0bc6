"""Command-line interface. Run with ``python -m rostermend COMMAND`` or through spark-submit."""

import inspect
import logging
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timezone
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostermend import defaults
from rostermend.catalog import all_queries, get_query_summary
from rostermend.defaults import Scope
from rostermend.jobs import applying, grant_sync, planning
from rostermend.jobs.user_sync import UserSync
from rostermend.models.account_links import score_account_links
from rostermend.models.apply_failures import score_commands
from rostermend.plans.actions import ADMIN_CREATE, USER_CREATE, USER_UPDATE
from rostermend.session import configured, get_session
from rostermend.sources.change_sets import (
    PlanError,
    list_active_plans,
    require_plan,
    retire_change_set,
)
from rostermend.sources.exports import ExportError
from rostermend.sources.formats import JSON_LAYOUTS
from rostermend.storage.scratch import scratch_scope
from rostermend.storage.stored_table import StoredTable, UnmergedTableError
from rostermend.storage.versions import VersionedFolder
from rostermend.streaming.apply_failures import ApplyFailures
from rostermend.streaming.export_ingest import ExportIngest
from rostermend.streaming.feeds import StreamJob, read_feed
from rostermend.streaming.roster_state import RosterState
from rostermend.streaming.unapplied_changes import UnappliedChanges
from rostermend.streaming.user_changes import UserChanges
from rostermend.tables import SCHEMAS, Tables

STREAMS = {
    "roster-state": RosterState,
    "user-changes": UserChanges,
    "export-ingest": ExportIngest,
    "apply-failures": ApplyFailures,
    "unapplied-changes": UnappliedChanges,
}

_SHARED_OPTIONS = {
    "--domain": {"help": "the pupils' domain"},
    "--role": {"help": "the managed admin role"},
    "--root-unit": {"help": "the unit above the regions"},
    "--layout": {
        "choices": JSON_LAYOUTS,
        "help": "refuse a JSON export of any other layout",
    },
    "--members": {
        "metavar": "PATH",
        "help": "a stored table; also synchronises the groups",
    },
    "--stop-after": {"type": int, "metavar": "N", "help": "apply only N change sets"},
    "--output": {"metavar": "PATH", "help": "a new folder for the result as Parquet"},
}
_DESIRED_HELP = "the database's JSON export"
_OBSERVED_HELP = "the directory's CSV export"
_CHANGES_HELP = "the folder of the change sets"
_WORK_HELP = "the folder that holds the job's state"
_STORED_TABLE_HELP = "a stored table"
_TABLES_HELP = "the folder with one <name>.parquet per input table"

# Maps query-specific parameters to the CLI options that set them.
_QUERY_OPTIONS = {
    "work_dir": "--work",
    "region": "--region",
    "seed": "--seed",
    "held_out_from": "--held-out-from",
}


class UsageError(ValueError):
    """Raised when individually valid options are incompatible with each other."""


# Input errors are reported as a one-line message instead of a traceback.
_INPUT_ERRORS = (
    ExportError,
    FileNotFoundError,
    PlanError,
    UnmergedTableError,
    UsageError,
)
_INPUT_CONDITIONS = re.compile(
    r"\[(PATH_NOT_FOUND|PATH_ALREADY_EXISTS|FAILED_READ_FILE|USER_RAISED_EXCEPTION)\b.*"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_queries(options.name)
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rostermend").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    cli_settings = {
        key: getattr(options, name, None) for name, key in defaults.SETTINGS.items()
    }
    conf_overrides = {key: value for key, value in cli_settings.items() if value}
    try:
        with configured(spark, conf_overrides), scratch_scope(spark):
            options.run(spark, options)
    except _INPUT_ERRORS as error:
        return _report_error(str(error))
    except (PySparkException, Py4JJavaError) as error:
        if error_match := _INPUT_CONDITIONS.search(str(error)):
            return _report_error(error_match[0])
        raise
    return 0


def _report_error(message: str) -> int:
    print(f"rostermend: {message}", file=sys.stderr)
    return 1


def _list_queries(name: str | None) -> None:
    queries = all_queries()
    if name:
        print(inspect.getdoc(queries[name]))
    else:
        print(
            "\n".join(
                f"{name}: {get_query_summary(query)}" for name, query in queries.items()
            )
        )


def _plan_users(spark: SparkSession, options: Namespace) -> None:
    """Write the user and group change sets from two exports."""
    paths = options.roster, options.accounts, options.output
    planning.plan_users(spark, *paths, Scope.of(spark).domain, options.layout)


def _plan_grants(spark: SparkSession, options: Namespace) -> None:
    """Write the admin change sets from two exports."""
    paths = options.wanted, options.held, options.output
    planning.plan_grants(spark, *paths, Scope.of(spark).role, options.layout)


def _list_pending(spark: SparkSession, options: Namespace) -> None:
    """Print the action and path of each pending CSV file, in the order they must be applied."""
    for plan in list_active_plans(spark, options.changes):
        for change_set, file in plan.pending_files():
            print(change_set.action, file, sep="\t")


def _retire(spark: SparkSession, options: Namespace) -> None:
    """Mark a change set as applied by an external tool and print its now obsolete folder."""
    change_set_key = options.action, options.region, options.version
    for folder in retire_change_set(spark, options.changes, *change_set_key):
        print(folder)


def _init_table(spark: SparkSession, options: Namespace) -> None:
    """Initialize a stored table from Parquet data without copying or modifying it."""
    StoredTable(spark, options.table).start_from(options.parquet, SCHEMAS[options.kind])


def _read_table(spark: SparkSession, options: Namespace) -> None:
    """Show or export the current rows of a stored table, such as a quarantine or plan report."""
    _write_or_show(StoredTable(spark, options.table).read(), options.output)


def _list_superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the old versions of a table, export or plan folder that may be removed."""
    for folder in VersionedFolder(spark, options.folder).superseded():
        print(folder)


def _apply_users(spark: SparkSession, options: Namespace) -> None:
    """Apply previously planned or reviewed user change sets to the stored tables."""
    members = StoredTable(spark, options.members) if options.members else None
    plan = require_plan(spark, options.changes, USER_CREATE, USER_UPDATE)
    accounts = StoredTable(spark, options.accounts)
    applying.apply_user_plan(
        plan, accounts, members, Scope.of(spark).root_unit, options.stop_after
    )


def _apply_grants(spark: SparkSession, options: Namespace) -> None:
    """Apply previously planned admin change sets to the stored grants."""
    plan = require_plan(spark, options.changes, ADMIN_CREATE)
    applying.apply_grant_plan(plan, StoredTable(spark, options.grants))


def _sync_users(spark: SparkSession, options: Namespace) -> None:
    """Run the user sync, or resume an interrupted run."""
    members = StoredTable(spark, options.members) if options.members else None
    accounts = StoredTable(spark, options.accounts)
    scope = Scope.of(spark)
    sync = UserSync(scope.domain, accounts, options.work, members, scope.root_unit)
    sync.run(options.roster, options.layout, options.stop_after)


def _sync_grants(spark: SparkSession, options: Namespace) -> None:
    """Run the admin sync, or resume an interrupted run."""
    grants = StoredTable(spark, options.grants)
    role = Scope.of(spark).role
    grant_sync.sync_grants(options.wanted, grants, options.work, role, options.layout)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job."""
    tables = Tables(spark, options.tables)
    job = _create_stream_job(
        options.job, tables, options.work, interval=options.interval
    )
    feeds = (
        read_feed(spark, tables.path(name), name, options.batch_files)
        for name in job.FEEDS
    )
    job.start(*feeds).awaitTermination()


def _read_stream(spark: SparkSession, options: Namespace) -> None:
    """Show or export a streaming job's output so far, whether or not it is running."""
    job = _create_stream_job(options.job, Tables(spark, options.tables), options.work)
    _write_or_show(job.result(), options.output)


def _create_stream_job(
    name: str, tables: Tables, work_dir: str, **job_kwargs: Any
) -> StreamJob:
    job_class = STREAMS[name]
    if job_class is UserChanges:
        job_kwargs["accounts"] = tables.pupil_accounts()
    if job_class is ExportIngest:
        job_kwargs["role"] = tables.role
    return job_class(tables.spark, work_dir, **job_kwargs)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query."""
    query = all_queries()[options.name]
    query_kwargs = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(options, name))
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise UsageError(
            f"{options.name} does not take {_QUERY_OPTIONS[min(unsupported)]}"
        )
    _write_or_show(query(spark, options.tables, **query_kwargs), options.output)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score recent reviews or commands with a saved model."""
    tables = Tables(spark, options.tables)
    if options.kind == "links":
        reviews = tables["link_reviews"].filter(col("raised_at") >= options.since)
        user_tables = tables["roster"], tables["accounts"]
        scores = score_account_links(
            reviews, *user_tables, tables.root_unit, options.model
        )
    else:
        inputs = tables["apply_log"], tables["org_units"]
        scores = score_commands(*inputs, tables.domain, options.since, options.model)
    _write_or_show(scores, options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _utc_midnight(day: str) -> datetime:
    return datetime.combine(date.fromisoformat(day), time(), timezone.utc)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rostermend", description="Reconcile a directory with a roster."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return subparser

    _add_job_commands(add_command)
    _add_maintenance_commands(add_command)
    _add_report_commands(add_command)
    list_parser = subparsers.add_parser(
        "list", help="List the ready-made queries, or explain one."
    )
    list_parser.add_argument("name", nargs="?", choices=all_queries(), metavar="NAME")
    return parser


def _add_job_commands(add_command: Callable[..., ArgumentParser]) -> None:
    plan = add_command(
        "plan-users",
        _plan_users,
        roster=_DESIRED_HELP,
        accounts=_OBSERVED_HELP,
        output=_CHANGES_HELP,
    )
    _add_shared_options(plan, "--domain", "--layout")

    plan = add_command(
        "plan-grants",
        _plan_grants,
        wanted=_DESIRED_HELP,
        held=_OBSERVED_HELP,
        output=_CHANGES_HELP,
    )
    _add_shared_options(plan, "--role", "--layout")

    apply = add_command(
        "apply-users", _apply_users, changes=_CHANGES_HELP, accounts=_STORED_TABLE_HELP
    )
    _add_shared_options(apply, "--members", "--stop-after", "--root-unit")

    add_command(
        "apply-grants", _apply_grants, changes=_CHANGES_HELP, grants=_STORED_TABLE_HELP
    )

    sync = add_command(
        "sync-users",
        _sync_users,
        roster=_DESIRED_HELP,
        accounts=_STORED_TABLE_HELP,
        work=_WORK_HELP,
    )
    _add_shared_options(
        sync, "--members", "--stop-after", "--domain", "--layout", "--root-unit"
    )

    sync = add_command(
        "sync-grants",
        _sync_grants,
        wanted=_DESIRED_HELP,
        grants=_STORED_TABLE_HELP,
        work=_WORK_HELP,
    )
    _add_shared_options(sync, "--role", "--layout")

    stream = add_command("stream", _run_stream, tables=_TABLES_HELP, work=_WORK_HELP)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.add_argument(
        "--batch-files", type=int, default=1000, help="most files in one batch"
    )
    _add_shared_options(stream, "--domain", "--role")


def _add_maintenance_commands(add_command: Callable[..., ArgumentParser]) -> None:
    init = add_command(
        "init-table", _init_table, parquet="the first rows", table="the new table"
    )
    init.add_argument("kind", choices=("accounts", "members", "held_grants"))
    _add_shared_options(
        add_command("read-table", _read_table, table=_STORED_TABLE_HELP), "--output"
    )
    read_stream = add_command(
        "read-stream", _read_stream, tables=_TABLES_HELP, work=_WORK_HELP
    )
    read_stream.add_argument("job", choices=STREAMS)
    _add_shared_options(read_stream, "--output")
    add_command("pending", _list_pending, changes=_CHANGES_HELP)
    retire = add_command("retire", _retire, changes=_CHANGES_HELP)
    retire.add_argument("action", help="such as user_create")
    retire.add_argument("region", help="in any case")
    retire.add_argument(
        "--version", type=int, help="the number in the paths that were handed over"
    )
    add_command("superseded", _list_superseded, folder="a folder of numbered versions")


def _add_report_commands(add_command: Callable[..., ArgumentParser]) -> None:
    date_opts = {"type": _utc_midnight, "metavar": "YYYY-MM-DD"}

    query = add_command("query", _run_query, tables=_TABLES_HELP)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the command list"
    )
    query.add_argument(
        "--work", dest="work_dir", metavar="PATH", help="keep what it stores here"
    )
    query.add_argument("--region", help="the region to fetch")
    query.add_argument("--seed", type=int, help="draw another sample")
    query.add_argument(
        "--held-out-from", help="the first day that a model only scores", **date_opts
    )
    _add_shared_options(query, "--output", "--domain", "--role", "--root-unit")

    score = add_command(
        "score", _score, tables=_TABLES_HELP, model="the training query's --work"
    )
    score.add_argument("kind", choices=("links", "commands"))
    score.add_argument(
        "--since", required=True, help="the first day to score", **date_opts
    )
    _add_shared_options(score, "--output", "--domain", "--root-unit")


def _add_shared_options(parser: ArgumentParser, *options: str) -> None:
    for option in options:
        parser.add_argument(option, **_SHARED_OPTIONS[option])
