"""Read and write change sets. A change set holds one action's rows for one region, as CSV.

Each plan is published as a new version of its output folder and fully replaces the previous one::

    <output>/<version>/<action>/region_key=<lower-cased region>/part-*.csv
"""

import hashlib
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    lower,
    octet_length,
    regexp_count,
    sha2,
    upper,
    when,
)
from pyspark.sql.types import StructType

from rostermend.concurrency import run_concurrently
from rostermend.functions.text import is_non_empty, region_key
from rostermend.operators.joins import lookup
from rostermend.operators.rows import COPIES, row_weight, expand_copies, union_by_name
from rostermend.plans.actions import GROUP
from rostermend.sources.formats import CSV_READING, CSV_WRITING
from rostermend.storage.filesystem import FileSystem, escape_glob
from rostermend.storage.stored_table import StoredTable, create_empty_df
from rostermend.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

_PARTITION_PREFIX = "region_key="
# File names are limited to 255 bytes, and Spark escapes each of _ESCAPED_CHARS as three bytes.
_MAX_PARTITION_VALUE_LENGTH = 255 - len(_PARTITION_PREFIX)
_ESCAPED_CHARS = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


class PlanError(ValueError):
    """Raised when a folder does not contain the requested kind of plan."""


class ChangeSet(NamedTuple):
    """The row count for one action and region. ``region_key`` is null for rows with no region."""

    action: str
    region_key: str | None
    n_rows: int


class ChangePlan:
    """A published plan and the progress made in applying it."""

    def __init__(self, spark: SparkSession, version: Version):
        self._spark = spark
        self.version = version
        self.id: str = version.notes["id"]
        self._files = FileSystem(spark, version.path)
        self._progress = VersionedFolder(spark, f"{version.path}/progress")
        change_sets = [ChangeSet(*entry) for entry in version.notes["counts"]]
        self.written = [cs for cs in change_sets if cs.region_key is not None]
        self.skipped = {
            cs.action: cs.n_rows for cs in change_sets if cs.region_key is None
        }

    @property
    def actions(self) -> list[str]:
        return list(self.version.notes["schemas"])

    def read(self, action: str) -> DataFrame:
        """Read all rows written for an action, retired or not, with their ``region_key``."""
        df = _read_folders(self._spark, [self.folder(action)], self.schema(action))
        return df.select(region_key(self.version.notes["by"]).alias("region_key"), "*")

    def read_all(self, *actions: str) -> DataFrame:
        """Union the rows of the given actions (all by default), adding an ``action`` column."""
        return union_by_name(
            self.read(action).select(lit(action).alias("action"), "*")
            for action in actions or self.actions
        )

    def read_pending(self, action: str, region: str | None = None) -> DataFrame:
        """Read pending rows, optionally for one region. Only matching partitions are scanned."""
        pending_sets = self.pending(action)
        if region is not None:
            pending_sets = [
                cs for cs in pending_sets if cs.region_key == region.lower()
            ]
        return _read_folders(
            self._spark, list(self.folders(pending_sets)), self.schema(action)
        )

    def progress(self) -> DataFrame:
        """Count the written (``n_planned``) and pending (``n_pending``) rows per change set."""
        pending = {action: self.read_pending(action) for action in self.actions}
        pending = count_changes(pending, self.version.notes["by"])
        planned_df = (
            self.read_all()
            .groupBy("action", "region_key")
            .agg(count("*").alias("n_planned"))
        )
        joined_df = lookup(planned_df, pending, "action", "region_key")
        return joined_df.withColumnRenamed("n_rows", "n_pending").fillna(0)

    def schema(self, action: str) -> StructType:
        return StructType.fromJson(self.version.notes["schemas"][action])

    def folder(self, action: str) -> str:
        return f"{self.version.path}/{action}"

    def pending(self, *actions: str) -> list[ChangeSet]:
        """Return the change sets that have not been retired, in the order of ``actions``."""
        retired_sets = set(self._retired())
        pending_sets = [cs for cs in self.written if cs not in retired_sets]
        return [cs for action in actions for cs in pending_sets if cs.action == action]

    def retire(self, change_sets: Iterable[ChangeSet]) -> None:
        """Mark change sets as applied and persisted, so they are no longer returned as pending."""
        self._progress.publish_notes(
            retired=[*self._retired(), *change_sets], finished=False
        )

    def retire_region(self, action: str, region: str) -> list[ChangeSet]:
        """Retire and return the change set that an external tool has applied for this region.

        Region matching is case-insensitive. This is a no-op if the change set does not exist, is
        already retired, or belongs to the group action, since groups are synchronised repeatedly.
        """
        pending_sets = [] if action == GROUP else self.pending(action)
        if applied_sets := [
            cs for cs in pending_sets if cs.region_key == region.lower()
        ]:
            self.retire(applied_sets)
        return applied_sets

    def folders(self, change_sets: Iterable[ChangeSet]) -> Iterator[str]:
        """Yield the partition path of each change set, using one directory listing per action."""
        for action, action_sets in groupby(change_sets, lambda cs: cs.action):
            names = self._files.names_descending(
                f"{escape_glob(self.folder(action))}/{_PARTITION_PREFIX}*"
            )
            partitions = {
                unquote(name.removeprefix(_PARTITION_PREFIX)): name for name in names
            }
            for cs in action_sets:
                digest = hashlib.sha256(cs.region_key.encode()).hexdigest().upper()
                yield f"{self.folder(action)}/{partitions.get(cs.region_key) or partitions[digest]}"

    def pending_files(self) -> Iterator[tuple[ChangeSet, str]]:
        """Yield the change set and path of each pending CSV file, in order, without opening it.

        The paths are meant for tools outside Spark, so local paths omit the ``file:`` scheme.
        """
        pending_sets = self.pending(*self.actions)
        for cs, folder in zip(pending_sets, self.folders(pending_sets), strict=True):
            partition_path = self._files.absolute(folder).removeprefix("file:")
            for name in sorted(
                self._files.names_descending(f"{escape_glob(folder)}/*.csv")
            ):
                yield cs, f"{partition_path}/{name}"

    def finish(self) -> None:
        """Mark the run as finished, so that the next run builds a new plan."""
        self._progress.publish_notes(retired=self._retired(), finished=True)

    def is_finished(self) -> bool:
        progress = self._progress.current()
        return progress is not None and progress.notes["finished"]

    def report(self, name: str) -> StoredTable:
        """Return the named report table, which is stored with the plan and records its outcome."""
        return StoredTable(self._spark, f"{self.version.path}/reports/{name}")

    def describe(self) -> list[str]:
        """Return one summary line per action: rows written and rows skipped for a missing region."""
        lines = []
        for action in self.actions:
            counts = [cs.n_rows for cs in self.written if cs.action == action]
            written_msg = (
                f"{sum(counts)} rows for {len(counts)} regions in {self.folder(action)}"
            )
            skipped_msg = f"{self.skipped.get(action, 0)} rows had no region"
            lines.append(
                f"{action}: {written_msg if counts else 'nothing to write'}; {skipped_msg}"
            )
        return lines

    def _retired(self) -> list[ChangeSet]:
        progress = self._progress.current()
        return (
            [ChangeSet(*entry) for entry in progress.notes["retired"]]
            if progress
            else []
        )


def count_changes(plans: Mapping[str, DataFrame], by: str = "region") -> DataFrame:
    """Count rows per action and ``region_key``. Rows with no region are counted under null."""
    keyed_df = union_by_name(
        df.select(
            lit(action).alias("action"),
            region_key(by).alias("region_key"),
            row_weight(df).alias(COPIES),
        )
        for action, df in plans.items()
    )
    return keyed_df.groupBy("action", "region_key").agg(F.sum(COPIES).alias("n_rows"))


def partition_by_region(rows: DataFrame, by: str = "region") -> DataFrame:
    """Drop rows with no region and rebalance the rest by the ``region_key`` partition column.

    Rebalancing gives a small region one file and spreads a large one over many tasks. Rows with
    multiple copies are expanded but not rebalanced: duplicates compress so well that they would
    all be assigned to one task.
    """
    keyed_df = rows.filter(is_non_empty(by)).withColumn(
        "region_key", _partition_value(lower(by))
    )
    is_single_copy = row_weight(rows) == 1
    rebalanced_df = (
        keyed_df.filter(is_single_copy).drop(COPIES).hint("rebalance", "region_key")
    )
    if COPIES not in rows.columns:
        return rebalanced_df
    return union_by_name(
        [rebalanced_df, expand_copies(keyed_df.filter(~is_single_copy))]
    )


def write_changes(
    plans: Mapping[str, DataFrame], output: str, by: str = "region", **notes: Any
) -> ChangePlan:
    """Replace the plan in ``output`` with the given rows per action, even if there are none.

    A row with a ``COPIES`` column is written that many times. Each DataFrame is both counted and
    written, so materialize any that are expensive to compute.
    """
    spark = next(iter(plans.values())).sparkSession
    schemas = {
        action: df.drop(COPIES).schema.jsonValue() for action, df in plans.items()
    }
    notes.update(id=uuid.uuid4().hex, by=by, schemas=schemas)
    with VersionedFolder(spark, output).publishing(**notes) as version:
        write_jobs = (
            partial(_write_action, df, by, f"{version.path}/{action}")
            for action, df in plans.items()
        )
        # Only one row per output partition is collected to the driver.
        counts, *_ = run_concurrently(
            spark, count_changes(plans, by).collect, *write_jobs
        )
        version.notes["counts"] = sorted(
            counts, key=lambda row: (row.action, row.region_key or "")
        )
    plan = ChangePlan(spark, version)
    for line in plan.describe():
        log.info(line)
    return plan


def get_current_plan(spark: SparkSession, output: str) -> ChangePlan | None:
    """Return the latest published plan in ``output``, if any."""
    version = VersionedFolder(spark, output).current()
    return ChangePlan(spark, version) if version else None


def require_plan(spark: SparkSession, output: str, *actions: str) -> ChangePlan:
    """Return the current non-streaming plan in ``output``, or raise ``PlanError``.

    If ``actions`` are given, the plan must contain at least one of them.
    """
    plan = get_current_plan(spark, output)
    if plan is None:
        raise PlanError(f"no plan is stored in {output}")
    if plan.version.notes.get("adds"):
        raise PlanError(
            f"{output} holds a stream's change sets, which are one plan per batch"
        )
    if actions and not set(actions) & set(plan.actions):
        raise PlanError(f"the plan in {output} has no {' or '.join(actions)}")
    return plan


def get_unfinished_plan(spark: SparkSession, output: str) -> ChangePlan | None:
    """Return the plan that an interrupted run did not finish applying, if any."""
    plan = get_current_plan(spark, output)
    return None if plan is None or plan.is_finished() else plan


def read_changes(
    spark: SparkSession,
    output: str,
    action: str,
    schema: StructType,
    region: str | None = None,
) -> DataFrame:
    """Read the pending rows of an action, optionally for one region.

    Only matching partitions are scanned. The result is empty if the plan, action or region does
    not exist.
    """
    plan = get_current_plan(spark, output)
    if plan is None or action not in plan.actions:
        return create_empty_df(spark, schema)
    return plan.read_pending(action, region).to(schema)


def list_active_plans(spark: SparkSession, output: str) -> list[ChangePlan]:
    """List the current plan or, for streaming output, every micro-batch's plan, oldest first."""
    plan = get_current_plan(spark, output)
    if plan is None or not plan.version.notes.get("adds"):
        return [require_plan(spark, output)]
    return [
        ChangePlan(spark, batch) for batch in VersionedFolder(spark, output).published()
    ][::-1]


def retire_change_set(
    spark: SparkSession,
    output: str,
    action: str,
    region: str,
    version: int | None = None,
) -> list[str]:
    """Record that an external tool has applied one action in one region; see ``retire_region``.

    ``version`` identifies the plan that the tool received and is required for streaming output.
    Returns the retired partition paths, for a retention job to delete.
    """
    if version is None:
        plan = require_plan(spark, output)
    elif requested_version := VersionedFolder(spark, output).get(version):
        plan = ChangePlan(spark, requested_version)
    else:
        raise PlanError(f"{output} has no plan of version {version}")
    return list(plan.folders(plan.retire_region(action, region)))


def read_appended_changes(
    spark: SparkSession, output: str, action: str, schema: StructType
) -> DataFrame:
    """An action's rows from every plan in ``output``, where a stream adds one plan per batch."""
    batch_paths = VersionedFolder(spark, output).published_paths()
    return _read_folders(spark, [f"{path}/{action}" for path in batch_paths], schema)


def _write_action(rows: DataFrame, by: str, folder: str) -> None:
    partition_by_region(rows, by).write.options(**CSV_WRITING).partitionBy(
        "region_key"
    ).csv(folder)


def _read_folders(
    spark: SparkSession, folders: list[str], schema: StructType
) -> DataFrame:
    if not folders:
        return create_empty_df(spark, schema)
    paths = [escape_glob(folder) for folder in folders]
    return spark.read.options(**CSV_READING).csv(
        paths, schema, recursiveFileLookup=True
    )


def _partition_value(key: Column) -> Column:
    """Return the region key, or its SHA-256 digest if it cannot be used in a directory name."""
    escaped_length = octet_length(key) + 2 * regexp_count(key, lit(_ESCAPED_CHARS))
    is_valid_name = (escaped_length <= _MAX_PARTITION_VALUE_LENGTH) & ~key.contains(
        "\0"
    )
    return when(is_valid_name, key).otherwise(upper(sha2(key, 256)))
