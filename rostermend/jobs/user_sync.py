"""The nightly user sync: export, plan, create, update, and then synchronise the groups.

All state is persisted in the work folder and the stored tables, so rerunning the job resumes an
interrupted run.
"""

from pyspark.sql import DataFrame

from rostermend.defaults import ROOT_UNIT
from rostermend.functions.text import empty_strings_to_null
from rostermend.jobs.applying import apply_groups, apply_user_plan
from rostermend.jobs.planning import export_accounts, plan_users
from rostermend.sources.change_sets import ChangePlan, get_unfinished_plan
from rostermend.storage.stored_table import StoredTable


class UserSync:
    """Sync one domain of a stored accounts table with the roster.

    If a ``members`` table is given, groups are also synced, using the subtrees under ``root_unit``.
    """

    def __init__(
        self,
        domain: str,
        accounts: StoredTable,
        work_folder: str,
        members: StoredTable | None = None,
        root_unit: str = ROOT_UNIT,
    ):
        self.domain = domain
        self.accounts = accounts
        self.members = members
        self.root_unit = root_unit
        self.export_folder = f"{work_folder}/accounts_export"
        self.plan_folder = f"{work_folder}/user_changes"
        self._spark = accounts.spark

    def run(
        self,
        roster_export: str | DataFrame,
        layout: str | None = None,
        stop_after: int | None = None,
    ) -> ChangePlan:
        """Resume an interrupted run, or start a new one if there is none.

        ``roster_export`` is the export's path, or the DataFrame from ``exports.read_roster``.
        ``stop_after`` limits the number of change sets applied by this call, for staged rollouts.
        """
        resumed = self.resume(stop_after)
        return resumed or self._apply(self._plan(roster_export, layout), stop_after)

    def resume(self, stop_after: int | None = None) -> ChangePlan | None:
        """Resume an interrupted run using only persisted state. Return None if there is none."""
        plan = get_unfinished_plan(self._spark, self.plan_folder)
        return plan and self._apply(plan, stop_after)

    def current_accounts(self) -> DataFrame:
        """Return the stored accounts with empty strings converted to null, as in the directory."""
        return empty_strings_to_null(self.accounts.read())

    def export(self) -> str:
        """Overwrite the snapshot of the domain's accounts and return its folder."""
        return export_accounts(self.accounts.read(), self.domain, self.export_folder)

    def sync_groups(self, plan: ChangePlan) -> None:
        """Rerun the group sync stage, for example after a group was edited manually."""
        apply_groups(plan, self.accounts, self.members, self.root_unit)

    def _plan(self, roster_export: str | DataFrame, layout: str | None) -> ChangePlan:
        paths = roster_export, self.export(), self.plan_folder
        return plan_users(self._spark, *paths, self.domain, layout)

    def _apply(self, plan: ChangePlan, stop_after: int | None) -> ChangePlan:
        apply_user_plan(plan, self.accounts, self.members, self.root_unit, stop_after)
        return plan
