"""The admin sync: export the role's grants, plan the missing ones and add them.

As with the user sync, rerunning the job resumes an interrupted run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rostermend.jobs.applying import ADDED_BY, apply_grant_plan
from rostermend.jobs.planning import export_grants, plan_grants
from rostermend.sources.change_sets import ChangePlan, get_unfinished_plan
from rostermend.storage.stored_table import StoredTable


def sync_grants(
    wanted_export: str,
    grants: StoredTable,
    work_folder: str,
    role: str,
    layout: str | None = None,
) -> ChangePlan:
    """Add the desired grants for ``role`` to the stored grants table, which covers all roles."""
    spark = grants.spark
    plan_folder = f"{work_folder}/grant_changes"
    plan = get_unfinished_plan(spark, plan_folder)
    if plan is None:
        current_export = export_grants(
            grants.read(), role, f"{work_folder}/grants_export"
        )
        plan = plan_grants(
            spark, wanted_export, current_export, plan_folder, role, layout
        )
    apply_grant_plan(plan, grants)
    return plan


def flag_new_grants(grants: DataFrame, plan: ChangePlan) -> DataFrame:
    """Return the stored grants with an ``is_new`` flag marking those added by this plan."""
    added_by = col(ADDED_BY) if ADDED_BY in grants.columns else lit(None)
    return grants.withColumn("is_new", added_by.eqNullSafe(plan.id)).drop(ADDED_BY)
