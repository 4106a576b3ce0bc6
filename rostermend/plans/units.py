"""Find the org units that must be created before a plan can be applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_count, regexp_replace

from rostermend.functions.org_paths import explode_ancestor_units
from rostermend.functions.text import empty_to_null, is_non_empty
from rostermend.operators.joins import missing
from rostermend.operators.rows import COPIES, row_weight, union_by_name

_VALID_PATH_PATTERN = r"\A(?:/[^/]++)++\z"


def missing_org_units(
    user_requests: DataFrame, grant_creates: DataFrame, org_units: DataFrame
) -> DataFrame:
    """Return the missing units referenced by planned changes, and their missing ancestors.

    The directory rejects these changes on every run. Creating the units in ``depth`` order
    unblocks the ``n_waiting`` changes in each unit's subtree. Invalid paths are excluded.
    """
    user_changes = user_requests.dropna(subset="action").withColumnRenamed(
        "org", "org_unit"
    )
    path_counts = (
        union_by_name(
            df.withColumn(COPIES, row_weight(df))
            for df in (user_changes, grant_creates)
        )
        .filter(is_non_empty("region"))
        .groupBy("org_unit")
        .agg(F.sum(COPIES).alias("n_waiting"))
        .filter(col("org_unit").rlike(_VALID_PATH_PATTERN))
    )
    missing_paths = missing(path_counts, org_units, ("org_unit", "org_unit_path"))
    required_units = (
        explode_ancestor_units(missing_paths, "org_unit")
        .filter(col("unit").rlike(_VALID_PATH_PATTERN))
        .groupBy(col("unit").alias("org_unit_path"))
        .agg(F.sum("n_waiting").alias("n_waiting"))
    )
    parent = empty_to_null(regexp_replace("org_unit_path", r"/[^/]++\z", ""))
    return missing(required_units, org_units, "org_unit_path").select(
        "org_unit_path",
        coalesce(parent, lit("/")).alias("parent_path"),
        regexp_count("org_unit_path", lit("/")).alias("depth"),
        "n_waiting",
    )
