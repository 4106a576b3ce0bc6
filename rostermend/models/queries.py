"""Entry points that run the models on a directory of input tables.

Trained models are saved to ``work_dir`` or, by default, a new directory in shared scratch storage.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rostermend.models import account_links, apply_failures, unusual_runs
from rostermend.storage.scratch import scratch_folder
from rostermend.tables import Tables

REVIEWS_HOLDOUT_START = datetime(2025, 9, 19, tzinfo=timezone.utc)
COMMANDS_HOLDOUT_START = datetime(2025, 9, 22, tzinfo=timezone.utc)


def learn_account_links(
    spark: SparkSession,
    data_dir: str,
    work_dir: str = "",
    holdout_start: datetime = REVIEWS_HOLDOUT_START,
) -> DataFrame:
    """Predict, for each recent review, whether the pupil and the account are the same person.

    The model is trained on help-desk labels for reviews raised before ``holdout_start``. It assigns
    each holdout review a ``score`` from 0 to 1 and is saved with its holdout metrics.
    """
    tables = Tables(spark, data_dir)
    return account_links.learn_account_links(
        tables["link_reviews"],
        tables["roster"],
        tables["accounts"],
        tables.root_unit,
        holdout_start,
        work_dir or scratch_folder(spark, "link-model"),
    )


def predict_apply_failures(
    spark: SparkSession,
    data_dir: str,
    work_dir: str = "",
    holdout_start: datetime = COMMANDS_HOLDOUT_START,
) -> DataFrame:
    """Predict the probability that the directory rejects each recent command.

    The model is trained on entries logged before ``holdout_start``. It assigns each holdout entry a
    ``score`` from 0 to 1, using only outcomes from earlier days, and is saved with its metrics.
    """
    tables = Tables(spark, data_dir)
    return apply_failures.predict_apply_failures(
        tables["apply_log"],
        tables["org_units"],
        tables.domain,
        holdout_start,
        work_dir or scratch_folder(spark, "failure-model"),
    )


def detect_unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each run deviates from each region's baseline command volume and mix.

    Returns one row per run and region. If ``is_unusual`` is true, ``reasons`` distinguishes a bad
    export (a surge, many creates) from a directory issue (an outage, unanswered commands, a slump).
    """
    return unusual_runs.detect_unusual_runs(Tables(spark, data_dir)["apply_log"])
