import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, when

from rostermend.models import classifier, queries
from rostermend.models.account_links import learn_account_links, build_link_examples
from rostermend.models.apply_failures import (
    build_failure_examples,
    predict_apply_failures,
)
from rostermend.models.queries import COMMANDS_HOLDOUT_START, REVIEWS_HOLDOUT_START
from rostermend.models.unusual_runs import detect_unusual_runs
from rostermend.tables import Tables
from tests.school import DOMAIN
from tests.support import to_multiset, column, create_df, read_rows


def area_under_roc(scores, labels):
    positives, negatives = (
        [scores[key] for key in scores if labels[key] is label]
        for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def compute_link_scores(tables, reviews_df, model_dir):
    roster_and_accounts = tables["roster"], tables["accounts"]
    return learn_account_links(
        reviews_df, *roster_and_accounts, "/Students", REVIEWS_HOLDOUT_START, model_dir
    )


def test_link_model_meets_auc_threshold_and_reproduces_scores_after_reload(
    spark, sample_tables, folder
):
    tables = Tables(spark, sample_tables)
    scored_df = compute_link_scores(tables, tables["link_reviews"], folder)
    reviews = read_rows(sample_tables, "link_reviews")
    labels = {row["review_id"]: row["same_person"] for row in reviews}
    auc = area_under_roc(dict(scored_df.collect()), labels)
    assert auc >= 0.85

    model, metadata = classifier.load_model(spark, folder)
    assert metadata["held_out"]["area_under_roc"] == pytest.approx(auc)
    holdout_df = tables["link_reviews"].filter(
        col("raised_at") >= REVIEWS_HOLDOUT_START
    )
    examples_df = build_link_examples(
        holdout_df, tables["roster"], tables["accounts"], "/Students"
    )
    assert to_multiset(
        classifier.score(model, examples_df).select("review_id", "score")
    ) == to_multiset(scored_df)


def test_link_scores_are_independent_of_holdout_labels_and_row_order(
    spark, awkward_tables, folder
):
    tables = Tables(spark, awkward_tables)
    is_holdout = col("raised_at") >= REVIEWS_HOLDOUT_START
    flipped_df = tables["link_reviews"].withColumn(
        "same_person", col("same_person") != is_holdout
    )
    scores = sorted(queries.learn_account_links(spark, awkward_tables).collect())
    assert (
        sorted(compute_link_scores(tables, flipped_df.repartition(5), folder).collect())
        == scores
    )
    assert [row.review_id for row in scores] == column(
        flipped_df.filter(is_holdout), "review_id"
    )
    assert all(0 <= row.score <= 1 for row in scores)


def test_link_scores_default_to_one_half_without_labels(spark, awkward_tables, folder):
    tables = Tables(spark, awkward_tables)
    unlabeled_df = tables["link_reviews"].filter(col("same_person").isNull())
    assert set(column(compute_link_scores(tables, unlabeled_df, folder), "score")) == {
        0.5
    }


def test_failure_model_meets_auc_threshold(spark, sample_tables, folder):
    tables = Tables(spark, sample_tables)
    scored_df = predict_apply_failures(
        tables["apply_log"], tables["org_units"], DOMAIN, COMMANDS_HOLDOUT_START, folder
    )
    label_by_status = {"failed": True, "ok": False}
    log = read_rows(sample_tables, "apply_log")
    labels = {row["entry_id"]: label_by_status.get(row["status"]) for row in log}
    auc = area_under_roc(dict(scored_df.collect()), labels)
    assert auc >= 0.8
    _, metadata = classifier.load_model(spark, folder)
    assert metadata["held_out"]["area_under_roc"] == pytest.approx(auc)


def test_every_holdout_command_is_scored_once(spark, awkward_tables):
    scores = queries.predict_apply_failures(spark, awkward_tables).collect()
    log = read_rows(awkward_tables, "apply_log")
    holdout_ids = {
        row["entry_id"] for row in log if row["logged_at"] >= COMMANDS_HOLDOUT_START
    }
    assert sorted(row.entry_id for row in scores) == sorted(holdout_ids)
    assert all(0 <= row.score <= 1 for row in scores)


def test_failure_features_do_not_leak_same_day_or_future_outcomes(
    spark, awkward_tables
):
    tables = Tables(spark, awkward_tables)
    cutoff = COMMANDS_HOLDOUT_START
    log_df = tables["apply_log"]
    outcome_cols = ("status", "error_code", "duration_ms")
    masked_log_df = log_df.withColumns(
        {name: when(col("logged_at") < cutoff, col(name)) for name in outcome_cols}
    )
    features_df, masked_features_df = (
        build_failure_examples(df, tables["org_units"], DOMAIN)
        .filter(col("logged_at") < cutoff + timedelta(days=1))
        .select("entry_id", col("evidence").cast("string"))
        for df in (log_df, masked_log_df)
    )
    assert to_multiset(features_df) == to_multiset(masked_features_df)


def test_injected_anomalies_are_flagged_but_low_weekend_volume_is_not(spark):
    rng = random.Random(4)
    start_time = datetime(2025, 9, 1, 2, tzinfo=timezone.utc)
    log = []
    anomalies = {
        (3, "north"): "many_failures",
        (8, "south"): "many_creates",
        (10, "west"): "surge",
        (16, "north"): "many_unanswered",
        (25, "east"): "slump",
    }
    for run_id in range(26):
        run_time = start_time + timedelta(days=run_id)
        for region, baseline in {
            "north": 400,
            "south": 150,
            "west": 60,
            "east": 40,
        }.items():
            anomaly = anomalies.get((run_id, region))
            volume = (
                baseline
                * (0.4 if run_time.weekday() > 4 else 1)
                * rng.uniform(0.9, 1.1)
            )
            for _ in range(round(volume * {"surge": 4, "slump": 0}.get(anomaly, 1))):
                is_create = rng.random() < (0.9 if anomaly == "many_creates" else 0.2)
                weights = {"many_failures": (5, 5, 0), "many_unanswered": (6, 0.5, 4)}
                (status,) = rng.choices(
                    ["ok", "failed", None], weights.get(anomaly, (95, 5, 0.2))
                )
                action = "user_create" if is_create else "user_update"
                log.append(
                    (
                        len(log),
                        run_id,
                        run_time,
                        action,
                        region,
                        None,
                        None,
                        status,
                        None,
                        None,
                    )
                )

    results = detect_unusual_runs(
        create_df(spark, "apply_log", log + log[:500])
    ).collect()
    assert len(results) == 26 * 4
    assert sum(row.n_commands for row in results) == len(log)
    flagged = {
        (row.run_id, row.region_key): row.reasons for row in results if row.is_unusual
    }
    assert flagged == anomalies

    log_with_gaps = [entry for entry in log if entry[1] not in (1, 12)]
    results = (
        detect_unusual_runs(create_df(spark, "apply_log", log_with_gaps))
        .filter("is_unusual")
        .collect()
    )
    missing_runs = Counter(
        (row.run_date.day, row.reasons) for row in results if row.run_id is None
    )
    assert missing_runs == {(2, "no_run"): 4, (13, "no_run"): 4}
    assert {
        (row.run_id, row.region_key): row.reasons for row in results if row.run_id
    } == anomalies


def test_unusual_runs_count_each_log_entry_once(spark, data_dir):
    results = queries.detect_unusual_runs(spark, data_dir).collect()
    entry_ids = {row["entry_id"] for row in read_rows(data_dir, "apply_log")}
    assert sum(row.n_commands for row in results) == len(entry_ids)
    assert len({(row.run_id, row.region_key) for row in results}) == len(results)
    assert all(row.score >= 0 for row in results)


def test_only_run_with_most_backend_errors_is_flagged_as_outage(spark, sample_tables):
    log = read_rows(sample_tables, "apply_log")
    error_counts = Counter(
        row["run_id"] for row in log if row["error_code"] == "backend"
    )
    runs_df = queries.detect_unusual_runs(spark, sample_tables)
    outages_df = runs_df.filter(col("reasons").contains("outage"))
    assert set(column(outages_df, "run_id")) == {
        max(error_counts, key=error_counts.get)
    }
