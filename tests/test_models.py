"""Test model accuracy on held-out days, reproducibility, and detection of injected anomalies."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from gateline import Tables
from gateline.defaults import FIRST_SCORED_DAY
from gateline.plans.models import classifier, queries, risks, sql
from gateline.plans.models.gap_patterns import gap_pattern_clusters
from gateline.plans.models.signers import signer_anomaly_scores
from tests.builders import signoff, table
from tests.comparison import assert_results_equal, sorted_rows, run_sql
from tests.plans import get_physical_plan

RISK_MODELS = {
    "late": (
        queries.late_signoff_risk_model,
        risks.LATE_SIGNOFF_MODEL,
        sql.LATE_SIGNOFF_CASES,
    ),
    "check": (queries.check_failure_model, risks.CHECK_FAILURE_MODEL, sql.CHECK_CASES),
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def held_out(samples_sql: str) -> str:
    return f"FROM ({samples_sql}) WHERE report_date >= DATE '{FIRST_SCORED_DAY}'"


@pytest.mark.parametrize("risk, margin", [("late", 0.02), ("check", 0.03)])
def test_holdout_auc_beats_historical_item_rate_baseline(
    spark, larger_dir, risk, margin
):
    query, model, samples_sql = RISK_MODELS[risk]
    predictions = query(spark, larger_dir).toArrow()
    assert_results_equal(
        predictions.drop_columns(model.risk), run_sql(larger_dir, held_out(samples_sql))
    )

    history_df = run_sql(larger_dir, samples_sql).to_pandas()
    holdout_df = predictions.to_pandas()
    history_df = history_df[history_df.report_date < FIRST_SCORED_DAY]
    item_col = model.key[-1]
    rates = holdout_df[item_col].map(history_df.groupby(item_col)[model.outcome].mean())
    baseline_auc = area_under_curve(
        holdout_df[model.outcome], rates.fillna(history_df[model.outcome].mean())
    )
    assert (
        area_under_curve(holdout_df[model.outcome], holdout_df[model.risk])
        >= baseline_auc + margin
    )


@pytest.mark.parametrize("risk", RISK_MODELS)
def test_all_edge_case_samples_get_valid_risk_scores(spark, awkward_dir, risk):
    query, model, samples_sql = RISK_MODELS[risk]
    predictions = query(spark, awkward_dir).toArrow()
    assert_results_equal(
        predictions.drop_columns(model.risk),
        run_sql(awkward_dir, held_out(samples_sql)),
    )
    assert predictions.num_rows and all(
        0 < value < 1 for value in predictions[model.risk].to_pylist()
    )


def test_saved_model_is_reproducible_and_has_no_signoff_leakage(
    spark, sample_dir, output
):
    predictions = queries.late_signoff_risk_model(spark, sample_dir, output).toArrow()
    assert_results_equal(
        queries.late_signoff_risk_model(spark, sample_dir), predictions
    )
    assert_results_equal(
        queries.late_signoff_risk_model(spark, sample_dir, output, trained=True),
        predictions,
    )

    tables = Tables(spark, sample_dir)
    model = risks.LATE_SIGNOFF_MODEL
    has_timestamp = tables.rules.time("validation_date").isNotNull()
    masked_columns = ("employee_name", "employee_clock_number", "unit_complete_date")
    masked_df = tables.status.withColumns(
        {"validation_date": F.when(has_timestamp, "2024-01-01 00:00:00")}
        | dict.fromkeys(masked_columns, F.lit("x"))
    )
    samples_df = risks.build_late_signoff_samples(masked_df, tables.rules).drop(
        "is_late"
    )
    holdout_df = samples_df.where(F.col("report_date") >= FIRST_SCORED_DAY)
    assert_results_equal(
        model.score(holdout_df, output), predictions.drop_columns("is_late")
    )


def test_model_retains_all_features_and_scores_without_shuffle(
    spark, output, monkeypatch
):
    def build_features() -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(700)), lambda n: F.concat_ws(":", "id", n)
        )

    model = classifier.RiskModel(["id"], "is_bad", "risk", ["id"], build_features)
    samples_df = spark.range(100).withColumn("is_bad", F.col("id") % 2 == 0)
    model.train(samples_df, output)
    assert model.weights(spark, output).count() == 70_001
    predictions_df = model.score(samples_df, output)
    assert "Exchange" not in get_physical_plan(predictions_df)
    assert all(row.is_bad == (row.risk > 0.5) for row in predictions_df.collect())
    monkeypatch.setattr(classifier, "may_broadcast", lambda _: False)
    assert_results_equal(model.score(samples_df, output), predictions_df)


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_gap_clusters_converge_and_beat_frequent_item_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    unit_key = ["report_date", "unit_serial_number"]
    clusters_df = (
        queries.gap_pattern_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(unit_key)
    )
    items_df = run_sql(data_dir, sql.CLUSTERED_OPEN_ITEMS).to_pandas()
    vectors_df = items_df.groupby([*unit_key, "item"]).size().unstack(fill_value=0)
    assert sorted(clusters_df.index) == sorted(vectors_df.index)
    clusters_df = clusters_df.loc[vectors_df.index]
    points = vectors_df.to_numpy()
    assert list(clusters_df.open_count) == list(points.sum(axis=1))
    assert set(clusters_df.cluster_id) <= set(range(5))

    def compute_centroid_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's squared distance to its assigned and nearest centroids."""
        unique_labels, assignments = np.unique(labels, return_inverse=True)
        centroids = np.stack(
            [points[labels == label].mean(axis=0) for label in unique_labels]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(points)), assignments
        ], squared_distances.min(axis=1)

    assigned_dist, nearest_dist = compute_centroid_distances(
        clusters_df.cluster_id.to_numpy()
    )
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
    top_items = points[:, np.argsort(-points.sum(axis=0), kind="stable")[:4]]
    baseline_dist, _ = compute_centroid_distances(
        np.where(top_items.any(axis=1), top_items.argmax(axis=1), 4)
    )
    assert assigned_dist.sum() <= baseline_dist.sum() + 1e-9


def test_gap_clusters_do_not_depend_on_partitioning(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    repartitioned_feeds = tables.feeds.with_status(tables.status.repartition(5))
    assert_results_equal(
        gap_pattern_clusters(repartitioned_feeds, tables.rules),
        gap_pattern_clusters(tables.feeds, tables.rules),
    )


def test_injected_anomalies_get_highest_scores(spark, rules):
    """Inject a different anomaly into each of four signers out of 40 synthetic signers."""
    rng, rows = Random(6), []
    anomalies = {
        "e0": "lateness",
        "e1": "bursts",
        "e2": "shift_mix",
        "e3": "station_mix",
    }
    for signer in (f"e{i}" for i in range(40)):
        for i in range(60):
            serial = f"Z-{signer}-{i}"
            day = f"2024-03-{1 + i // 6:02}"
            station = "CABIN" if signer == "e3" else ("FRAME", "AXLE", "CABIN")[i % 3]
            hour = 13 if rng.random() < (0.6 if signer == "e0" else 0.03) else 6 + i % 6
            time_str = f"{hour:02}:{i % 6 * 9:02}"
            time_str = {"e1": f"08:00:{i % 6:02}", "e2": f"0{i % 6}:00"}.get(
                signer, time_str
            )
            rows.append(signoff(serial, station, signer, time_str, day))
            rows.append(signoff(serial, "GATE", None, "12:00", day))
    scores_df = signer_anomaly_scores(table(spark, "unit_status", rows), rules)
    ranked = sorted_rows(
        scores_df, "anomaly_score", "employee_clock_number", "main_habit"
    )
    assert len(ranked) == 40
    assert {signer: anomaly for _, signer, anomaly in ranked[-4:]} == anomalies
    assert ranked[-4][0] > 3 > ranked[-5][0]


def test_all_signers_in_edge_case_data_are_counted_and_scored(spark, awkward_dir):
    scores = queries.signer_anomaly_scores(spark, awkward_dir).toArrow()
    expected = run_sql(awkward_dir, sql.SIGNER_COUNTS)
    assert_results_equal(scores.select(expected.column_names), expected)
    assert all(score >= 0 for score in scores["anomaly_score"].to_pylist())
