"""Validate sketches against exact results, and the booking model against a reference fit and holdout data."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepace.operators.propensity import BookingModel
from carepace.plans.tuning import train_booking_model
from carepace.queries import reporting, tuning
from carepace.sources import catalog
from tests.support.compare import collect_records, run_sql, values
from tests.support.rows import dispatch, event, october, snapshot, write_dataset

DATASETS = ["sf0.1", "awkward", "empty"]
TERMS = ["risk", "days", "chronic", "no_shows", "intercept"]
EXAMPLES_SQL = """
SELECT campaign_id, patient_id, first_sent_ts, booked IS TRUE AS booked, isfinite(weighted_priority_score) AS is_finite,
       risk_score_raw AS risk, least(days_since_pcp_visit, 365)::DOUBLE AS days, 1::DOUBLE AS intercept,
       least(chronic_condition_count, 10)::DOUBLE AS chronic, least(no_show_count_12m, 8)::DOUBLE AS no_shows
FROM (SELECT campaign_id, patient_id, min(dispatch_ts) AS first_sent_ts FROM fact_campaign_dispatch
      WHERE send_status = 'SENT' AND campaign_id IS NOT NULL GROUP BY ALL)
JOIN {{patient_priority_scores}} USING (patient_id)
LEFT JOIN (SELECT DISTINCT campaign_id, patient_id, true AS booked FROM {{curate_outcomes}}
           WHERE event_type = 'SCHEDULED') USING (campaign_id, patient_id)
"""


@pytest.mark.parametrize("tables", DATASETS)
def test_approx_reach_is_close_to_exact_distinct_count(spark, folders, tables):
    groups = defaultdict(list)
    sends = (
        "FROM {{curate_outcomes}} WHERE event_type = 'SENT' AND campaign_id IS NOT NULL"
    )
    for send in collect_records(run_sql(folders[tables], sends)):
        campaign_id = send["campaign_id"]
        week_start = send["event_ts"].date() - timedelta(
            days=send["event_ts"].weekday()
        )
        levels = dict(
            CAMPAIGN_WEEK=(campaign_id, week_start),
            CAMPAIGN=(campaign_id, None),
            WEEK=(None, week_start),
            ALL=(None, None),
        )
        for level, key in levels.items():
            groups[(level, *key)].append(send["patient_id"])

    estimates = reporting.approx_patient_reach(spark, folders[tables]).collect()
    assert len(estimates) == len(groups)
    for *key, sends, approx_reach in estimates:
        assert sends == len(groups[tuple(key)])
        assert approx_reach == pytest.approx(len(set(groups[tuple(key)])), rel=0.03)


def assert_quantiles(estimates_df, exact_values, percentiles) -> None:
    groups = {
        name: rows["value"].to_numpy()
        for name, rows in exact_values.to_pandas().groupby("name")
    }
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(product(groups, percentiles))
    for name, percentile, count, estimate in rows:
        rank = percentile / 100 * count
        tolerance = 0.001 * count + 1
        assert count == len(groups[name]) and estimate in groups[name]
        assert (groups[name] < estimate).sum() <= rank + tolerance and (
            groups[name] <= estimate
        ).sum() >= rank - tolerance


@pytest.mark.parametrize("tables", DATASETS)
def test_score_quantiles_are_within_rank_tolerance(spark, folders, tables):
    scores_sql = "SELECT risk_tier AS name, weighted_priority_score AS value FROM {{current_queue}}"
    estimates_df = reporting.approx_score_quantiles(spark, folders[tables])
    assert_quantiles(
        estimates_df, run_sql(folders[tables], scores_sql), [20, 40, 60, 80]
    )


@pytest.mark.parametrize("tables", DATASETS)
def test_lag_quantiles_are_within_rank_tolerance(spark, folders, tables):
    lag_expr = "floor((epoch_us(_ingested_at) - epoch_us(event_ts)) / 1e6)"
    lags = run_sql(
        folders[tables],
        f"SELECT event_type AS name, {lag_expr} AS value FROM " + "{{curate_outcomes}}",
    )
    assert_quantiles(
        reporting.approx_outcome_lag(spark, folders[tables]), lags, [50, 90, 99]
    )


def fit_reference_model(examples) -> np.ndarray:
    features = examples[TERMS].to_numpy()
    labels = examples["booked"].to_numpy(float)
    weights = np.zeros(len(TERMS))
    for _ in range(30):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )
    return weights


def area_under_curve(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.1", "awkward"])
def test_fitted_weights_match_maximum_likelihood_estimates(spark, folders, tables):
    examples = run_sql(folders[tables], EXAMPLES_SQL).to_pandas().query("is_finite")
    fitted_terms = {
        row.term: row
        for row in tuning.fit_priority_weights(spark, folders[tables]).collect()
    }
    assert [fitted_terms[term].coefficient for term in TERMS] == pytest.approx(
        fit_reference_model(examples), rel=1e-3
    )
    assert {row[2:] for row in fitted_terms.values()} == {
        (len(examples), examples["booked"].sum())
    }


@pytest.mark.parametrize("booked", [False, True])
def test_fit_converges_with_extreme_outlier(spark, folders, booked):
    examples = run_sql(folders["sf0.01"], EXAMPLES_SQL).to_pandas()[
        [*TERMS, "booked", "is_finite"]
    ]
    examples.loc[0, ["days", "booked"]] = [-2_900_000.0, booked]
    model = BookingModel.fit(spark.createDataFrame(examples))
    assert [*model.coefficients.values(), model.intercept] == pytest.approx(
        fit_reference_model(examples), rel=1e-3
    )


def test_propensity_meets_baseline_auc_on_holdout(spark, folders):
    examples = run_sql(folders["sf0.1"], EXAMPLES_SQL).to_pandas()
    is_training = examples["first_sent_ts"] < october(5, 0)
    predictions = (
        tuning.booking_propensity(spark, folders["sf0.1"]).toArrow().to_pandas()
    )
    holdout = examples[~is_training].merge(predictions, validate="1:1")
    assert len(holdout) == len(predictions) == (~is_training).sum()

    baseline_auc = area_under_curve(
        holdout[TERMS] @ fit_reference_model(examples[is_training]), holdout["booked"]
    )
    assert area_under_curve(holdout["booking_probability"], holdout["booked"]) >= max(
        baseline_auc - 0.005, 0.55
    )


def test_training_ignores_holdout_labels_and_records_auc(spark, warehouse, folders):
    examples_df = spark.createDataFrame(run_sql(folders["awkward"], EXAMPLES_SQL))
    is_holdout = F.col("first_sent_ts") >= october(19)
    models = []
    for variant_df in (
        examples_df.withColumn("booked", F.col("booked") != is_holdout),
        examples_df,
    ):
        predictions = (
            train_booking_model(warehouse, variant_df, october(19))
            .toArrow()
            .to_pandas()
        )
        models.append(BookingModel.from_table(warehouse[catalog.BOOKING_MODEL].read()))

    assert models[0].coefficients == pytest.approx(models[1].coefficients)
    assert predictions["booking_probability"].between(0, 1).all()
    auc = area_under_curve(predictions["booking_probability"], predictions["booked"])
    assert values(
        warehouse[catalog.BOOKING_MODEL_QUALITY].read(), "roc_auc"
    ) == pytest.approx(sorted([auc, 1 - auc]))


@pytest.mark.parametrize("trained_on", [[], ["a"]], ids=["nobody", "nobody who booked"])
def test_returns_valid_probabilities_with_insufficient_training_data(
    spark, tmp_path, trained_on
):
    history = [
        dispatch(patient, "SENT", dispatch_ts=october(1)) for patient in trained_on
    ]
    tables = {
        "patient_api_intake": [
            snapshot("a"),
            snapshot("b", risk_score_raw=float("inf")),
        ],
        "fact_campaign_dispatch": [dispatch("b", "SENT"), *history],
    }
    data_dir = write_dataset(tmp_path, tables)
    (probability,) = values(
        tuning.booking_propensity(spark, data_dir), "booking_probability"
    )
    assert 0 <= probability <= 1
    assert (
        values(tuning.fit_priority_weights(spark, data_dir), "example_count")
        == [len(trained_on)] * 5
    )


def test_both_models_handle_extreme_finite_risk_score(spark, tmp_path):
    risks = [1e300, *(float(number % 50) for number in range(1, 60))]
    patients = [f"P{number}" for number in range(60)]
    tables = {
        "patient_api_intake": [
            snapshot(patient, risk_score_raw=risk)
            for patient, risk in zip(patients, risks)
        ],
        "outreach_outcomes_raw": [
            event(patient, patient, "SCHEDULED") for patient in patients[::3]
        ],
        "fact_campaign_dispatch": [
            dispatch(patient, "SENT", dispatch_ts=october(1)) for patient in patients
        ]
        + [dispatch(patient, "SENT", campaign_id="LATER") for patient in patients[:5]],
    }
    data_dir = write_dataset(tmp_path, tables)
    assert (
        values(tuning.fit_priority_weights(spark, data_dir), "example_count")
        == [65] * 5
    )
    probabilities = values(
        tuning.booking_propensity(spark, data_dir), "booking_probability"
    )
    assert len(probabilities) == 5 and all(
        0 <= probability <= 1 for probability in probabilities
    )
