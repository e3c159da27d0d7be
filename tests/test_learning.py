"""Tests for the ML jobs, with models evaluated on holdout loans."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.portfolios import create_table_df
from tests.support import assert_same_rows, query, collect_rows
from tieout import enrich, learning, read_tables
from tieout.learning.credit import predict_default_probabilities, impute_lgd
from tieout.learning.mismatches import predict_mismatch_propensities
from tieout.learning.outliers import detect_outlier_loans
from tieout.sources.schemas import FEEDS, LEDGER, LOAN_OUTCOMES, ORIGINATION, RISK
from tieout.specs import load_spec_sql


def auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * (len(labels) - positives))


def overwrite_holdout_values(df, column, value):
    return df.withColumn(
        column, F.when(F.col("loanid") % 5 == 0, value).otherwise(F.col(column))
    )


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return read_tables(spark, messy_dir, *FEEDS, LOAN_OUTCOMES)


def test_default_model_outperforms_risk_system_pd(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    loans = (
        learning.default_model(spark, data_dir).toPandas().dropna(subset="defaulted")
    )
    max_pd_sql = "SELECT loanid, max(pd) FROM riesgo WHERE NOT isnan(pd) AND pd BETWEEN 0 AND 1 GROUP BY loanid"
    pd_by_loan = dict(query(data_dir, max_pd_sql))
    test = loans[loans.held_out]
    base_rate = loans.defaulted[~loans.held_out].mean()

    assert (
        auc(test.defaulted, test.default_probability)
        > auc(test.defaulted, test.loanid.map(pd_by_loan).fillna(0)) + 0.02
    )
    assert ((test.defaulted - test.default_probability) ** 2).mean() < 0.95 * (
        (test.defaulted - base_rate) ** 2
    ).mean()


def test_default_model_scores_all_messy_loans_without_holdout_leakage(messy, messy_dir):
    *feeds, outcomes = messy
    scored = predict_default_probabilities(*feeds, outcomes)
    expected_sql = """
        SELECT DISTINCT loanid, loanid % 5 = 0, defaulted
        FROM originacion LEFT JOIN loan_outcomes USING (loanid) WHERE loanid IS NOT NULL
    """
    in_range = scored.where("default_probability between 0 and 1").drop(
        "default_probability"
    )
    assert_same_rows(collect_rows(in_range), query(messy_dir, expected_sql))

    rescored = predict_default_probabilities(
        *feeds, overwrite_holdout_values(outcomes, "defaulted", 1)
    )
    assert set(collect_rows(rescored.drop("defaulted"))) == set(
        collect_rows(scored.drop("defaulted"))
    )


@pytest.mark.parametrize(
    ("condition", "probability"), [("defaulted = 0", 0.0), ("false", 0.5)]
)
def test_prediction_is_constant_for_single_class_or_empty_labels(
    messy, condition, probability
):
    *feeds, outcomes = messy
    scored = predict_default_probabilities(*feeds, outcomes.where(condition))
    assert collect_rows(scored.select("default_probability").distinct()) == [
        (probability,)
    ]


def test_mismatch_propensity_outperforms_ranking_by_amount(spark, sample_dir):
    test = learning.mismatch_propensity(spark, sample_dir).where("held_out").toPandas()
    max_amount_sql = "SELECT loanid, coalesce(max(importeaprobado), 0)::DOUBLE FROM originacion GROUP BY loanid"
    amount_by_loan = dict(query(sample_dir, max_amount_sql))
    assert (
        auc(test.mismatch, test.mismatch_probability)
        > auc(test.mismatch, test.loanid.map(amount_by_loan)) + 0.03
    )
    assert test.mismatch_probability.mean() == pytest.approx(
        test.mismatch.mean(), abs=0.03
    )


def test_mismatch_propensity_has_correct_labels_and_no_holdout_leakage(
    messy, messy_dir
):
    origination, ledger, *_ = messy
    scored = predict_mismatch_propensities(origination, ledger)
    expected_sql = f"""
        SELECT loanid, clienteid, loanid % 5 = 0, bool_or(mismatch) FROM ({load_spec_sql("reconciled_rows")})
        WHERE _merge = 'both' AND loanid IS NOT NULL AND clienteid IS NOT NULL GROUP BY loanid, clienteid
    """
    in_range = scored.where("mismatch_probability between 0 and 1").drop(
        "mismatch_probability"
    )
    assert_same_rows(collect_rows(in_range), query(messy_dir, expected_sql))

    rescored = predict_mismatch_propensities(
        origination, overwrite_holdout_values(ledger, "saldocontable", 777_777)
    )
    assert set(collect_rows(rescored.drop("mismatch"))) == set(
        collect_rows(scored.drop("mismatch"))
    )


def test_lgd_imputation_outperforms_mean_baseline(spark, sample_dir):
    loans = learning.missing_lgd_imputation(spark, sample_dir).toPandas()
    assert loans.filled_lgd.equals(loans.observed_lgd.fillna(loans.predicted_lgd))
    test = loans[loans.held_out].dropna()
    train_mean = loans.observed_lgd[~loans.held_out].mean()
    assert np.linalg.norm(
        test.observed_lgd - test.predicted_lgd
    ) < 0.7 * np.linalg.norm(test.observed_lgd - train_mean)


def test_imputation_ignores_holdout_lgd(messy):
    origination, _, risk, _ = messy
    scored, rescored = (
        collect_rows(impute_lgd(origination, ratings).select("loanid", "predicted_lgd"))
        for ratings in (risk, overwrite_holdout_values(risk, "lgd", 0.99))
    )
    assert set(scored) == set(rescored)
    assert all(0 <= lgd <= 1 for _, lgd in scored)


def test_clusters_are_compact_and_converged(spark, sample_dir):
    clustered = learning.mismatch_clusters(spark, sample_dir).toPandas()
    points = clustered[["log_size", "relative_gap", "bounded_pd"]]
    centroids = points.groupby(clustered.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.99
    assert (
        distances[clustered.index, clustered.cluster_id].sum()
        <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("folder", ["messy_dir", "edge_dir"])
def test_every_mismatch_has_features_and_cluster_id(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = f"""
        SELECT loanid, clienteid, log10(abs_difference),
               difference / (abs(importeaprobado) + abs(saldocontable))::DOUBLE,
               least(greatest(coalesce(pd, 0), 0), 1)
        FROM ({load_spec_sql("enriched_rows")}) WHERE mismatch
    """
    clustered = learning.mismatch_clusters(spark, data_dir).where(
        "cluster_id between 0 and 5"
    )
    assert_same_rows(
        collect_rows(clustered.drop("cluster_id")), query(data_dir, expected_sql)
    )


def test_detects_injected_anomalies_in_loans_that_reconcile(spark):
    rng = random.Random(4)
    approvals = []
    entries = []
    ratings = []
    injected_anomalies = {
        0: "pd",
        1: "exposure_gap",
        2: "booking_lag",
        3: "disbursement_date",
        4: "provision_gap",
    }
    for loan in range(800):
        anomaly = injected_anomalies.get(loan)
        amount = round(rng.lognormvariate(10, 0.8))
        lgd = rng.uniform(0.3, 0.6)
        pd_value = 4.5 if anomaly == "pd" else rng.lognormvariate(-3.5, 0.5)
        exposure = amount * (10 if anomaly == "exposure_gap" else 1)
        provision = (
            0
            if anomaly == "provision_gap"
            else round(pd_value * lgd * exposure * rng.uniform(0.95, 1.05))
        )
        disbursed_on = (
            date(1970, 1, 1)
            if anomaly == "disbursement_date"
            else date(2020, 1, 1) + timedelta(loan)
        )
        lag = -200 if anomaly == "booking_lag" else rng.randrange(2, 9)
        approvals.append((loan, 1, disbursed_on, amount, "A"))
        # The loan booked early also has many duplicate ledger rows, which must not mask the anomaly.
        entries += [(loan, 1, disbursed_on + timedelta(lag), amount - loan, "Sur")] * (
            400 if lag < 0 else 1
        )
        ratings += [] if loan == 5 else [(loan, pd_value, lgd, exposure, provision)]

    enriched = enrich(
        create_table_df(spark, ORIGINATION, approvals),
        create_table_df(spark, LEDGER, entries),
        create_table_df(spark, RISK, ratings),
    )
    loans = detect_outlier_loans(enriched).orderBy(F.desc("anomaly_score")).collect()

    assert len(loans) == 800
    assert {
        row.loanid: row.main_trait for row in loans[:5] if row.missed_by_threshold
    } == injected_anomalies
    assert sum(row.multivariate_anomaly for row in loans) == 8


def test_every_messy_key_has_finite_anomaly_score(spark, messy_dir):
    scored = learning.multivariate_anomalies(spark, messy_dir).where(
        "anomaly_score between 0 and 1e6"
    )
    keys_sql = "SELECT loanid, clienteid FROM originacion UNION SELECT loanid, clienteid FROM contabilidad"
    assert_same_rows(
        collect_rows(scored.select("loanid", "clienteid")), query(messy_dir, keys_sql)
    )
