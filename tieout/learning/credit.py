"""Credit risk models that estimate PD for unrated loans and impute missing LGD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.functions.risk import valid_rate
from tieout.learning.features import (
    approval_features,
    linear_spline_features,
    indicator_features,
    one_hot_encode_grade,
    build_loan_facts,
    log_odds,
    relative_gap,
)
from tieout.learning.regression import is_held_out, fit_fractional_regression
from tieout.sources.schemas import FEEDS, LOAN_OUTCOMES, ORIGINATION, RISK
from tieout.sources.tables import read_tables
from tieout.workspace import stage

# Baseline PD for unrated loans, before any learned adjustment.
_TYPICAL_PD = 0.05
_LGD_KNOTS = (0, 0.5, 1)
_DIFFERENCE_KNOTS = (-1, -0.2, -0.02, 0, 0.02, 0.2, 1)


def predict_default_probabilities(
    origination: DataFrame, ledger: DataFrame, risk: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Predict the default probability of every approved loan with logistic regression.

    The model adjusts the risk system's PD using origination and ledger data. A PD of exactly 0 or 1 is usually a
    placeholder, so those loans are treated as unrated. Unrated loans get separate grade coefficients.
    """
    pd = F.col("pd")
    facts = build_loan_facts(
        origination,
        ["loanid"],
        [
            ledger.select("loanid", "saldocontable"),
            risk.select("loanid", "pd", "lgd"),
            outcomes.select("loanid", "defaulted"),
        ],
        balance=F.max("saldocontable"),
        pd=F.max(valid_rate("pd")),
        lgd=F.max(valid_rate("lgd")),
        defaulted=F.max("defaulted"),
    )
    derived_cols = {
        "held_out": is_held_out(),
        "pd_log_odds": F.when(
            (pd > 0) & (pd < 1), log_odds(pd) - log_odds(F.lit(_TYPICAL_PD))
        ),
        "balance_gap": relative_gap(F.col("approved"), F.col("balance")),
    }
    loans = stage(facts.withColumns(derived_cols))
    is_unrated = F.isnull("pd_log_odds")
    features = [
        or_zero("pd_log_odds"),
        *indicator_features(
            is_unrated,
            pd == 1,
            *(is_unrated & has_grade for has_grade in one_hot_encode_grade()),
        ),
        *approval_features(),
        *linear_spline_features("lgd", _LGD_KNOTS),
        *linear_spline_features("balance_gap", _DIFFERENCE_KNOTS),
    ]
    probability = fit_fractional_regression(
        loans, features, F.col("defaulted") == 1, "binomial"
    )
    return loans.select(
        "loanid", "held_out", "defaulted", probability.alias("default_probability")
    )


def default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a default probability model on observed outcomes and score every approved loan, including unrated ones."""
    return predict_default_probabilities(
        *read_tables(spark, data_dir, *FEEDS, LOAN_OUTCOMES)
    )


def impute_lgd(origination: DataFrame, risk: DataFrame) -> DataFrame:
    """Return observed, predicted and imputed LGD per approved loan. Predictions use amount, date and grade."""
    facts = build_loan_facts(
        origination,
        ["loanid"],
        [risk.select("loanid", "lgd")],
        observed_lgd=F.max(valid_rate("lgd")),
    )
    loans = stage(facts.withColumn("held_out", is_held_out()))
    predicted = fit_fractional_regression(
        loans, approval_features(), F.col("observed_lgd"), "gaussian"
    )
    return loans.select(
        "loanid", "held_out", "observed_lgd", predicted.alias("predicted_lgd")
    ).withColumn("filled_lgd", F.coalesce("observed_lgd", "predicted_lgd"))


def missing_lgd_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid loss given default, so the affected mismatches can get a nonzero score."""
    return impute_lgd(*read_tables(spark, data_dir, ORIGINATION, RISK))
