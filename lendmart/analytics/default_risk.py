"""Logistic regression model of loan default, using features known at origination."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.folders import materialize
from lendmart.functions.dates import date_key, key_to_date
from lendmart.functions.text import normalize_text
from lendmart.model import StarSchema
from lendmart.operators.joins import lookup_join
from lendmart.reports.measures import is_funded
from lendmart.session import run_concurrently

_NUMERIC_FEATURES = ("rate", "size", "term", "age")
_CATEGORICAL_FEATURES = ("loan_type", "channel", "state")
_NUM_HASHED_FEATURES = 2**9

# Candidate standard deviations for the zero-mean prior on the coefficients, tuned on the training
# loans. Coefficients are per category, per decade of age, per log unit of size and term, and per
# `_RATE_STEP` of interest rate. The step is small, so with little data the model relies mostly on
# the rate, which already prices in the lender's risk assessment.
PRIOR_STDDEVS = (0.01, 0.1, 1.0)
_TUNING_FOLDS = 3
_RATE_STEP = 0.002


def score_newer_loans(star: StarSchema, cutoff: date) -> DataFrame:
    """Train on funded loans originated before `cutoff` and score the remaining funded loans."""
    loans = materialize(_build_features(star), "traits")
    is_before_cutoff = F.col("origination_date_key") < date_key(F.lit(cutoff))
    train_df = loans.filter(is_before_cutoff)
    scoring_df = loans.filter(~is_before_cutoff)
    scored = _fit_logistic_regression(train_df, tune_prior_stddev(train_df))(scoring_df)
    return scored.select(
        "loan_id", F.round("prediction", 6).alias("default_probability"), "default_flag"
    )


def tune_prior_stddev(loans: DataFrame) -> float:
    """Return the smallest prior standard deviation whose holdout log loss is close to the best.

    A third of the loans are held out. Close means within two standard errors of the paired
    per-loan difference, so weaker regularization is chosen only if it is significantly better.
    """
    is_holdout = F.pmod(F.xxhash64("loan_id"), F.lit(_TUNING_FOLDS)) == 0
    fit_tasks = (
        partial(_fit_logistic_regression, loans.filter(~is_holdout), stddev)
        for stddev in PRIOR_STDDEVS
    )
    scored, losses = loans.filter(is_holdout), []
    for index, predict in enumerate(run_concurrently(loans.sparkSession, fit_tasks)):
        loss = -F.log(F.abs(1 - F.col("default_flag") - F.col("prediction")))
        scored = predict(scored).select(*scored.columns, loss.alias(f"loss_{index}"))
        losses.append(F.col(f"loss_{index}"))

    def is_significantly_worse(candidate_loss: Column) -> Column:
        diffs = [candidate_loss - other_loss for other_loss in losses]
        return F.greatest(
            *(
                F.avg(diff) > 2 * F.stddev(diff) / F.sqrt(F.count(diff))
                for diff in diffs
            )
        )

    worse_flags = scored.agg(*map(is_significantly_worse, losses)).first()
    return next(
        stddev for stddev, is_worse in zip(PRIOR_STDDEVS, worse_flags) if not is_worse
    )


def _fit_logistic_regression(
    loans: DataFrame, spread: float
) -> Callable[[DataFrame], DataFrame]:
    """Fit a ridge logistic regression and return a function that adds the `prediction` column.

    `spread` is the prior standard deviation of the coefficients. Iteratively reweighted least
    squares (IRLS) converges in only a few passes.
    """
    loan_count, default_count = loans.agg(
        F.count("*"), F.count_if(F.col("default_flag") == 1)
    ).first()
    if not 0 < default_count < loan_count:
        # The training data has fewer than two classes, so predict the smoothed base rate.
        return lambda df: df.withColumn(
            "prediction", F.lit((default_count + 1) / (loan_count + 2))
        )
    # Spark divides the loss by the sum of the working weights, which is about n p (1 - p).
    penalty = 1 / (default_count * (1 - default_count / loan_count) * spread**2)
    stages = [
        FeatureHasher(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCol="kinds",
            numFeatures=_NUM_HASHED_FEATURES,
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "kinds"], outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", labelCol="default_flag", regParam=penalty, tol=1e-3
        ),
    ]
    return Pipeline(stages=stages).fit(loans).transform


def _build_features(star: StarSchema) -> DataFrame:
    """Build features for funded loans, imputing typical values for null or out-of-range numbers."""
    customers = star.customers.select("customer_id", "state", "dob")
    funded_loans = star.loans.filter(is_funded())
    loans = lookup_join(
        funded_loans, customers, ["customer_id"], "left", costly_rows=True
    )

    raw_rate = F.col("interest_rate").cast("double")
    rate = F.when(raw_rate > 1, raw_rate / 100).otherwise(raw_rate)
    age_years = F.datediff(key_to_date("origination_date_key"), "dob") / 365.25
    return loans.select(
        "loan_id",
        "origination_date_key",
        "default_flag",
        (_impute_out_of_range(rate, 0, 0.5, typical=0.08) / _RATE_STEP).alias("rate"),
        F.log(
            _impute_out_of_range(F.col("approved_amount"), 1, 1e9, typical=15_000)
        ).alias("size"),
        F.log(
            _impute_out_of_range(F.col("loan_term_months"), 1, 600, typical=48)
        ).alias("term"),
        (_impute_out_of_range(age_years, 16, 100, typical=45) / 10).alias("age"),
        *(normalize_text(F.col(name)).alias(name) for name in _CATEGORICAL_FEATURES),
    )


def _impute_out_of_range(
    value: Column, low: float, high: float, typical: float
) -> Column:
    numeric_value = value.cast("double")
    return F.when(numeric_value.between(low, high), numeric_value).otherwise(
        float(typical)
    )
