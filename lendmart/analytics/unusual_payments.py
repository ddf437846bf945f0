"""Anomaly scores for payments, relative to the other payments on the same loan.

Size, timing and payer are each scored from 0 to 1. Each payment is compared with leave-one-out
statistics for its loan, so an outlier cannot skew its own baseline. The statistics need only
sums, so a loan with millions of payments is as cheap to profile as any other.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.folders import materialize
from lendmart.functions.dates import key_to_date
from lendmart.functions.money import coalesce_zero
from lendmart.model import StarSchema
from lendmart.operators.joins import lookup_join

REVIEW_THRESHOLD = 0.8

# Features averaged per loan: the log amount, the epoch day, their squares, and a cyclical
# (cosine/sine) encoding of the day of the month.
_FEATURES = ("size", "size_squared", "date", "date_squared", "cycle_x", "cycle_y")
_RADIANS_PER_DAY = 2 * math.pi / 30.44

# Minimum number of other payments needed to establish a baseline.
_MIN_HISTORY = 4
# Lower bounds on the baseline standard deviations: about 20% for the amount, two days for the
# day of the month, and three months for the payment date.
_MIN_SIZE_STDDEV = 0.2
_MIN_DAY_STDDEV = 2.0
_MIN_DATE_STDDEV = 90.0
# A payment this many standard deviations from the baseline scores 0.5.
_HALF_SCORE_DISTANCE = 4.0
# A final payment is a payoff if total principal repaid is within this fraction of the amount lent.
_PAYOFF_TOLERANCE = 0.05


def payments_to_review(
    star: StarSchema, min_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return payments scoring at least `min_score`, with scores rounded to four decimal places."""
    anomalies = score_payments(star).filter(F.col("score") >= min_score)
    scales = {"usual_amount": 2} | {
        name: 4 for name in anomalies.columns if name.endswith("score")
    }
    return anomalies.withColumns(
        {name: F.round(name, scale) for name, scale in scales.items()}
    )


def score_payments(star: StarSchema) -> DataFrame:
    """Return every payment with its three component scores, combined `score` and `main_reason`."""
    profiles = materialize(
        _build_loan_profiles(_add_features(star.payments), star.loans), "profiles"
    )
    with_baselines = (
        _add_features(lookup_join(star.payments, profiles, ["loan_id"]))
        .withColumns(
            {f"usual_{feature}": _leave_one_out_mean(feature) for feature in _FEATURES}
        )
        .withColumn("usual_amount", F.exp("usual_size"))
    )
    scores = {"size": _size_score(), "timing": _timing_score(), "payer": _payer_score()}
    aliased_scores = (
        coalesce_zero(score).alias(f"{name}_score") for name, score in scores.items()
    )
    scored = with_baselines.select(
        "loan_id",
        "customer_id",
        "payment_date",
        "payment_amount",
        "payment_status",
        "usual_amount",
        # The generator blocks predicate pushdown, which would duplicate these large expressions.
        F.inline(F.array(F.struct(*aliased_scores))),
    )
    score_columns = {name: F.col(f"{name}_score") for name in scores}
    normality_score = math.prod(1 - score for score in score_columns.values())
    max_score = F.greatest(*score_columns.values())
    reasons = (
        F.when((score == max_score) & (score > 0), name)
        for name, score in score_columns.items()
    )
    return scored.withColumns(
        {"score": 1 - normality_score, "main_reason": F.coalesce(*reasons)}
    )


def _add_features(payments: DataFrame) -> DataFrame:
    """Add the `_FEATURES` columns. Reversals use their absolute amount; zero gives a null size."""
    angle = F.col("payment_date_key") % 100 * _RADIANS_PER_DAY
    size, date = F.col("size"), F.col("date")
    return (
        payments.withColumn("payment_date", key_to_date("payment_date_key"))
        .withColumn("size", F.log(F.abs(F.col("payment_amount").cast("double"))))
        .withColumn("date", F.unix_date("payment_date").cast("double"))
        .withColumns({"size_squared": size * size, "date_squared": date * date})
        .withColumns({"cycle_x": F.cos(angle), "cycle_y": F.sin(angle)})
    )


def _build_loan_profiles(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate feature counts, feature sums and payer counts per loan, with loan attributes."""
    additive_aggs = {
        "payments": F.count("*"),
        "principal": F.sum(F.col("principal_component").cast("double")),
        **{f"{feature}_count": F.count(feature) for feature in _FEATURES},
        **{f"{feature}_sum": F.sum(feature) for feature in _FEATURES},
    }
    payer_totals = payments.groupBy("loan_id", "customer_id").agg(
        F.max("payment_date_key").alias("last_key"),
        *(agg.alias(name) for name, agg in additive_aggs.items()),
    )
    loan_attributes = loans.select(
        "loan_id",
        F.col("customer_id").alias("borrower_id"),
        F.coalesce("disbursement_date_key", "origination_date_key").alias("start_key"),
        F.col("disbursed_amount").cast("double").alias("lent"),
    )
    third_party_count = F.when(
        F.col("customer_id") != F.col("borrower_id"), F.col("payments")
    )
    return (
        lookup_join(
            payer_totals, loan_attributes, ["loan_id"], "left", costly_rows=True
        )
        .groupBy(loan_attributes.columns)
        .agg(
            F.max("last_key").alias("last_key"),
            F.sum(third_party_count).alias("by_others"),
            *(F.sum(name).alias(name) for name in additive_aggs),
        )
    )


def _leave_one_out_mean(feature: str) -> Column:
    """Return the feature's mean over the loan's other payments, or null if there are too few."""
    other_count = F.col(f"{feature}_count") - F.isnotnull(feature).cast("int")
    return F.when(
        other_count >= _MIN_HISTORY,
        (F.col(f"{feature}_sum") - coalesce_zero(feature)) / other_count,
    )


def _size_score() -> Column:
    is_fully_repaid = F.abs(
        F.col("principal") - F.col("lent")
    ) <= _PAYOFF_TOLERANCE * F.col("lent")
    is_payoff = is_fully_repaid & (F.col("payment_date_key") == F.col("last_key"))
    return F.when(is_payoff, 0.0).otherwise(_deviation_score("size", _MIN_SIZE_STDDEV))


def _timing_score() -> Column:
    """Score the deviation from the loan's other payment dates or its usual day of the month.

    Payments dated before the loan started score 1. The day-of-month check applies only to on-time
    payments, since any other payment is expected to miss the usual day.
    """
    mean_x = F.col("usual_cycle_x")
    mean_y = F.col("usual_cycle_y")
    x, y = F.col("cycle_x"), F.col("cycle_y")
    angle_diff = F.atan2(y * mean_x - x * mean_y, x * mean_x + y * mean_y)
    circular_variance = -F.log(
        F.greatest(mean_x * mean_x + mean_y * mean_y, F.lit(1e-9))
    )
    off_cycle_score = _distance_score(
        angle_diff, circular_variance, _MIN_DAY_STDDEV * _RADIANS_PER_DAY
    )
    score = F.greatest(
        _deviation_score("date", _MIN_DATE_STDDEV),
        F.when(F.col("payment_status") == "OnTime", off_cycle_score),
    )
    return F.when(F.col("payment_date_key") < F.col("start_key"), 1.0).otherwise(score)


def _payer_score() -> Column:
    """Score a third-party payment as the borrower's smoothed share of the loan's other payments."""
    borrower_payment_count = F.col("payments") - F.col("by_others")
    is_third_party = F.col("customer_id") != F.col("borrower_id")
    return F.when(
        is_third_party, (borrower_payment_count + 1) / (F.col("payments") + 1)
    )


def _deviation_score(feature: str, min_stddev: float) -> Column:
    mean = F.col(f"usual_{feature}")
    return _distance_score(
        F.col(feature) - mean,
        F.col(f"usual_{feature}_squared") - mean * mean,
        min_stddev,
    )


def _distance_score(distance: Column, variance: Column, min_stddev: float) -> Column:
    stddev = F.sqrt(F.greatest(variance, F.lit(min_stddev**2)))
    return 1 - 1 / (1 + (distance / stddev / _HALF_SCORE_DISTANCE) ** 4)
