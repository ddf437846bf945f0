"""K-means segmentation of borrowers by borrowing and repayment behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.folders import materialize
from lendmart.functions.money import money_ratio
from lendmart.model import StarSchema
from lendmart.operators.dedup import drop_null_keys
from lendmart.reports.measures import get_measures

# K-means can converge to a poor local optimum. If a fit leaves more than this share of the variance
# unexplained or has an empty cluster, it is retried with another seed and the best fit is kept.
_ACCEPTABLE_COST_SHARE = 0.45
_MAX_FIT_ATTEMPTS = 5


def segment_borrowers(star: StarSchema, segments: int = 5) -> DataFrame:
    """Return each funded borrower's loan count, amount, open and default shares, and `segment`."""
    loans = drop_null_keys(star.loans, ["customer_id"]).filter(
        F.col("disbursed_amount") > 0
    )
    borrowers = materialize(
        loans.groupBy("customer_id").agg(
            *get_measures("loan_count", "disbursed_amount"),
            money_ratio(
                F.sum("outstanding_principal"), F.sum("disbursed_amount")
            ).alias("open_share"),
            F.avg("default_flag").alias("default_share"),
        ),
        "borrowers",
    )
    features = [
        F.log("loan_count"),
        F.log1p("disbursed_amount"),
        F.col("open_share"),
        F.col("default_share"),
    ]
    row_count, scaled_features = _standardize(borrowers, features)
    if not scaled_features:
        return borrowers.withColumn("segment", F.lit(0))
    features_df = borrowers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_best_kmeans(
        features_df, segments, total_variance=row_count * len(scaled_features)
    )
    return model.transform(features_df).drop("features")


def _standardize(df: DataFrame, features: list[Column]) -> tuple[int, list[Column]]:
    """Return the row count and the non-constant features, scaled to zero mean and unit variance."""
    aggregations = (
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features
    )
    row_count, *stats = df.agg(F.count("*"), *aggregations).first()
    return row_count, [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]


def _fit_best_kmeans(
    features_df: DataFrame, segments: int, total_variance: float
) -> KMeansModel:
    def evaluate_fit(model: KMeansModel) -> tuple[int, float]:
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return (
            segments - non_empty_clusters,
            model.summary.trainingCost / total_variance,
        )

    models = []
    for seed in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
        )
        models.append(kmeans.fit(features_df))
        if evaluate_fit(models[-1]) <= (0, _ACCEPTABLE_COST_SHARE):
            break
    return min(models, key=evaluate_fit)
