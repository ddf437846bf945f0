"""Reports on customer exposure and attribute history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.dates import key_to_date
from lendmart.functions.money import money_ratio, total
from lendmart.model import CUSTOMERS, MONEY_TOTAL, StarSchema
from lendmart.operators.dedup import latest_by_key, drop_null_keys
from lendmart.operators.joins import join_on_keys, salted_join
from lendmart.operators.numbering import with_running_totals
from lendmart.operators.timelines import as_of, build_validity_periods
from lendmart.reports.measures import is_open

_VERSION_KEY = ("customer_id", "created_date")


def top_borrowers(star: StarSchema, per_state: int = 10) -> DataFrame:
    """Return each state's top customers by exposure, with their share of the state total.

    Spark also applies the rank filter before the shuffle, so a large state does not cause skew.
    """
    region_key = ["country", "state"]
    borrowers = _aggregate_customer_exposure(star).join(
        star.customers.select("customer_id", *region_key), "customer_id"
    )
    rank_window = Window.partitionBy(region_key).orderBy(
        F.desc("exposure"), "customer_id"
    )
    ranked = borrowers.withColumn("state_rank", F.row_number().over(rank_window))
    state_totals = borrowers.groupBy(region_key).agg(
        total("exposure").alias("state_exposure")
    )
    top_ranked = ranked.filter(F.col("state_rank") <= per_state)
    return join_on_keys(
        top_ranked, state_totals, region_key, "inner", null_safe=True
    ).select(
        *region_key,
        "state_rank",
        "customer_id",
        "open_loans",
        "exposure",
        money_ratio(F.col("exposure"), F.col("state_exposure")).alias("state_share"),
    )


def concentration(star: StarSchema) -> DataFrame:
    """Rank all borrowers by exposure, with their cumulative share of the portfolio."""
    ranked = with_running_totals(
        _aggregate_customer_exposure(star).drop("open_loans"),
        [F.desc("exposure"), "customer_id"],
        "exposure",
    )
    return ranked.select(
        "customer_id",
        "exposure",
        F.col("position").alias("exposure_rank"),
        F.col("running_total").cast(MONEY_TOTAL).alias("cumulative_exposure"),
        money_ratio(F.col("running_total"), F.col("grand_total")).alias(
            "cumulative_share"
        ),
        F.ceil(F.col("position") * 10 / F.col("row_count")).cast("int").alias("decile"),
    )


def build_version_history(customer_records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each customer, excluding records with no `created_date`."""
    versions = latest_by_key(
        _filter_dated_records(customer_records), _VERSION_KEY, CUSTOMERS.version_order
    )
    return build_validity_periods(versions, *_VERSION_KEY)


def addresses_at_origination(
    star: StarSchema, customer_records: DataFrame
) -> DataFrame:
    """Return each loan with its borrower's current address and address as of origination."""
    join_keys = ["customer_id", "day"]
    records = _filter_dated_records(customer_records).withColumn(
        "day", F.to_date("created_date")
    )
    latest_per_day = latest_by_key(records, join_keys, CUSTOMERS.version_order).select(
        *join_keys,
        F.col("created_date").alias("version_date"),
        F.col("city").alias("city_then"),
        F.col("state").alias("state_then"),
    )
    current_addresses = star.customers.select(
        "customer_id",
        F.col("city").alias("city_now"),
        F.col("state").alias("state_now"),
    )
    loans = star.loans.select(
        "loan_id", "customer_id", "origination_date_key"
    ).withColumn("day", key_to_date("origination_date_key"))
    addresses = as_of(loans, latest_per_day, *join_keys).join(
        current_addresses, "customer_id", "left"
    )
    return salted_join(loans, addresses, join_keys, "left").drop("day")


def _filter_dated_records(customer_records: DataFrame) -> DataFrame:
    return drop_null_keys(customer_records.select(CUSTOMERS.columns), _VERSION_KEY)


def _aggregate_customer_exposure(star: StarSchema) -> DataFrame:
    return (
        drop_null_keys(star.loans, ["customer_id"])
        .filter(is_open())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("open_loans"),
            total("outstanding_principal").alias("exposure"),
        )
    )
