"""Groups of customer ids linked by a shared email address or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.folders import materialize
from lendmart.functions.money import coalesce_zero, total
from lendmart.functions.text import ascii_upper
from lendmart.model import MONEY_TOTAL, StarSchema
from lendmart.operators.components import connected_components
from lendmart.operators.dedup import drop_null_keys
from lendmart.operators.joins import lookup_join

MIN_PHONE_DIGITS = 7


def linked_groups(star: StarSchema) -> DataFrame:
    """Return each customer's group id (its lowest customer id), group size and group exposure."""
    exposures = star.loans.groupBy("customer_id").agg(
        total("outstanding_principal").alias("owed")
    )
    members = materialize(
        assign_group_ids(star.customers).join(exposures, "customer_id", "left"),
        "members",
    )
    multi_member_groups = (
        members.groupBy("group_id")
        .agg(F.count("*").alias("size"), F.sum("owed").alias("exposure"))
        .filter(F.col("size") > 1)
    )
    return lookup_join(members, multi_member_groups, ["group_id"], "left").select(
        "customer_id",
        "group_id",
        F.coalesce("size", F.lit(1)).alias("group_size"),
        coalesce_zero(F.coalesce("exposure", "owed"))
        .cast(MONEY_TOTAL)
        .alias("group_exposure"),
    )


def assign_group_ids(customers: DataFrame) -> DataFrame:
    """Map each `customer_id` to a `group_id`, the lowest id reachable through shared contacts.

    All customers who share a contact are represented by one anchor, the lowest id among them.
    Only a customer with both a shared email and a shared phone can link two anchors, so connected
    components runs on a graph much smaller than the customer table.
    """
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    contacts = customers.select(
        "customer_id",
        F.when(F.col("email").contains("@"), ascii_upper(F.trim("email"))).alias(
            "email"
        ),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits).alias("phone"),
    )
    with_anchors = contacts = materialize(contacts, "contacts")
    for contact_col in ("email", "phone"):
        anchors = (
            drop_null_keys(contacts, [contact_col])
            .groupBy(contact_col)
            .agg(
                F.min("customer_id").alias(f"{contact_col}_anchor"),
                F.count("*").alias("holders"),
            )
            .filter(F.col("holders") > 1)
        )
        with_anchors = lookup_join(
            with_anchors, anchors.drop("holders"), [contact_col], "left"
        ).drop(contact_col)
    with_anchors = materialize(with_anchors, "anchors")

    components = connected_components(
        with_anchors.select("email_anchor", "phone_anchor")
    )
    nodes = with_anchors.withColumn(
        "node", F.coalesce("email_anchor", "phone_anchor", "customer_id")
    )
    return lookup_join(nodes, components, ["node"], "left").select(
        "customer_id", F.coalesce("root", "node").alias("group_id")
    )
