"""Queries that ingest a landing area into a temporary warehouse and return the stored data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.model import CUSTOMERS, DISBURSEMENTS, FILE_LINES, REPAYMENTS, FeedSpec
from lendmart.operators.rows import union_all
from lendmart.session import run_concurrently
from lendmart.staging.deliveries import (
    deliveries_from_landing,
    delivery_from_landed_lines,
    delivery_from_landed_table,
)
from lendmart.warehouse.store import Warehouse
