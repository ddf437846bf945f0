"""Gapless payment sequence numbers, for ledgers that cannot tolerate gaps in surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.model import FACT_REPAYMENT, INT, Field, build_schema
from lendmart.operators.merge import find_new_rows
from lendmart.operators.numbering import with_row_number
from lendmart.sources.tables import Table
from lendmart.warehouse.store import Warehouse

NUMBERING_ORDER = ("loan_id", "customer_id", "payment_date_key", "payment_amount")

_KEY = FACT_REPAYMENT.surrogate_key
_FIELDS = (
    *(
        field
        for field in FACT_REPAYMENT.fields
        if field.name in (_KEY, *NUMBERING_ORDER)
    ),
    Field("load_no", INT),
)


def register_payments(
    warehouse: Warehouse, payments: DataFrame, load_no: int
) -> DataFrame:
    """Assign the next sequence numbers to unregistered payments and return the full register.

    Numbering is deterministic for the same loads, at the cost of sorting the new payments.
    """
    register = Table(
        warehouse.folder / "derived" / "payment_numbers", build_schema(_FIELDS)
    )
    registered = register.read()
    (max_key,) = registered.agg(F.max(_KEY)).first()
    new_payments = find_new_rows(
        payments.select(*NUMBERING_ORDER),
        registered,
        FACT_REPAYMENT.key,
        null_safe=True,
    )
    numbered = with_row_number(new_payments, NUMBERING_ORDER, _KEY, after=max_key or 0)
    register.append(numbered.withColumn("load_no", F.lit(load_no)), f"load-{load_no}")
    return register.read()
