"""Staging tables that store a feed's valid and quarantined records in two partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.folders import Folder
from lendmart.model import LINE_FIELDS, RECEIVED_ON, TEXT, FeedSpec, Field, build_schema
from lendmart.operators.rows import empty_dataframe, union_all
from lendmart.sources.tables import Table

STAGED, REJECTED = "staged", "rejected"

_LINEAGE_FIELDS = (RECEIVED_ON, Field("source_table", TEXT), *LINE_FIELDS)
_VIOLATION_FIELDS = (Field("reason", TEXT), Field("column_name", TEXT))


class StagingTable(Table):
    """Stores valid and rejected records in a single write, so the source is read only once."""

    def __init__(self, folder: Folder, feed: FeedSpec):
        schema = build_schema(feed.fields + _LINEAGE_FIELDS + _VIOLATION_FIELDS)
        partition = F.when(F.isnull("reason"), STAGED).otherwise(REJECTED)
        super().__init__(folder / feed.name, schema, partition=partition)

    def read(self) -> DataFrame:
        staged = self._scan(self.versions.live(), self.schema, [STAGED])
        return staged.drop("line_no", "line_text", "reason", "column_name")

    def rejected(self) -> DataFrame:
        return self._scan(self.versions.live(), self.schema, [REJECTED])

    def store(
        self, records: DataFrame, tag: str | None = None, append: bool = False
    ) -> None:
        """Write records, filling missing columns with null. Only rejected rows keep `line_text`."""
        df = union_all([empty_dataframe(self.spark, self.schema), records]).select(
            self.schema.names
        )
        df = df.withColumn(
            "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
        )
        (self.append if append else self.replace)(df, tag)
