"""Versioned Parquet tables with atomic, idempotent writes."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from lendmart.folders import Folder
from lendmart.operators.dedup import latest_by_key
from lendmart.operators.joins import join_on_keys
from lendmart.operators.merge import find_new_rows
from lendmart.operators.rows import (
    conform_to_schema,
    empty_dataframe,
    align_column_names,
    with_defaults,
)
from lendmart.operators.shards import get_shard_columns
from lendmart.sources.versions import (
    APPENDED,
    CHANGED,
    COMPACTED,
    FULL,
    PASSING,
    VERSION_COLUMN,
    Version,
    VersionedFolder,
)

# Tombstone flag: an upserted row with this column set to true deletes its key from the table.
DELETED = "is_deleted"

PARTITION_COLUMN = "part"
MAX_VERSIONS = 30

_SCHEMA_FILE = "_schema.json"

# Parquet v2 stores keys, IDs, amounts and timestamps with bit-packed delta encoding.
FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Table:
    """A Parquet table that supports overwrite and append, optionally partitioned by `partition`.

    Every write takes an optional `tag` as an idempotency key and is applied at most once per tag.
    It returns the stored rows, including any audit columns outside the schema; `read` omits those.
    When writing rows derived from the table itself, pass as `basis` the `head` captured before
    the table was read.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        max_versions: int = MAX_VERSIONS,
        partition: Column | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema
        self.versions = VersionedFolder(folder)
        self.max_versions = max_versions
        self.partition = partition

    def create(self) -> None:
        """Create the table if it does not exist; raise if it exists with a different schema."""
        if _SCHEMA_FILE not in self.folder.names():
            self.folder.create_file(_SCHEMA_FILE, self.schema.json())
            return
        schema_json = self.folder.read_file(_SCHEMA_FILE)
        if schema_json and StructType.fromJson(json.loads(schema_json)) != self.schema:
            raise ValueError(f"{self.folder.path} holds a table with other columns")

    def has(self, tag: str | None) -> bool:
        return self.versions.find(tag) is not None

    def head(self) -> int:
        return self.versions.head()

    def tags(self) -> list[str]:
        """Return the tags of committed writes, oldest first, excluding compactions."""
        return [
            version.tag
            for version in self.versions.committed()
            if version.kind != COMPACTED
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        return self._scan(self.versions.live(), self.schema)

    def written(self, tag: str, schema: StructType) -> DataFrame:
        """Return the declared and audit columns of the rows written under `tag`."""
        return self._scan([self.versions.find(tag)], schema)

    def replace(
        self, df: DataFrame, tag: str | None = None, basis: int | None = None
    ) -> DataFrame:
        return self._write(df, FULL, tag, basis)

    def append(
        self,
        df: DataFrame,
        tag: str | None = None,
        defaults: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Append rows, matching columns by name. Missing columns get their default, or null."""
        df = align_column_names(df, self.schema.names)
        if unknown_columns := [
            name for name in df.columns if name not in self.schema.names
        ]:
            raise ValueError(f"{self.folder.path} has no columns {unknown_columns}")
        column_defaults = {name: F.lit(None) for name in self.schema.names} | dict(
            defaults or {}
        )
        return self._write(with_defaults(df, column_defaults), APPENDED, tag, None)

    def _write(
        self, df: DataFrame, kind: str, tag: str | None, basis: int | None
    ) -> DataFrame:
        self.create()
        df = conform_to_schema(df, self.schema, keep_others=True)
        version = self._commit(df, kind, tag, basis)
        if (
            kind != FULL
            and len(live_versions := self.versions.live()) > self.max_versions
        ):
            self._compact(live_versions)
        return self._scan([version], df.schema)

    def _commit(
        self, df: DataFrame, kind: str, tag: str | None, basis: int | None
    ) -> Version:
        writer = df.write
        if self.partition is not None:
            partitioned_df = df.withColumn(PARTITION_COLUMN, self.partition)
            writer = partitioned_df.write.partitionBy(PARTITION_COLUMN)
        return self.versions.write_once(
            kind, tag, writer.options(**FILE_OPTIONS).parquet, basis
        )

    def _compact(self, versions: Sequence[Version]) -> None:
        """Compact the latest versions into one.

        An older version is included only if it has no more rows than the newer ones combined, so
        each row is rewritten roughly once each time the table doubles in size.
        """
        start = len(versions) - 2
        total_rows = self._scan(versions[-2:], self.schema).count()
        while (
            start
            and (row_count := self._scan([versions[start - 1]], self.schema).count())
            <= total_rows
        ):
            start = start - 1
            total_rows = total_rows + row_count
        compacted_df = self._combined(versions[start:], as_base=start == 0)
        self._commit(
            compacted_df,
            COMPACTED,
            f"{PASSING}{versions[start].number}",
            versions[-1].number,
        )

    def _combined(self, versions: Sequence[Version], as_base: bool) -> DataFrame:
        """Merge `versions` into the rows of a single equivalent version."""
        return self._scan(versions, self.schema)

    def _scan(
        self,
        versions: Sequence[Version],
        schema: StructType,
        partitions: Collection[object] | None = None,
    ) -> DataFrame:
        paths = [self.versions.path(version.number) for version in versions]
        if partitions is not None:
            partition_dirs = {f"{PARTITION_COLUMN}={value}" for value in partitions}
            folders = (Folder(self.spark, path) for path in paths)
            paths = [
                (folder / name).path
                for folder in folders
                for name in folder.names()
                if name in partition_dirs
            ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(schema.names)


class KeyedTable(Table):
    """A merge-on-read table with one row per `key` that supports upserts without a full rewrite.

    `upsert` stores only the changed rows, and reads return the latest version of each key. A key
    must never move to another partition.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        max_versions: int = MAX_VERSIONS,
        partition: Column | None = None,
    ):
        super().__init__(folder, schema, max_versions, partition)
        self.key = list(key)

    def read(self) -> DataFrame:
        versions = self.versions.live()
        base_df = self._entries(versions[:1])
        if len(versions) < 2:
            return self._present(base_df)
        changes_df = self._entries(versions[1:])
        return self._present(
            self._unchanged(base_df, changes_df).unionByName(self._newest(changes_df))
        )

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that match a row of `lookup_df` on all of its columns.

        The scan is pruned to the partitions in `lookup_df`, and only matching rows are shuffled.
        The lookup columns must therefore determine the partition and never change for a key.
        Unless they contain nulls, a single shuffle on them serves the semi join, the
        deduplication of versions and a downstream join.
        """
        versions = self.versions.live()
        partitions = None
        has_nulls = True
        if versions and self.partition is not None:
            row_has_null = F.array_max(F.array(*map(F.isnull, lookup_df.columns)))
            nulls_by_partition = dict(
                lookup_df.groupBy(self.partition).agg(F.max(row_has_null)).collect()
            )
            partitions = list(nulls_by_partition)
            has_nulls = any(nulls_by_partition.values())
        entries_df = self._entries(versions, partitions)
        matched_df = join_on_keys(
            entries_df, lookup_df.distinct(), lookup_df.columns, "left_semi", has_nulls
        )
        if len(versions) > 1:
            dedup_keys = list(dict.fromkeys([*self.key, *lookup_df.columns]))
            matched_df = latest_by_key(matched_df, dedup_keys, [VERSION_COLUMN])
        return self._present(matched_df)

    def upsert(
        self, df: DataFrame, tag: str | None = None, basis: int | None = None
    ) -> DataFrame:
        """Write inserts, updates and `DELETED` tombstones. Expects at most one row per key."""
        return self._write(df, CHANGED, tag, basis)

    def _combined(self, versions: Sequence[Version], as_base: bool) -> DataFrame:
        """Return the latest row per key.

        A base version drops tombstones, because there are no older rows left for them to delete.
        """
        latest_df = self._newest(self._entries(versions))
        return self._present(latest_df) if as_base else latest_df.drop(VERSION_COLUMN)

    def _entries(
        self, versions: Sequence[Version], partitions: Collection[object] | None = None
    ) -> DataFrame:
        metadata_fields = (
            StructType().add(DELETED, BooleanType()).add(VERSION_COLUMN, LongType())
        )
        return self._scan(
            versions, StructType([*self.schema, *metadata_fields]), partitions
        )

    def _unchanged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return find_new_rows(base_df, changes_df, self.key, null_safe=True)

    def _newest(self, entries_df: DataFrame) -> DataFrame:
        return latest_by_key(entries_df, self.key, [VERSION_COLUMN])

    def _present(self, entries_df: DataFrame) -> DataFrame:
        active_df = entries_df.filter(~F.col(DELETED).eqNullSafe(True))
        return active_df.select(*self.schema.names, *get_shard_columns(entries_df))
