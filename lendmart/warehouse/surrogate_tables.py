"""Dimension and fact tables that are merged on a business key and identified by a surrogate key."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.folders import Folder
from lendmart.model import TableSpec
from lendmart.operators.key_filter import (
    MAY_MATCH,
    WORDS,
    estimate_false_positive_rate,
    with_possible_match,
)
from lendmart.operators.merge import KEPT, MERGE_ACTION, find_new_rows, upsert
from lendmart.operators.numbering import assign_surrogate_keys
from lendmart.operators.shards import (
    SHARD,
    PartitionStats,
    repartition_by_shard,
    collect_partition_stats,
)
from lendmart.sources.tables import PARTITION_COLUMN, KeyedTable
from lendmart.sources.versions import Version


class Incoming(NamedTuple):
    """A merge source: all record `versions`, and a `newest` function to keep the latest per key."""

    versions: DataFrame
    newest: Callable[[DataFrame], DataFrame]

    @staticmethod
    def of(source: "DataFrame | Incoming") -> "Incoming":
        """Coerce `source` to `Incoming`. A plain DataFrame must already be deduplicated by key."""
        return (
            source if isinstance(source, Incoming) else Incoming(source, lambda df: df)
        )


class SurrogateKeyTable(KeyedTable):
    """A table that assigns each row a stable surrogate key on insert.

    `partition` must be determined by the business key.
    """

    def __init__(self, folder: Folder, spec: TableSpec, partition: Column):
        keys = [spec.surrogate_key]
        super().__init__(
            folder / spec.name, spec.stored_schema, keys, partition=partition
        )
        self.spec = spec

    def merge(
        self,
        source: DataFrame | Incoming,
        tag: str | None = None,
        insert_only: Collection[str] = (),
        null_safe: bool = False,
        changes_only: bool = False,
    ) -> DataFrame:
        """Merge `source` using `upsert` and return the full table with each row's `MERGE_ACTION`.

        By default the table is rewritten, since a snapshot touches nearly every row. For smaller
        batches, `changes_only` writes just the inserted and updated rows.
        """
        upsert_fn = partial(
            upsert, keys=self.spec.key, insert_only=insert_only, null_safe=null_safe
        )
        base_version, target = self.head(), self.read()
        if not changes_only:
            inputs = self._snapshot_sides(target, Incoming.of(source))
            return self.replace(self._with_keys(upsert_fn(*inputs)), tag, base_version)
        is_changed = F.col(MERGE_ACTION) != KEPT
        changes = self.apply(
            source, lambda *inputs: upsert_fn(*inputs).filter(is_changed), tag
        )
        unchanged = find_new_rows(target, changes, self.key).withColumn(
            MERGE_ACTION, F.lit(KEPT)
        )
        return changes.unionByName(unchanged)

    def apply(
        self,
        source: DataFrame | Incoming,
        compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
        tag: str | None = None,
    ) -> DataFrame:
        """Upsert and return the result of `compute_changes(target, source)`.

        `target` contains all stored rows that match a source key, and may contain others.
        """
        source = Incoming.of(source)
        if not (base_version := self.head()):
            inputs = self._snapshot_sides(self.read(), source)
            return self.upsert(
                self._with_keys(compute_changes(*inputs)), tag, base_version
            )
        source = self._cached(source)
        try:
            inputs = self._delivery_sides(source)
            return self.upsert(
                self._with_keys(compute_changes(*inputs)), tag, base_version
            )
        finally:
            source.versions.unpersist()

    def _snapshot_sides(
        self, target: DataFrame, source: Incoming
    ) -> tuple[DataFrame, DataFrame]:
        return target, source.newest(source.versions)

    def _cached(self, source: Incoming) -> Incoming:
        """Cache the deduplicated source so Spark knows its size and can broadcast its keys."""
        return Incoming.of(source.newest(source.versions).persist())

    def _delivery_sides(self, source: Incoming) -> tuple[DataFrame, DataFrame]:
        return self._snapshot_sides(
            self.lookup(source.versions.select(*self.spec.key)), source
        )

    def _with_keys(self, df: DataFrame) -> DataFrame:
        """Fill in missing surrogate keys with values greater than all stored keys."""
        order_by = [self.partition, *self.spec.key]
        return assign_surrogate_keys(
            df.drop(SHARD), self.spec.surrogate_key, self._last_key(), order_by
        )

    def _last_key(self) -> int:
        """Return the maximum stored key, cached in a sidecar file to avoid rescanning versions."""
        max_key, unscanned = 0, {}
        for version in reversed(self.versions.live()):
            folder = Folder(self.spark, self.versions.path(version.number))
            if cached_key := folder.note("last_key"):
                max_key = int(cached_key)
                break
            unscanned[version] = folder
        if unscanned:
            (scanned_max,) = (
                self._scan(list(unscanned), self.schema).agg(F.max(*self.key)).first()
            )
            max_key = max(max_key, scanned_max or 0)
            unscanned[max(unscanned)].leave_note("last_key", max_key)
        return max_key


class ShardedTable(SurrogateKeyTable):
    """A large table whose partitions (e.g. months) a shuffle by key would spread across all tasks.

    Both sides of a merge are co-partitioned by shard once. Each task then selects the latest
    versions, merges them and writes a small number of partitions without another shuffle.
    """

    def _snapshot_sides(
        self, target: DataFrame, source: Incoming
    ) -> tuple[DataFrame, DataFrame]:
        source_stats = collect_partition_stats(
            source.versions, self.partition, self.spec.key
        )
        return self._lined_up(target, self._sizes(target), source, source_stats)

    def _cached(self, source: Incoming) -> Incoming:
        return Incoming(source.versions.persist(), source.newest)

    def _delivery_sides(self, source: Incoming) -> tuple[DataFrame, DataFrame]:
        """Prepare the merge inputs, shuffling only the stored rows that may match a source key."""
        source_stats = collect_partition_stats(
            source.versions, self.partition, self.spec.key
        )
        versions = self.versions.live()
        source_count = source_stats.sizes.total()
        entries = self._entries(versions, source_stats.sizes)
        candidates = with_possible_match(
            entries, source.versions, self.spec.key
        ).filter(MAY_MATCH)
        false_positive_counts = Counter()
        if source_count > WORDS:
            false_positive_counts = self._sizes(
                entries, estimate_false_positive_rate(source_count)
            )
        target, latest_source = self._lined_up(
            candidates.drop(MAY_MATCH), false_positive_counts, source, source_stats
        )
        return (
            self._present(self._newest(target) if len(versions) > 1 else target),
            latest_source,
        )

    def _lined_up(
        self,
        target: DataFrame,
        target_sizes: Counter,
        source: Incoming,
        source_stats: PartitionStats,
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition both sides. If the source has a hot key, deduplicate first to avoid skew."""
        shard_args = self.partition, self.spec.key, source_stats.sizes + target_sizes
        versions = (
            source.newest(source.versions)
            if source_stats.has_hot_key
            else source.versions
        )
        # Cast keys to the table's types: equal values of different types can hash differently.
        key_casts = {
            key: F.col(key).cast(self.schema[key].dataType) for key in self.spec.key
        }
        sharded_source = repartition_by_shard(
            versions.withColumns(key_casts), *shard_args
        )
        return repartition_by_shard(target, *shard_args), source.newest(sharded_source)

    def _sizes(self, df: DataFrame, fraction: float = 1) -> Counter:
        counts = df.groupBy(self.partition).count().collect()
        return Counter(
            {partition: ceil(count * fraction) for partition, count in counts}
        )

    def _unchanged(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        """Return base rows not superseded by `updates`. Definite non-matches skip the shuffle."""
        flagged = with_possible_match(base, updates, self.key)
        false_positives = super()._unchanged(
            flagged.filter(MAY_MATCH).drop(MAY_MATCH), updates
        )
        return (
            flagged.filter(~F.col(MAY_MATCH))
            .drop(MAY_MATCH)
            .unionByName(false_positives)
        )

    def _combined(self, versions: Sequence[Version], as_base: bool) -> DataFrame:
        """Combine versions, rebalancing to split partitions that are too large for one task."""
        with_partition = (
            super()
            ._combined(versions, as_base)
            .withColumn(PARTITION_COLUMN, self.partition)
        )
        return with_partition.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)
