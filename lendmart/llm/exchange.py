"""Shuffle billions of small integer records by batching them into compressed Spark rows.

One Spark row per shingle or text position would cost several times the corpus size. Instead, each
task packs its records into one message per destination address, and Spark shuffles the messages.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.arrays import BATCH_BYTES, run_start_mask
from lendmart.llm.corpus import total_text_bytes

MESSAGE_SCHEMA = "address int, payload binary"

# Above this many addresses, direct messages would be too small, so a two-stage shuffle is used.
DIRECT_ADDRESSES = 2048


def pack_messages(addresses: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Pack records into one message per address. Compresses best if the first column is sorted."""
    order = np.argsort(_downcast(addresses), kind="stable")
    addresses = addresses[order]
    starts = np.flatnonzero(run_start_mask(addresses))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for row_indices in np.split(order, starts)[1:]:
        records = np.empty((len(columns), len(row_indices)), "<i8")
        for output_column, column in zip(records, columns):
            output_column[:] = column[row_indices]
        records[0, 1:] = np.diff(records[0])
        byte_planes = (
            records.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
        )
        payloads.append(compressor.compress(np.ascontiguousarray(byte_planes)))
    return pa.table(
        {
            "address": addresses[starts].astype(np.int32),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def unpack_messages(messages: pa.Table, num_columns: int) -> np.ndarray:
    """Decode messages into `num_columns` columns of signed 64-bit integers."""
    decompressor = zstandard.ZstdDecompressor()
    batches = [np.zeros((num_columns, 0), np.int64)]
    for payload in messages["payload"].to_pylist():
        byte_planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
            num_columns, 8, -1
        )
        records = np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view("<i8")[
            :, :, 0
        ]
        np.cumsum(records[0], out=records[0])
        batches.append(records)
    return np.concatenate(batches, axis=1)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Shift and cast to the narrowest dtype, preserving order, so that NumPy can use radix sort."""
    values = values - values.min(initial=0)
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@dataclass(frozen=True)
class Exchange:
    """Routes records between numbered groups of rows, each small enough to fit in worker memory."""

    addresses: int
    partitions: int
    relayed: bool

    @staticmethod
    def sized(spark: SparkSession, size: int, size_per_address: int) -> "Exchange":
        """Create an exchange with enough addresses for `size` and, unless it is tiny, all partitions."""
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_addresses = size / size_per_address
        num_addresses = max(
            1, ceil(min_addresses), min(num_partitions, ceil(16 * min_addresses))
        )
        return Exchange(
            num_addresses,
            min(num_addresses, num_partitions),
            num_addresses > DIRECT_ADDRESSES,
        )

    def address_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition 64-bit hashes evenly across the addresses."""
        return (hashes.view(np.uint64) >> np.uint64(32)).astype(
            np.int64
        ) * self.addresses >> 32

    def send(
        self, sender: int, destinations: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Pack records into messages for `deliver` to route to their destination addresses."""
        if not self.relayed:
            return pack_messages(destinations, *columns)
        grid_size = isqrt(self.addresses) + 1
        return pack_messages(
            destinations // grid_size * grid_size + sender // grid_size,
            *columns,
            destinations
        )

    def deliver(self, messages: DataFrame, num_columns: int) -> GroupedData:
        """Group messages of `num_columns` columns by their final destination address."""

        def forward(received: pa.Table) -> pa.Table:
            *columns, destinations = unpack_messages(received, num_columns + 1)
            return pack_messages(destinations, *columns)

        if self.relayed:
            messages = self._grouped(messages, "address").applyInArrow(
                forward, MESSAGE_SCHEMA
            )
        return self._grouped(messages, "address")

    def deal(self, df: DataFrame, key: Column) -> GroupedData:
        """Bucket unpacked rows into one `block` per address, by a uniformly distributed integer key."""
        block_id = F.pmod(key, F.lit(self.addresses)).cast("int")
        return self._grouped(df.withColumn("block", block_id), "block")

    def _grouped(self, df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions round-robin. Hash partitioning so few would cause skew."""
        return df.repartitionById(self.partitions, id_col).groupBy(id_col)


class GlobalCounts(NamedTuple):
    """Corpus-wide counts of a block's keys. Every counted key is `owned` by exactly one block."""

    places: np.ndarray
    counts: np.ndarray
    owned: int

    def of(self, keys: np.ndarray, default: int) -> np.ndarray:
        """Return the global count of each of the block's keys, or `default` if none was reported."""
        totals = np.full(len(keys), default)
        totals[self.places] = self.counts
        return totals


def map_with_global_counts(
    texts: DataFrame,
    count_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    map_fn: Callable[[pa.Table, GlobalCounts], pa.Table],
    schema: str,
    least: int,
    size: int | None = None,
) -> DataFrame:
    """Count hashed keys across the corpus, then map each block of documents with its keys' totals.

    `count_fn` returns a block's distinct keys, sorted and uniformly distributed, and their counts.
    `map_fn` receives the same block and the totals that are >= `least`. Even a hot key is shuffled
    only once per block, and the full count table is never collected in one place. `size` is the
    result of `total_text_bytes`, if already known.
    """
    exchange = Exchange.sized(
        texts.sparkSession, size or total_text_bytes(texts), BATCH_BYTES
    )

    def send_local_counts(group_key: tuple, block: pa.Table) -> pa.Table:
        sender, (keys, counts) = group_key[0].as_py(), count_fn(block)
        origins = sender << 32 | np.arange(len(keys))
        return exchange.send(sender, exchange.address_of(keys), keys, counts, origins)

    def aggregate_counts(group_key: tuple, requests: pa.Table) -> pa.Table:
        keys, counts, origins = unpack_messages(requests, 3)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)[inverse]
        owners = np.zeros(len(unique_keys), np.int64)
        np.maximum.at(owners, inverse, origins)
        is_frequent = totals >= least
        senders, key_indices = np.divmod(origins[is_frequent], 1 << 32)
        is_owner = origins[is_frequent] == owners[inverse[is_frequent]]
        return exchange.send(
            group_key[0].as_py(), senders, key_indices, totals[is_frequent], is_owner
        )

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        key_indices, totals, is_owner = unpack_messages(responses, 3)
        return map_fn(block, GlobalCounts(key_indices, totals, int(is_owner.sum())))

    blocks = exchange.deal(texts, F.xxhash64("doc_id"))
    responses = exchange.deliver(
        blocks.applyInArrow(send_local_counts, MESSAGE_SCHEMA), 3
    ).applyInArrow(aggregate_counts, MESSAGE_SCHEMA)
    return blocks.cogroup(exchange.deliver(responses, 3)).applyInArrow(
        map_block, schema
    )
