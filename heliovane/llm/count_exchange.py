"""Aggregate per-block counts of 64-bit hashes and return the global totals to each block.

The hash space is partitioned into shards, about one per block. If every block wrote to every shard, the row count would
grow quadratically with corpus size. Instead, each sender writes to a bounded number of wider ranges. A relay merges the
rows of several senders for one range, about one block of data in total, and forwards them to narrower ranges. Totals
return along the same route. Each level shuffles the data once, and the number of levels is logarithmic in corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Sharded rows have these columns, plus one column of packed counts per count type.
SHARDED_HASHES_SCHEMA = "block long, shard long, hashes binary"
_ROUTING_COLUMNS = ("block", "shard", "hashes", "relay")


@dataclass(frozen=True)
class Exchange:
    """A multi-level shuffle. ``widths`` is the number of hash ranges per level; the last entry is the shard count."""

    widths: tuple[int, ...]

    @classmethod
    def among(cls, n_shards: int, fan_out: int) -> Exchange:
        """Create an exchange with the fewest levels that limit each sender to about ``fan_out`` rows."""
        n_levels = next(depth for depth in count(1) if fan_out**depth >= n_shards)
        return cls(
            (
                *(
                    math.ceil(n_shards ** (level / n_levels))
                    for level in range(1, n_levels)
                ),
                n_shards,
            )
        )

    def deal(
        self, block: pa.Scalar, hashes: np.ndarray, counts: Mapping[str, np.ndarray]
    ) -> pa.Table:
        """Partition a block's sorted, distinct hashes and their counts into one row per non-empty hash range."""
        shards, sizes = np.unique(
            (hashes >> 32) * self.widths[0] >> 32, return_counts=True
        )
        offsets = np.cumsum(sizes)[:-1]
        packed = {
            name: list(map(pack, np.split(values, offsets)))
            for name, values in counts.items()
        }
        routing_cols = {
            "block": pa.repeat(block, len(shards)),
            "shard": shards.astype(np.int64),
        }
        return pa.table(
            {
                **routing_cols,
                "hashes": list(map(pack_sorted, np.split(hashes, offsets))),
                **packed,
            }
        )

    def count_distinct(self, sharded: DataFrame) -> int:
        """Count the distinct hashes across all blocks."""
        if len(self.widths) > 1:
            return self._onward().count_distinct(self._pass_on(sharded))
        sizes = sharded.groupBy("shard").applyInArrow(
            lambda rows: pa.table({"n": [len(_CountMerger(rows).hashes)]}), "n long"
        )
        return sizes.agg(F.sum("n")).first()[0] or 0

    def totals(self, sharded: DataFrame) -> DataFrame:
        """Replace each count with its sum across all blocks and drop the hashes column."""

        def sum_counts(rows: pa.Table) -> pa.Table:
            merger = _CountMerger(rows)
            return merger.reply(merger.sums())

        def scatter_totals(rows: pa.Table, shard_totals: pa.Table) -> pa.Table:
            return _CountMerger(rows).reply(gather_totals(shard_totals))

        schema = sharded.drop("hashes").schema
        if len(self.widths) == 1:
            return sharded.groupBy("shard").applyInArrow(sum_counts, schema)
        relay_totals = self._onward().totals(self._pass_on(sharded)).groupBy("block")
        return (
            self._relays(sharded)
            .cogroup(relay_totals)
            .applyInArrow(scatter_totals, schema)
        )

    def _onward(self) -> Exchange:
        return Exchange(self.widths[1:])

    def _relays(self, sharded: DataFrame) -> GroupedData:
        salt = F.pmod(
            F.xxhash64("block"), F.lit(math.ceil(self.widths[-1] / self.widths[0]))
        )
        return sharded.withColumn(
            "relay", salt * self.widths[0] + F.col("shard")
        ).groupBy("relay")

    def _pass_on(self, sharded: DataFrame) -> DataFrame:
        def merge_and_reshard(rows: pa.Table) -> pa.Table:
            merger = _CountMerger(rows)
            return self._onward().deal(rows["relay"][0], merger.hashes, merger.sums())

        return self._relays(sharded).applyInArrow(merge_and_reshard, sharded.schema)


class _CountMerger:
    """Merges counts by hash across the rows of one relay or shard."""

    def __init__(self, rows: pa.Table) -> None:
        hash_arrays = list(map(unpack_sorted, rows["hashes"]))
        self._rows = rows
        self._cuts = np.cumsum(list(map(len, hash_arrays)))[:-1]
        self.hashes, self._places = np.unique(
            np.concatenate(hash_arrays), return_inverse=True
        )

    def sums(self) -> dict[str, np.ndarray]:
        return {
            name: np.bincount(self._places, counts)
            for name, counts in _unpack_counts(self._rows).items()
        }

    def reply(self, totals: Mapping[str, np.ndarray]) -> pa.Table:
        packed = {
            name: list(map(pack, np.split(sums[self._places], self._cuts)))
            for name, sums in totals.items()
        }
        return pa.table(
            {"block": self._rows["block"], "shard": self._rows["shard"], **packed}
        )


def gather_totals(shard_totals: pa.Table) -> dict[str, np.ndarray]:
    """Concatenate the per-shard totals returned to one block, in hash order."""
    return _unpack_counts(shard_totals.sort_by("shard"))


def _unpack_counts(rows: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate(list(map(unpack, rows[name])))
        for name in rows.column_names
        if name not in _ROUTING_COLUMNS
    }


def pack(numbers: np.ndarray) -> bytes:
    """Losslessly compress integers with zstd, splitting them into byte planes so leading zeros compress well."""
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Decode integers encoded by :func:`pack`."""
    data = packed.as_py()
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return planes.reshape(8, -1).T.flatten().view("<i8")


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Delta-encode and compress sorted hashes; the deltas need fewer bytes than the hashes."""
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(packed: pa.Scalar) -> np.ndarray:
    """Decode hashes encoded by :func:`pack_sorted`."""
    return np.cumsum(unpack(packed).view("<u8"))
