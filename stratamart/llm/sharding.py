"""Deterministic shuffling into shards, where a row's shard and slot can be computed directly from its row number.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains", CT-RSA 2002, for Feistel networks with cycle walking.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.llm.side_column import side_column, with_row_address
from stratamart.llm.storage import LARGE_ROW_WRITE_OPTIONS, freeing_shuffles
from stratamart.llm.tasks import ship_package
from stratamart.operators.ordering import with_row_number
from stratamart.sources.scratch import release_materialized, materialize

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of ``range(size)``, fully determined by ``size`` and ``seed``."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map each row number to its shuffled position."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each shuffled position (``slot * shards + shard``) back to its row number."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(str(self.seed).encode()).digest(), "<u8")

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk the Feistel network, whose domain has at most ``4 * size`` values, until results are in range."""
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_key in round_keys:
            mixed = right ^ round_key
            for shift, multiplier in _MIX_ROUNDS:
                mixed = (mixed ^ (mixed >> shift)) * np.uint64(multiplier)
            left, right = right, left ^ (mixed & mask)
        return (right << half_bits) | left


def assign_shards(
    df: DataFrame, order_by: Sequence[Column | str], shards: int, seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within it. Shard sizes differ by at most one row.

    Rows are numbered from 0, ascending by ``order_by``, across range partitions rather than in a single task. Dividing
    the permuted row number by ``shards`` gives the slot (quotient) and shard (remainder). Only the sort keys are
    shuffled, and the result does not depend on the input's file layout or partitioning.

    Every row gets its own slot, even if it contains nulls or large values. Nulls sort first. Ties are broken
    arbitrarily, so ``order_by`` should distinguish all non-identical rows. Existing ``shard`` and ``slot`` columns are
    replaced, and all others are preserved. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    ship_package(df.sparkSession)
    keys = {
        f"key_{index}": F.col(key) if isinstance(key, str) else key
        for index, key in enumerate(order_by)
    }
    wrapped = with_row_address(
        df.select(
            F.struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
        )
    )
    # Materialize first so that sampling the range partition bounds does not recompute the keys from the input.
    sort_keys = materialize(wrapped.drop("row"))
    numbered = with_row_number(sort_keys, list(keys), "number", first=0)
    release_materialized(sort_keys)
    permutation = Permutation(numbered.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted = wrapped.select(
        "row", permute(side_column(numbered, "number")).alias("position")
    )
    return permuted.select(
        *(F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns),
        F.expr(f"int(position % {shards}) AS shard"),
        F.expr(f"position div {shards} AS slot"),
    )


def write_shards(df: DataFrame, folder: str, rows_per_file: int = 1 << 16) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new folder as Parquet partitioned by ``shard``, and read it back.

    The write uses a single shuffle and one task per file. With a shard's files sorted by part number, a slot is at
    row ``slot % rows_per_file`` of file ``slot // rows_per_file``.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row")
    max_shard, max_slot = df.selectExpr(
        "zeroifnull(max(shard))", "zeroifnull(max(slot))"
    ).first()
    files_per_shard = max_slot // rows_per_file + 1
    partition_id = F.expr(f"int(shard * {files_per_shard} + slot div {rows_per_file})")
    ordered = df.repartitionById(
        (max_shard + 1) * files_per_shard, partition_id
    ).sortWithinPartitions("shard", "slot")
    with freeing_shuffles(df.sparkSession):
        ordered.write.options(**LARGE_ROW_WRITE_OPTIONS).partitionBy("shard").parquet(
            folder
        )
    return df.sparkSession.read.schema(df.schema).parquet(folder)
