"""Shuffle small numeric records in compressed bundles, for jobs that produce one record per word of a corpus.

Shuffled as an individual row, a record takes about 30 bytes. A bundle packs all of a task's buffered records for one
group into a single row. Byte-transposing and compressing the records reduces that to about 6 bytes each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    coalesce_slices,
    map_partition_slices,
    split_by_key,
    to_python,
)

# Maximum number of bundles a task splits its records into. More groups than this require a multi-stage shuffle.
FAN_OUT = 2048
GROUPS_PER_PARTITION = 4
MAX_PARTITIONS = 1 << 15

_BUNDLES = "address long, records int, bundle binary"
_RELAYED_BYTES = 4 << 20


@dataclass(frozen=True)
class RecordBundler:
    """Shuffles NumPy structured records by their ``group`` field, an index into `n_groups` similarly sized groups."""

    record: np.dtype
    n_groups: int

    def shuffle(
        self,
        rows: DataFrame,
        make_records: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    ) -> DataFrame:
        """Build record arrays from each task's slices of `rows` with `make_records`, and co-locate them by group."""
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            max(self.n_groups // GROUPS_PER_PARTITION, parallelism),
            self.n_groups,
            MAX_PARTITIONS,
        )
        n_stages = max(math.ceil(math.log(self.n_groups, FAN_OUT)), 1)
        for stage in reversed(range(n_stages)):
            # Each address covers a range of consecutive groups. Salting by input partition spreads it over its partitions.
            groups_per_address = math.ceil(self.n_groups ** (1 / n_stages)) ** stage
            n_salts = max(
                n_partitions // math.ceil(self.n_groups / groups_per_address), 1
            )

            def bundle_partition(
                slices: Iterator[pa.RecordBatch],
                make_records=make_records,
                groups_per_address=groups_per_address,
            ) -> Iterator[list]:
                return (
                    self._bundled(records, groups_per_address)
                    for records in make_records(slices)
                    if len(records)
                )

            partition_id = (
                F.col("address") * n_salts + F.spark_partition_id() % n_salts
            ) % n_partitions
            bundles_df = map_partition_slices(
                rows, bundle_partition, _BUNDLES
            ).withColumn("partition", partition_id.cast("int"))
            rows, make_records = (
                bundles_df.repartitionById(
                    n_partitions, "partition"
                ).sortWithinPartitions("address"),
                self._relay,
            )
        return rows

    def groups(self, slices: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield one unordered array of records per group from a partition of the `shuffle` output."""
        for _, keyed_slices in groupby(split_by_key(slices, "address"), itemgetter(0)):
            yield self._unbundled(rows for _, rows in keyed_slices)

    def _relay(self, slices: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, keyed_slices in groupby(split_by_key(slices, "address"), itemgetter(0)):
            yield from (
                self._unbundled([batch])
                for batch in coalesce_slices(
                    (rows for _, rows in keyed_slices), _RELAYED_BYTES
                )
            )

    def _bundled(self, records: np.ndarray, groups_per_address: int) -> list:
        addresses = records["group"] // groups_per_address
        # The addresses in one array fall in a narrow range, and NumPy sorts 16-bit integers in linear time.
        order = np.argsort(addresses.astype(np.uint16), kind="stable")
        addresses = addresses[order]
        record_bytes = (
            records.view(np.uint8).reshape(len(records), -1).take(order, axis=0)
        )
        bounds = np.flatnonzero(np.diff(addresses, prepend=-1, append=-1))
        codec = pa.Codec("zstd", 1)
        bundles = [
            codec.compress(record_bytes[start:end].T.copy(), asbytes=True)
            for start, end in pairwise(bounds.tolist())
        ]
        return [addresses[bounds[:-1]].astype(np.int64), np.diff(bounds), bundles]

    def _unbundled(self, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        bundles = [
            bundle
            for batch in batches
            for bundle in zip(to_python(batch["records"]), to_python(batch["bundle"]))
        ]
        record_size = self.record.itemsize
        codec = pa.Codec("zstd")
        start = 0
        record_bytes = np.empty(
            (sum(count for count, _ in bundles), record_size), np.uint8
        )
        for count, bundle in bundles:
            transposed = np.frombuffer(
                codec.decompress(bundle, count * record_size), np.uint8
            )
            record_bytes[start : start + count] = transposed.reshape(
                record_size, count
            ).T
            start += count
        return record_bytes.ravel().view(self.record)
