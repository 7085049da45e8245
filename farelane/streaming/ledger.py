"""Persistent stream state, laid out so that each micro-batch reads only a few files.

Each micro-batch writes its entries as one sorted partition and compacts earlier partitions into it,
following the carries of a binary counter: the 2nd merges the 1st, the 4th the 2nd and 3rd, and so on.
A million micro-batches therefore leave at most twenty active partitions. Within them, lookups use data
skipping on key ranges. Entries never expire, so duplicates are detected however late they arrive.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farelane.functions.values import any_of
from farelane.operators.joins import broadcast_if_small
from farelane.sources.tables import read_table, replace_partitions
from farelane.streaming.runner import StreamRun

_LAST_BATCH_KEY = "last_batch"
_NUM_KEY_BINS = 4096
_MAX_KEY_RANGES = 16


@dataclass(frozen=True)
class Ledger:
    """A stream's state table, sorted by a non-null integer key column."""

    table: str
    key: str

    @classmethod
    def claim(cls, run: StreamRun, table: str, entries: DataFrame) -> "Ledger":
        """Create or resume a ledger with the schema of ``entries``, using the first column as the key."""
        schema = StructType([*entries.schema, StructField(_LAST_BATCH_KEY, LongType())])
        run.claim(entries.sparkSession, table, schema, [_LAST_BATCH_KEY])
        return cls(table, entries.columns[0])

    def matching(self, lookup_keys: DataFrame, batch_id: int) -> DataFrame:
        """Return entries from earlier micro-batches that match a row of ``lookup_keys`` on all its columns.

        A replayed micro-batch gets the same result as its first attempt. ``lookup_keys`` is evaluated several times.
        """
        prior_entries = self._read(
            lookup_keys.sparkSession, _partitions_before(batch_id)
        )
        if not batch_id:
            return prior_entries
        candidates = prior_entries.filter(
            any_of(
                F.col(self.key).between(*bounds)
                for bounds in compute_covering_ranges(lookup_keys, self.key)
            )
        )
        return candidates.join(
            broadcast_if_small(lookup_keys), lookup_keys.columns, "left_semi"
        )

    def record(self, entries: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's entries. The partitions it compacts are retained until it can no longer be replayed."""
        merged = self._read(
            entries.sparkSession, _partitions_compacted_by(batch_id)
        ).unionByName(entries)
        partitioned = merged.withColumn(
            _LAST_BATCH_KEY, F.lit(batch_id)
        ).repartitionByRange(self.key)
        obsolete_partitions = (
            _partitions_compacted_by(batch_id - 1) if batch_id else set()
        )
        replace_partitions(
            partitioned.sortWithinPartitions(_LAST_BATCH_KEY, self.key),
            self.table,
            _LAST_BATCH_KEY,
            [batch_id, *obsolete_partitions],
        )

    def _read(self, spark: SparkSession, partitions: set[int]) -> DataFrame:
        return (
            read_table(spark, self.table)
            .filter(F.col(_LAST_BATCH_KEY).isin(partitions))
            .drop(_LAST_BATCH_KEY)
        )


def compute_covering_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Cover an integer key with a few inclusive ranges, split at the widest gaps so outliers add little to a scan."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).collect()[0]
    if min_key is None:
        return []
    bin_id = F.shiftright(key, ((max_key - min_key) // _NUM_KEY_BINS).bit_length())
    bins = sorted(
        row[1:] for row in df.groupBy(bin_id).agg(F.min(key), F.max(key)).collect()
    )
    indices_by_gap_desc = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1][1] - bins[i][0]
    )
    boundaries = [0, *sorted(indices_by_gap_desc[: _MAX_KEY_RANGES - 1]), len(bins)]
    return [(bins[start][0], bins[stop - 1][1]) for start, stop in pairwise(boundaries)]


def _partitions_before(batch_id: int) -> set[int]:
    """Return the partitions that cover each earlier micro-batch exactly once, one per set bit in ``batch_id``."""
    return {
        (batch_id >> bit << bit) - 1
        for bit in range(batch_id.bit_length())
        if batch_id >> bit & 1
    }


def _partitions_compacted_by(batch_id: int) -> set[int]:
    return _partitions_before(batch_id) - _partitions_before(batch_id + 1)
