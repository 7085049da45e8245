"""Lookup joins that measure the lookup table's size before deciding whether to broadcast it."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.values import all_of, as_column

BROADCAST_BYTES = 64 * 2**20

# Keys with at least this fraction of the rows are salted. Fewer than 1 / HOT_KEY_SHARE keys can qualify.
HOT_KEY_SHARE = 0.002
_HOT_KEY_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True)
class Lookup:
    """A flat lookup table with its join keys and the statistics used to choose a join strategy."""

    table: DataFrame
    on: Sequence[str]
    row_count: int
    is_small: bool
    never_null: Collection[str]

    @classmethod
    def measure(cls, table: DataFrame, on: Sequence[str]) -> "Lookup":
        """Compute the row count, estimated size and join key null counts of ``table`` in a single pass."""
        null_count_exprs = [F.count_if(as_column(name).isNull()) for name in on]
        row_count, is_small, *null_counts = table.agg(
            F.count("*"), _is_small(table), *null_count_exprs
        ).collect()[0]
        never_null = [
            name for name, count in zip(on, null_counts, strict=True) if not count
        ]
        return cls(table, on, row_count, is_small, never_null)

    def attach_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join to ``df`` like :func:`join_lookup`, reusing the precomputed statistics."""
        if self.is_small:
            return join_null_safe(
                df, F.broadcast(self.table), self.on, how, self.never_null
            )
        if df.isStreaming:
            return join_null_safe(
                df, self.table.hint("merge"), self.on, how, self.never_null
            )
        return join_salted(df, self.table, self.on, how, self.never_null)


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a flat table is small enough to broadcast. This evaluates it, so materialize it first if expensive."""
    return df.agg(_is_small(df)).collect()[0][0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, otherwise a sort-merge join. Assumes no hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup`` using null-safe equality on the join keys.

    A small lookup is broadcast. A large one uses a shuffle join in which the hot keys of
    ``df`` are salted. ``how`` must be an inner join or any type of left join.
    """
    return Lookup.measure(lookup, on).attach_to(df, how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    never_null: Collection[str] = (),
) -> DataFrame:
    """Join like :func:`join_lookup`, but always shuffle and salt hot keys. Use for lookups that grow with the data."""
    salted, replicated_lookup = _salt_hot_keys(df, lookup, on)
    joined = join_null_safe(
        salted,
        replicated_lookup.hint("merge"),
        [*on, "_salt"],
        how,
        [*never_null, "_salt"],
    )
    return joined.drop("_salt")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    never_null: Collection[str] = (),
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns.

    Keys that are ``never_null`` on one side use regular equality, which lets Spark use its faster integer hash table.
    """
    aliases = {name: f"_right_key_{index}" for index, name in enumerate(on)}
    join_condition = all_of(
        (
            as_column(name) == F.col(alias)
            if name in never_null
            else as_column(name).eqNullSafe(F.col(alias))
        )
        for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _is_small(df: DataFrame) -> Column:
    """Return an aggregate expression that checks if a flat table's estimated size is at most ``BROADCAST_BYTES``."""
    fixed_size = F.lit(8 * (len(df.columns) + 2))
    variable_sizes = [
        F.zeroifnull(F.octet_length(as_column(name)))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return F.zeroifnull(F.sum(sum(variable_sizes, fixed_size))) <= BROADCAST_BYTES


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key to spread its rows across all cores, and replicate its lookup rows for each salt value.

    Sampling is used only to detect hot keys. The salt comes from the partition ID instead of a row
    hash, because the rows of a hot key may all be duplicates.
    """
    key_hash = F.xxhash64(
        *(as_column(name).try_cast(df.schema[name].dataType) for name in on)
    )
    sample = df.select(key_hash.alias("key")).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
    is_hot = key_hash.isin(sample.freqItems(["key"], HOT_KEY_SHARE).first()[0])
    num_salts = F.when(
        is_hot, df.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    return salted, lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
