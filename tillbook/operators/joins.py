"""Skew-tolerant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tillbook.workspace import checkpoint

SHARD = "_shard"

# Roughly tens of megabytes for rows containing a file path and a few numbers.
_MAX_BROADCAST_ROWS = 100_000


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions across tasks. Splitting requires the join to have its own shuffle on both sides, but
    a lookup just grouped by the join key would reuse its existing partitioning. Rebalancing the
    lookup, which is the smaller side, forces that shuffle. For the same reason, checkpoint the
    result before joining or grouping it on this key again.
    """
    return df.join(lookup_df.hint("rebalance"), list(key), how)


def join_stored_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a small lookup table, falling back to ``join_lookup`` for a large one.

    The lookup should be narrow and materialised, so that it is cheap to count. AQE would only
    detect a small lookup after it had started shuffling ``df``.
    """
    if lookup_df.count() <= _MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(key), how)
    return join_lookup(df, lookup_df, key, how)


def join_calendar(
    df: DataFrame, calendar_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Broadcast join a calendar with at most one row per ``date``, without shuffling ``df``.

    The calendar is safe to broadcast: it has at most 366 rows per year, regardless of data volume.
    """
    return df.join(broadcast(calendar_df), "date", how)


def cogroup_in_shards(
    df: DataFrame,
    context_df: DataFrame,
    group_col: str,
    key: Sequence[str],
    rows_per_shard: int,
    bundled: bool = False,
) -> PandasCogroupedOps:
    """Cogroup ``df``, which must be unique on ``key``, with each group's context rows.

    Large groups are hashed by key into shards of about ``rows_per_shard`` rows, and the context is
    replicated to each shard. This keeps task memory independent of group size. Groups with no rows
    in ``df`` are omitted. ``df`` is read twice, so it should be materialised.

    Python call overhead exceeds the cost of processing a small group. With ``bundled``, small
    shards are batched into calls of about ``rows_per_shard`` rows, and are identified on both sides
    by ``group_col`` and ``SHARD``.
    """
    group_sizes = checkpoint(df.groupBy(group_col).count())
    shard_counts = group_sizes.select(
        group_col, ceil(col("count") / rows_per_shard).alias("_shards")
    )
    shard_id = pmod(xxhash64(*key), coalesce("_shards", lit(1)))
    all_shard_ids = explode(sequence(lit(0), col("_shards") - 1))
    large_groups = shard_counts.where(col("_shards") > 1)
    sharded = join_stored_lookup(df, large_groups, [group_col], "left").withColumn(
        SHARD, shard_id
    )
    replicated = join_stored_lookup(context_df, shard_counts, [group_col]).withColumn(
        SHARD, all_shard_ids
    )
    cogroup_key = [group_col, SHARD]
    if bundled:
        [total_rows] = group_sizes.agg(zeroifnull(F.sum("count"))).first()
        bundle_id = pmod(xxhash64(*cogroup_key), lit(total_rows // rows_per_shard + 1))
        sharded = sharded.withColumn("_bundle", bundle_id)
        replicated = replicated.withColumn("_bundle", bundle_id)
        cogroup_key = ["_bundle"]
    # Both sides derive from ``shard_counts``; re-alias to avoid ambiguous column references.
    replicated = replicated.toDF(*replicated.columns)
    return sharded.groupBy(*cogroup_key).cogroup(replicated.groupBy(*cogroup_key))


def find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing_df``, using null-safe equality.

    Subtracting directly would always shuffle the existing rows. Intersecting first lets Spark
    broadcast a small incoming batch instead.
    """
    return incoming_df.subtract(existing_df.intersect(incoming_df))


def upsert_by_key(
    existing_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``changes_df`` into ``existing_df``, replacing all existing rows with matching keys."""
    return existing_df.join(
        changes_df.select(*key), list(key), "left_anti"
    ).unionByName(changes_df)
