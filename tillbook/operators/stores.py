"""Store dimensions that join without fan-out: one row per store, or per store and period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, isnull, lit, struct

from tillbook.functions.parsing import store_type
from tillbook.operators.cleaning import latest_lines, parse_stores
from tillbook.operators.weekly import all_not_null
from tillbook.operators.windows import SlicedWindow


def store_attributes(stores: DataFrame) -> DataFrame:
    """Return each store's minimum cleaned ``type`` and maximum ``size``, taken independently."""
    return (
        stores.filter(all_not_null("store"))
        .groupBy("store")
        .agg(F.min(store_type(col("type"))).alias("type"), F.max("size").alias("size"))
    )


def deduplicate_stores(stores: DataFrame) -> DataFrame:
    """Deduplicate to one input row per store, with the original row count in ``source_rows``.

    Rows are ranked by cleaned type ascending, then size descending, with nulls last.
    """
    sort_key = struct(
        isnull("type"), col("type"), isnull("size"), bitwise_not("size"), col("size")
    )
    return (
        stores.filter(all_not_null("store"))
        .withColumn("type", store_type(col("type")))
        .groupBy("store")
        .agg(F.min(sort_key).alias("chosen"), count("*").alias("source_rows"))
        .select("store", "chosen.type", "chosen.size", "source_rows")
    )


def store_history(store_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each store's type and size from raw store master lines.

    A version is valid from the arrival of one change until the next; the current version has a
    null ``valid_to``. If a store has several lines with the same arrival time, the last is kept.
    The number of lines per store is unbounded, so the history is computed with a sliced window.
    """
    window = SlicedWindow(["store"], ["arrived_at"])
    parsed = parse_stores(store_lines).filter(all_not_null("store"))
    snapshots = window.cut(
        latest_lines(parsed, ["store", "arrived_at"]).select(
            "store", "arrived_at", struct("type", "size").alias("record")
        )
    )
    changes = window.previous(snapshots, "record", "before").filter(
        ~col("record").eqNullSafe(col("before"))
    )
    validity_periods = window.following(window.cut(changes), "arrived_at", "valid_to")
    return window.running_totals(validity_periods, versions=lit(1)).select(
        "store",
        col("versions_so_far").cast("int").alias("version"),
        "record.type",
        "record.size",
        col("arrived_at").alias("valid_from"),
        "valid_to",
    )
