"""Partition a corpus into shards of bounded size using extendible hashing.

A shard is named after the hash prefix that its documents share. A bucket is split on the next bit
only if it exceeds the byte limit, so as the corpus grows, every shard that still fits keeps its
name and its documents.

The directory maps fixed-length hash prefixes to shards. Prefixes that still hold too much data get
a directory page of longer prefixes, so one deep bucket does not double the whole directory.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from tillbook.llm.columns import document_id, document_text, hash_bits
from tillbook.operators.joins import join_lookup, join_stored_lookup
from tillbook.operators.windows import SlicedWindow
from tillbook.workspace import checkpoint, stored, unique_name

_HASH_BITS = 62
_PAGE_BITS = 8


@dataclass(frozen=True)
class _DirectoryPage:
    """Directory entries for prefixes of one length. A null ``bucket`` defers to the next page."""

    bits: int
    entries: DataFrame


def assign_shards(documents: DataFrame, limit_bytes: int = 64 << 20) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size of the text), ``shard`` and its ``depth`` in hash bits.

    The shard name is ``b`` followed by the leading bits of the ``doc_id`` hash. Rows that share an
    id, or have a null id, cannot be separated by more bits. If they exceed the limit, they are
    spread across overflow shards (``b0110-0``, ``b0110-1`` and so on). A shard therefore exceeds
    the limit only if a single text in it does. Null and empty texts count as zero bytes.
    """
    if limit_bytes < 1:
        raise ValueError("the limit must be at least one byte")
    id_hash = hash_bits(_HASH_BITS, document_id())
    df = documents.withColumn("n_bytes", octet_length(document_text()).cast("long"))
    pages = _build_directory(
        stored(df.select(id_hash.alias("hash"), "n_bytes"), "sizes"), limit_bytes
    )

    depth_cols = [unique_name("depth") for _ in pages]
    for page, depth_col in zip(pages, depth_cols):
        df = _look_up_depth(df, page, id_hash, depth_col)
    depth = coalesce(*depth_cols).cast("int")
    df = df.withColumns(
        {
            "shard": _format_bucket_name(_hash_prefix(id_hash, _HASH_BITS), depth),
            "depth": depth,
        }
    )
    return _with_overflow_shards(df.drop(*depth_cols), pages)


def write_shards(df: DataFrame, folder: str) -> DataFrame:
    """Write one Parquet file per shard under a new folder, and return the stored rows."""
    df.repartition("shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _hash_prefix(id_hash: Column, bits: int) -> Column:
    """Return the leading hash bits, with a sentinel 1 prepended to distinguish prefix lengths."""
    return shiftright(id_hash, _HASH_BITS - bits) + lit(1 << bits)


def _format_bucket_name(prefix: Column, depth: Column) -> Column:
    """Return the bucket name at the given depth for a prefix from ``_hash_prefix``."""
    return concat(lit("b"), substring(F.bin(prefix), 2, depth))


def _build_directory(sizes: DataFrame, limit_bytes: int) -> list[_DirectoryPage]:
    """Build directory pages of increasing prefix length.

    The first page has several prefixes per shard, so further pages are rarely needed.
    """
    total_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    pages: list[_DirectoryPage] = []
    min_depth = 0
    bits = (total_bytes // limit_bytes).bit_length() + 2
    while True:
        prefixed = sizes.withColumn("prefix", _hash_prefix(col("hash"), bits))
        pages.append(
            _DirectoryPage(
                bits,
                checkpoint(
                    _build_directory_entries(prefixed, min_depth, bits, limit_bytes)
                ),
            )
        )
        oversized = pages[-1].entries.filter(col("bucket").isNull()).select("prefix")
        if oversized.isEmpty():
            return pages
        sizes = checkpoint(
            join_stored_lookup(prefixed, oversized, ["prefix"], "left_semi")
        )
        min_depth = bits + 1
        bits = min(bits + _PAGE_BITS, _HASH_BITS)


def _build_directory_entries(
    prefixed: DataFrame, min_depth: int, bits: int, limit_bytes: int
) -> DataFrame:
    """Map each prefix in use to its shallowest bucket that fits the limit or cannot be split."""
    prefix_stats = prefixed.groupBy("prefix").agg(
        F.sum("n_bytes").alias("total"),
        F.max("n_bytes").alias("largest"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    ancestors = prefix_stats.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(bits)))
    ).withColumn("node", expr(f"shiftright(prefix, {bits} - depth)"))
    # Leave room for the largest row, so rows that start within one stride end within the limit.
    stride = greatest(lit(1), limit_bytes + 1 - F.max("largest"))
    overflows = F.sum("total") > greatest(lit(limit_bytes), F.max("largest"))
    terminal_nodes = (
        ancestors.groupBy("node")
        .agg(
            ((F.sum("total") <= limit_bytes) | (F.min("low") == F.max("high"))).alias(
                "final"
            ),
            when(overflows, stride).alias("stride"),
        )
        .filter("final")
    )
    return (
        join_lookup(
            ancestors.select("prefix", "depth", "node"),
            terminal_nodes,
            ["node"],
            "left",
        )
        .groupBy("prefix")
        .agg(F.min(when(col("final"), struct("depth", "stride"))).alias("bucket"))
    )


def _look_up_depth(
    df: DataFrame, page: _DirectoryPage, id_hash: Column, depth_col: str
) -> DataFrame:
    """Add each row's bucket depth as ``depth_col``, or null if the bucket is not on this page.

    The page is encoded as arrays of one byte per prefix, indexed by the prefix's low bits. This
    keeps a directory of four million shards small enough to broadcast, so no text is shuffled.
    """
    block_size = 1 << _PAGE_BITS
    block_col = unique_name("block")
    entry = struct(
        (col("prefix") % block_size).cast("int"), col("bucket.depth").cast("byte")
    )
    depths = transform(
        sequence(lit(0), lit(block_size - 1)), lambda slot: col("by_slot")[slot]
    )
    blocks = checkpoint(
        page.entries.groupBy(shiftright("prefix", _PAGE_BITS).alias(block_col))
        .agg(map_from_entries(collect_list(entry)).alias("by_slot"))
        .select(block_col, depths.alias(depth_col))
    )
    prefix = _hash_prefix(id_hash, page.bits)
    keyed = df.withColumn(block_col, shiftright(prefix, _PAGE_BITS))
    joined = join_stored_lookup(keyed, blocks, [block_col], "left")
    return joined.withColumn(
        depth_col, get(depth_col, (prefix % block_size).cast("int"))
    ).drop(block_col)


def _with_overflow_shards(df: DataFrame, pages: list[_DirectoryPage]) -> DataFrame:
    """Reassign rows to overflow shards if their bucket is oversized and cannot be split."""
    join_key = unique_name("shard")
    stride_col = unique_name("stride")
    strides = checkpoint(
        reduce(DataFrame.union, [page.entries for page in pages])
        .select(
            _format_bucket_name(col("prefix"), col("bucket.depth")), "bucket.stride"
        )
        .toDF(join_key, stride_col)
        .dropna()
    )
    if strides.isEmpty():
        return df
    joined = join_stored_lookup(
        df.withColumn(join_key, col("shard")), strides, [join_key], "left"
    )
    overflow_rows = _number_overflow_shards(
        joined.filter(isnotnull(stride_col)), col(stride_col)
    )
    return (
        joined.filter(isnull(stride_col))
        .union(overflow_rows)
        .drop(join_key, stride_col)
    )


def _number_overflow_shards(df: DataFrame, stride: Column) -> DataFrame:
    """Number the overflow shards based on each row's byte offset within its bucket."""
    numbered = df.select(
        "shard",
        "n_bytes",
        stride.alias("stride"),
        monotonically_increasing_id().alias("number"),
        struct("*").alias("row"),
    )
    bucket_window = SlicedWindow(["shard"], ["number"])
    with_totals = bucket_window.running_totals(
        bucket_window.cut(checkpoint(numbered)), bytes=col("n_bytes")
    )
    shard_name = expr("concat(shard, '-', (bytes_so_far - n_bytes) DIV stride)")
    return with_totals.select(
        col("row").withField("shard", shard_name).alias("row")
    ).select("row.*")
