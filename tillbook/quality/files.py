"""File-level validation of sales files before their rows are merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    get,
    lit,
    min_by,
    nullif,
    sha2,
    size,
    struct,
    when,
)

from tillbook.functions.csv_text import column_names, fields, non_empty_lines
from tillbook.operators.cleaning import REQUIRED_SALES_COLUMNS
from tillbook.operators.joins import join_lookup
from tillbook.schemas import SALES
from tillbook.workspace import checkpoint


def sales_file_audit(files: DataFrame) -> DataFrame:
    """Validate each file's extension, header and lines, given (path, arrived_at, content) rows.

    ``status`` is the first match among ``not_csv``, ``empty``, ``bad_header`` (a required
    column is missing), ``standard`` and ``other_layout``. A line is ragged if its field count
    differs from the header's. For duplicates, ``copy_of`` is the path of the earliest file
    with the same content.

    File contents are read once and never shuffled; duplicates are detected by SHA-256 digest.
    """
    header, lines = col("names"), col("lines")
    data_lines = F.slice(lines, 2, size(lines))
    ragged_lines = F.filter(data_lines, lambda line: size(fields(line)) != size(header))
    status = (
        when(~col("path").endswith(".csv"), "not_csv")
        .when(size(lines) == 0, "empty")
        .when(size(array_except(lit(REQUIRED_SALES_COLUMNS), header)) > 0, "bad_header")
        .when(header == lit(SALES.names), "standard")
        .otherwise("other_layout")
    )
    audited = checkpoint(
        files.withColumn("lines", non_empty_lines(col("content")))
        .withColumn("names", column_names(get(lines, 0)))
        .select(
            "path",
            "arrived_at",
            sha2("content", 256).alias("digest"),
            status.alias("status"),
            size(data_lines).cast("bigint").alias("data_lines"),
            size(ragged_lines).cast("bigint").alias("ragged_lines"),
        )
    )
    originals = audited.groupBy("digest").agg(
        min_by("path", struct("arrived_at", "path")).alias("original")
    )
    copy_of = nullif("original", "path").alias("copy_of")
    return join_lookup(audited, originals, ["digest"]).select(
        "path", "status", "data_lines", "ragged_lines", copy_of
    )
