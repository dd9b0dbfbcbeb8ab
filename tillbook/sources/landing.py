"""Read CSV files with headers from landing folders, and read and write cleaned sales as CSV."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructType

from tillbook.functions.parsing import ISO_DATE_FORMAT
from tillbook.schemas import (
    SOURCE_METADATA,
    SALES,
    as_string_schema,
    with_source_metadata,
)
from tillbook.sources.hidden import (
    FileTree,
    HiddenFilesError,
    hidden_files,
    relative_path,
)
from tillbook.sources.textfiles import (
    EmptySourceError,
    arrival_time,
    block_columns,
    has_files,
    number_lines,
)

# CSV with a header row, where quotes inside quoted fields are escaped by doubling them.
CSV_DIALECT = {"header": "true", "escape": '"'}

_CORRUPT_RECORD_COLUMN = "_ragged_line"


@dataclass(frozen=True)
class Landing:
    """A landing folder that is scanned recursively for CSV files.

    Fields are read as strings, with ``file_name`` and ``arrived_at`` added. If a header does not
    list the expected columns in order, the read fails instead of matching columns by position.

    A line with the wrong number of fields is malformed. Its raw text goes in the first column and
    the other columns are null, so it fails every validation check and is quarantined unchanged.
    Set the option ``mode=FAILFAST`` to raise an error instead.

    Attributes:
        folder: The folder's path or URI.
        bundled: Whether each file bundles many small source files, with every line starting with
            its own ``file_name``, ``line_no`` and ``arrived_at``. Otherwise ``file_name`` is the
            file's path relative to the folder and ``arrived_at`` is its modification time.
        options: Additional Spark CSV options, such as ``sep`` or ``maxFilesPerTrigger``.
    """

    folder: str
    bundled: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, source: "Landing | str") -> "Landing":
        """Convert a path to a ``Landing``, or return an existing instance unchanged."""
        return source if isinstance(source, cls) else cls(source)

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        pattern: str = "*",
        allow_empty: bool = False,
    ) -> DataFrame:
        """Read the files matching ``pattern``, which must have the columns in ``schema``."""
        tree = FileTree(spark, self.folder)
        df = self._lines(
            self._reader(spark.read, schema, pattern).csv(tree.roots), tree.path()
        )
        if not (allow_empty or has_files(df)):
            raise EmptySourceError(f"no files matching {pattern} in {self.folder}")
        return df

    def stream(
        self, spark: SparkSession, schema: StructType, pattern: str = "*"
    ) -> DataFrame:
        """Stream the matching files, processing each new file once regardless of its age.

        Streams skip hidden ``*.csv`` files, so this raises ``HiddenFilesError`` if any exist.
        """
        if hidden_paths := self.hidden_deliveries(spark):
            raise HiddenFilesError(
                f"rename these files in {self.folder}: {hidden_paths[:10]}"
            )
        reader = self._reader(
            spark.readStream.option("maxFileAge", "36500d"), schema, pattern
        )
        return self._lines(reader.csv(self.folder), relative_path(spark, self.folder))

    def hidden_deliveries(self, spark: SparkSession) -> list[str]:
        """Return the relative paths of hidden ``*.csv`` files, which streams skip."""
        return [
            path for path in hidden_files(spark, self.folder) if path.endswith(".csv")
        ]

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``line_no`` to the direct output of ``read`` or to a micro-batch of ``stream``.

        The header is line 1 and blank lines are not counted.
        """
        if self.bundled:
            return df
        return number_lines(df).withColumn("line_no", (col("line_no") + 1).cast("int"))

    def _reader[Reader: (DataFrameReader, DataStreamReader)](
        self, reader: Reader, schema: StructType, pattern: str
    ) -> Reader:
        read_schema = (
            with_source_metadata(as_string_schema(schema))
            if self.bundled
            else as_string_schema(schema)
        )
        return (
            reader.options(
                **CSV_DIALECT, recursiveFileLookup=True, pathGlobFilter=pattern
            )
            # Disable column pruning: the parser only checks the field count if it reads all fields.
            .options(
                enforceSchema=False,
                columnPruning=False,
                columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
            )
            .options(**self.options)
            .schema(read_schema.add(_CORRUPT_RECORD_COLUMN, StringType()))
        )

    def _lines(self, scan_df: DataFrame, path: Column) -> DataFrame:
        first_col, *other_cols = scan_df.drop(
            *SOURCE_METADATA.names, _CORRUPT_RECORD_COLUMN
        ).columns
        data_cols = [
            coalesce(_CORRUPT_RECORD_COLUMN, first_col).alias(first_col),
            *[
                when(isnull(_CORRUPT_RECORD_COLUMN), col(name)).alias(name)
                for name in other_cols
            ],
        ]
        if self.bundled:
            return scan_df.select(*SOURCE_METADATA.names, *data_cols)
        return scan_df.select(
            path.alias("file_name"), arrival_time(), *data_cols, *block_columns()
        )


def write_processed_sales(
    sales_df: DataFrame, folder: str, single_file: bool = False
) -> None:
    """Overwrite the folder with CSV that has a header row, ISO dates and 1/0 flags.

    ``single_file`` writes through a single task, so use it only for small outputs.
    """
    output_df = sales_df.repartition(1) if single_file else sales_df
    writer = output_df.write.mode("overwrite").options(
        **CSV_DIALECT, dateFormat=ISO_DATE_FORMAT
    )
    writer.csv(folder, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_processed_sales(
    spark: SparkSession, folder: str, schema: StructType = SALES
) -> DataFrame:
    """Read the output of ``write_processed_sales`` with the given schema."""
    options = {**CSV_DIALECT, "dateFormat": ISO_DATE_FORMAT, "mode": "FAILFAST"}
    # multiLine makes files unsplittable, and only string columns can contain line breaks.
    has_string_cols = any(column.dataType == StringType() for column in schema)
    return (
        spark.read.schema(schema)
        .options(**options, multiLine=has_string_cols)
        .csv(folder)
    )
