"""Table schemas and keys. The library never infers a schema from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

MARKDOWNS = [f"markdown{i}" for i in range(1, 6)]
MEASURES = ["temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment"]
ECONOMIC_MEASURES = ["fuel_price", "cpi", "unemployment"]

# Keys describe the intended grain only: loaded tables may contain duplicate or null keys.
STORE_WEEK_KEY = ["store", "date"]
SERIES_KEY = ["store", "dept"]
SALES_KEY = ["store", "dept", "date"]


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def as_string_schema(schema: StructType) -> StructType:
    """Return the schema with every column typed as a string, as in a raw landed file."""
    return schema_of(**dict.fromkeys(schema.names, StringType()))


def with_source_metadata(schema: StructType) -> StructType:
    """Prepend the source metadata columns: file name, line number and arrival time."""
    return StructType(SOURCE_METADATA.fields + schema.fields)


def extend_schema(schema: StructType, extra_columns: StructType) -> StructType:
    """Append caller-defined columns to the schema, rejecting duplicate names."""
    names = [
        name.lower()
        for name in [*SOURCE_METADATA.names, *schema.names, *extra_columns.names]
    ]
    if len(set(names)) < len(names):
        raise ValueError(
            f"the further columns {extra_columns.names} repeat a name that is in use"
        )
    return StructType(schema.fields + extra_columns.fields)


EMPTY_SCHEMA = schema_of()
SALES = schema_of(
    store=LongType(),
    dept=LongType(),
    date=DateType(),
    weekly_sales=MONEY,
    isholiday=IntegerType(),
)
FEATURES = schema_of(
    store=LongType(),
    date=DateType(),
    **dict.fromkeys(MEASURES, DoubleType()),
    isholiday=IntegerType(),
)
STORES = schema_of(store=LongType(), type=StringType(), size=IntegerType())

SOURCE_METADATA = schema_of(
    file_name=StringType(), line_no=IntegerType(), arrived_at=TimestampNTZType()
)
LANDED_FILES = schema_of(
    path=StringType(), arrived_at=TimestampNTZType(), content=StringType()
)
PROCESSED_FILES = schema_of(path=StringType(), content=StringType())
