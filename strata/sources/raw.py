"""Reading delivered source tables.

Every source table is a Parquet dataset named ``<name>.parquet`` under a source
folder. Readers declare the schema of the trip vintages up front, so a file with
a drifted type fails at read time instead of corrupting later layers, and so
streaming readers can use the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the current trip vintage, in file order, with their delivered types.
TRIP_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("file_month", T.StringType()),
    ]
)

# Columns of the older vintage, where numbers were delivered as text.
LEGACY_TRIP_SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.StringType()),
        T.StructField("trip_distance", T.StringType()),
        T.StructField("RatecodeID", T.StringType()),
        T.StructField("StoreAndFwdFlag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("PaymentType", T.StringType()),
        T.StructField("fare_amount", T.StringType()),
        T.StructField("TipAmount", T.StringType()),
        T.StructField("total_amount", T.StringType()),
        T.StructField("Airport_fee", T.StringType()),
        T.StructField("file_month", T.StringType()),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    """Location of source table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Any delivered source table, schema taken from its files."""
    return spark.read.parquet(table_path(source_dir, name))


def read_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """All delivered trip records of the current vintage, with the declared schema."""
    return spark.read.schema(TRIP_SOURCE_SCHEMA).parquet(table_path(source_dir, "trip_records"))


def read_trip_file(spark: SparkSession, source_dir: str, month: str) -> DataFrame:
    """One month's delivered trip file: the records whose ``file_month`` is ``month``.

    The predicate is pushed into the Parquet scan, so row groups of other months
    are skipped by their statistics.
    """
    return read_trip_records(spark, source_dir).where(F.col("file_month") == F.lit(month))


def read_legacy_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """All delivered records of the older text vintage, with the declared schema."""
    return spark.read.schema(LEGACY_TRIP_SOURCE_SCHEMA).parquet(
        table_path(source_dir, "legacy_trip_records")
    )


def file_months(trips: DataFrame) -> DataFrame:
    """Distinct ``file_month`` values of delivered records (a tiny result)."""
    return trips.select("file_month").distinct()
