"""Table layouts of the pipeline."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 15 fields of a landing CSV file, in the standard header order.
LANDING_FIELDS = [
    "amount",
    "countryDest",
    "countryOrig",
    "customer_id",
    "id",
    "isUnauthorizedOverdraft",
    "nameDest",
    "nameOrig",
    "newBalanceDest",
    "newBalanceOrig",
    "oldBalanceDest",
    "oldBalanceOrig",
    "step",
    "type",
    "event_time",
]

STANDARD_HEADER = ",".join(LANDING_FIELDS)

RESCUED = "_rescued_data"

# Text fields that silver copies unchanged from bronze (all but event_time).
SILVER_TEXT_FIELDS = [f for f in LANDING_FIELDS if f != "event_time"]

LANDING_CSV_SCHEMA = StructType([StructField(f, StringType()) for f in LANDING_FIELDS])

BRONZE_SCHEMA = StructType(
    [StructField(f, StringType()) for f in LANDING_FIELDS]
    + [StructField(RESCUED, StringType()), StructField("source_file", StringType())]
)

SILVER_SCHEMA = StructType(
    [StructField(f, StringType()) for f in SILVER_TEXT_FIELDS]
    + [
        StructField("event_time", TimestampType()),
        StructField(RESCUED, StringType()),
        StructField("diffOrig", DoubleType()),
        StructField("diffDest", DoubleType()),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

GOLD_LIVE_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("event_hour", StringType()),
        StructField("no_of_txn", LongType()),
    ]
)

GOLD_WINDOW_SCHEMA = StructType(
    [
        StructField("start_time", TimestampType()),
        StructField("customer_id", StringType()),
        StructField("no_of_txn", LongType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("id", StringType()),
        StructField("customer_id", StringType()),
        StructField("reasons", ArrayType(StringType())),
    ]
)

ALERT_SCHEMA = StructType(
    [StructField("customer_id", StringType()), StructField("event_hour", StringType())]
)

BURST_ALERT_SCHEMA = StructType(
    [StructField("customer_id", StringType()), StructField("id", StringType()), StructField("event_time", TimestampType())]
)

TRACKER_COLUMNS = [
    "ingestion_file",
    "primary_bronze_version",
    "primary_gold_version",
    "primary_silver_version",
    "secondary_bronze_version",
    "secondary_gold_version",
    "secondary_silver_version",
]

TRACKER_SCHEMA = StructType(
    [StructField("ingestion_file", StringType())]
    + [StructField(c, LongType()) for c in TRACKER_COLUMNS[1:]]
)

SOURCE_RECORD_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("amount", DoubleType()),
        StructField("countryDest", StringType()),
        StructField("countryOrig", StringType()),
        StructField("customer_id", StringType()),
        StructField("isUnauthorizedOverdraft", LongType()),
        StructField("nameDest", StringType()),
        StructField("nameOrig", StringType()),
        StructField("newBalanceDest", DoubleType()),
        StructField("newBalanceOrig", DoubleType()),
        StructField("oldBalanceDest", DoubleType()),
        StructField("oldBalanceOrig", DoubleType()),
        StructField("step", LongType()),
        StructField("type", StringType()),
    ]
)


def with_version(schema: StructType) -> StructType:
    """The schema of a versioned table: the rows plus the ``version`` partition column."""
    return StructType(schema.fields + [StructField("version", LongType())])
