"""Bursts of transactions in a stream, by each transaction's trailing hour.

New transactions are judged together with the stored ones near them: a
transaction only changes the count of those within the hour after it, so a
batch looks at the hours around its own transactions, customer by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import unix_hours
from ledgerline.operators.trailing import trailing_counts

ALERT = ["customer_id", "id", "event_time"]
HOUR_MICROS = 3_600_000_000


def near_in_time(batch: DataFrame, *stored: DataFrame) -> list[DataFrame]:
    """The rows of each stored table that a batch's event times can affect, or that count for those: an hour before the first to an hour after the last.

    The batch is read once for its times, whatever the number of tables.
    """
    first, last = batch.agg(F.min(F.unix_micros("event_time")), F.max(F.unix_micros("event_time"))).first()
    if first is None:
        return [table.where(F.lit(False)) for table in stored]
    span = F.timestamp_micros(F.lit(first - HOUR_MICROS)), F.timestamp_micros(F.lit(last + HOUR_MICROS))
    return [table.where(F.col("event_time").between(*span)) for table in stored]


def burst_alerts(batch: DataFrame, silver: DataFrame, raised: DataFrame, threshold: int) -> DataFrame:
    """(customer_id, id, event_time) of transactions whose trailing hour holds more than ``threshold`` now that ``batch`` is in ``silver``.

    The trailing hour includes the transaction itself, others at the same
    instant and repeated rows. Rows without an event time neither count nor
    alert. Transactions in ``raised`` don't alert again.
    """
    hour = unix_hours("event_time")
    touched = batch.where(F.col("event_time").isNotNull()).select("customer_id", hour.alias("_hour")).distinct()
    around = touched.select("customer_id", F.explode(F.sequence(F.col("_hour") - 1, F.col("_hour") + 1)).alias("_hour"))
    near, raised = near_in_time(batch, silver, raised)
    rows = near.select(*ALERT, hour.alias("_hour")).join(around, ["customer_id", "_hour"], "left_semi")
    over = trailing_counts(rows.select(*ALERT)).where(F.col("trailing_count") > F.lit(threshold)).select(*ALERT).distinct()
    return over.join(raised, ALERT, "left_anti")
