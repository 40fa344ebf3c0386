"""The stateless bronze-to-silver step and its parts.

Each function is ``DataFrame -> DataFrame`` and works the same on a batch
DataFrame and on a streaming one, so the batch jobs, the continuous stream
and the nightly catch-up run share one code path.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import event_time, is_event_time_text, is_number, parse_number
from ledgerline.schemas import LANDING_FIELDS, RESCUED, SILVER_COLUMNS

BALANCES = ["newBalanceDest", "newBalanceOrig", "oldBalanceDest", "oldBalanceOrig"]


def has_keys() -> Column:
    """The project's one quality rule: a row needs a transaction id and a customer id.

    Empty or blank text counts as present; only null is missing.
    """
    return F.col("id").isNotNull() & F.col("customer_id").isNotNull()


def require_keys(df: DataFrame) -> DataFrame:
    """Keep rows that have both ``id`` and ``customer_id``; all columns unchanged."""
    return df.where(has_keys())


def parse_event_time(df: DataFrame, column: str = "event_time") -> DataFrame:
    """Replace the event-time text by its UTC instant (null when not in the exact form)."""
    return df.withColumn(column, event_time(column))


def balance_changes(df: DataFrame) -> DataFrame:
    """Add ``diffOrig`` and ``diffDest``: new balance minus old, null when either is not a number."""
    return df.withColumn(
        "diffOrig", parse_number("newBalanceOrig") - parse_number("oldBalanceOrig")
    ).withColumn("diffDest", parse_number("newBalanceDest") - parse_number("oldBalanceDest"))


def silver_cleanse(bronze: DataFrame) -> DataFrame:
    """The whole bronze-to-silver step: keys required, time typed, balance changes added.

    Rows with unreadable times or balances stay (with nulls); there is no
    deduplication. Output columns are the silver layout.
    """
    df = bronze
    if RESCUED not in df.columns:
        df = df.withColumn(RESCUED, F.lit(None).cast("string"))
    return (
        df.transform(require_keys)
        .transform(parse_event_time)
        .transform(balance_changes)
        .select(*SILVER_COLUMNS)
    )


def quality_checks() -> dict[str, Column]:
    """The problems that a landing row can have, in a fixed order, each with its test (true or false, never null)."""
    return {
        "missing_id": F.col("id").isNull(),
        "missing_customer": F.col("customer_id").isNull(),
        "bad_event_time": ~is_event_time_text("event_time") | event_time("event_time").isNull(),
        "bad_amount": ~is_number("amount"),
        "bad_balance": F.greatest(*[~is_number(b) for b in BALANCES]),
    }


def quality_problems() -> Column:
    """The list of problems of a landing row; empty when the row is clean."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in quality_checks().items()]))


def quarantine_bad_rows(landing: DataFrame) -> DataFrame:
    """Landing rows with at least one problem, with the problems found.

    Rows failing only the later checks (time, amount, balances) still reach
    silver; the quarantine is a report next to it, not a filter in front of it.
    Lists of problems are only made for rows that have one, as most rows are clean.
    """
    return landing.where(reduce(or_, quality_checks().values())).select(
        "source_file", "id", "customer_id", quality_problems().alias("reasons")
    )
