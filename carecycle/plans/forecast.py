"""How much cash the open receivables will bring, learned from how earlier ones were paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecycle.functions.columns import as_date
from carecycle.plans import entities as E
from carecycle.session import new_run_dir
from carecycle.sources.storage import TableStore

DEFAULT_AS_OF = "2024-06-30"
MONTHS_AHEAD = 6
#: Lines older than this many months are taken together.
OLDEST = 24


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def monthly_cells(lines: DataFrame, as_of) -> DataFrame:
    """Billed and paid amounts per hospital, month of service and month of payment as known on ``as_of``.

    Lines still unpaid then have no month of payment and no paid amount, whatever is known about them now.
    """
    as_of = F.lit(as_date(as_of))
    known = (F.col("PaidAmount") > 0) & (F.col("PaidDate") <= as_of)
    return (lines.where((F.col("ServiceDate") <= as_of) & (F.col("Amount") > 0))
            .groupBy("datasource", month_number(F.col("ServiceDate")).alias("served"),
                     F.when(known, month_number(F.col("PaidDate"))).alias("paid"))
            .agg(F.sum(F.col("Amount").cast("double")).alias("billed"),
                 F.sum(F.when(known, F.col("PaidAmount").cast("double")).otherwise(0.0)).alias("received")))


def learn_payment_shares(cells: DataFrame, now: Column) -> DataFrame:
    """The share of an open amount that is paid one, two... months on, by hospital and age in months.

    Every past month end counts as a day on which the lines unpaid by then were open. Lines never paid stay
    in the amount that was open, so the shares allow for them. Only months that are over by ``now`` count.
    """
    open_then = cells.withColumn("age", F.explode(F.sequence(F.lit(0), now - F.col("served")))).where(
        F.col("paid").isNull() | (F.col("paid") > F.col("served") + F.col("age")))
    ahead = open_then.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD)))).where(
        F.col("served") + F.col("age") + F.col("ahead") <= now)
    came = F.coalesce(F.col("paid") == F.col("served") + F.col("age") + F.col("ahead"), F.lit(False))
    return (ahead.groupBy("datasource", F.least("age", F.lit(OLDEST)).alias("age"), "ahead")
            .agg((F.sum(F.when(came, F.col("received")).otherwise(0.0)) / F.sum("billed")).alias("share")))


def cash_receipts_forecast(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                           store: TableStore | None = None) -> DataFrame:
    """Expected receipts from the lines open on ``as_of`` (a month's last day) in each of the next six months.

    The payment shares that the forecast rests on are kept in ``models/payment_shares``.
    """
    store = store or TableStore(spark, new_run_dir(spark, "cash_receipts_forecast"))
    day = as_date(as_of)
    now = F.lit(day.year * 12 + day.month - 1)
    cells = store.publish(monthly_cells(E.fact_rows(spark, root, "PaidAmount"), as_of), "models", "monthly_payments")
    shares = store.publish(learn_payment_shares(cells, now), "models", "payment_shares")
    still_open = (cells.where(F.col("paid").isNull())
                  .groupBy("datasource", F.least(now - F.col("served"), F.lit(OLDEST)).alias("age"))
                  .agg(F.sum("billed").alias("billed"))
                  .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD)))))
    expected = F.coalesce(F.sum(F.col("billed") * F.col("share")), F.lit(0.0))
    return (still_open.join(shares, ["datasource", "age", "ahead"], "left")
            .groupBy("datasource", F.trunc(F.add_months(F.lit(day), F.col("ahead")), "month").alias("month"))
            .agg(expected.alias("expected_amount")))
