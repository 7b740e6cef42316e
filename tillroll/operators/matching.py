"""Linking cancellations to the sales they reverse.

Both operators work per customer and product, in time order.  A wholesale
account that buys every product, every day, would make a plain window over
(customer, product) hold a large share of all lines in one task.  Lines are
therefore first reduced to distinct invoice times (at most one row per minute
per customer and product), and day-level summaries carry history across days,
so every window holds a number of rows bounded by the calendar, not by the
data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_sum

_CUST, _CODE, _TS = "customer_id", "stock_code", "invoice_date"

KEYED_COLUMNS = [_CUST, _CODE, _TS, "order_line_id", "quantity", "is_cancellation"]


def keyed_lines(stg: DataFrame) -> DataFrame:
    """Lines of identified customers with their key: all that both operators read.

    Staging rows carry the line key only after a window over all lines;
    materialise this projection once (``checkpoint``, or read it from the
    stored fact table) when both operators, or several branches, use it.
    """
    return stg.where(F.col(_CUST).isNotNull()).select(*KEYED_COLUMNS)


def match_cancellations(stg: DataFrame, window_days: int = 90) -> DataFrame:
    """For each identified customer's cancellation line, the latest earlier sale of the same product.

    The match is the sale of the same customer and product with the latest
    invoice time at or before the cancellation's and at most ``window_days``
    before it (ties: the greatest ``order_line_id``).  Returns
    ``cancel_order_line_id, sale_order_line_id, days_between`` (nulls when
    nothing matches).
    """
    lines = keyed_lines(stg)
    sales = lines.where(~F.col("is_cancellation"))
    cancels = lines.where(F.col("is_cancellation"))

    # One candidate per sale time: the greatest line key at that time.
    sale_times = sales.groupBy(_CUST, _CODE, _TS).agg(F.max("order_line_id").alias("sale_id"))
    cancel_times = cancels.select(_CUST, _CODE, _TS).distinct()
    sale = F.struct(F.col("sale_ts"), F.col("sale_id"))

    # Same day: at most one row per minute of one customer, product and day.
    same_day_rows = sale_times.select(
        _CUST, _CODE, _TS, F.lit(0).alias("kind"), F.col(_TS).alias("sale_ts"), "sale_id"
    ).unionByName(
        cancel_times.select(
            _CUST, _CODE, _TS, F.lit(1).alias("kind"),
            F.lit(None).cast("timestamp_ntz").alias("sale_ts"), F.lit(None).cast("string").alias("sale_id"),
        )
    )
    w_day = (
        Window.partitionBy(_CUST, _CODE, F.col(_TS).cast("date"))
        .orderBy(F.col(_TS), F.col("kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_day = (
        same_day_rows.withColumn("best", F.last(F.when(F.col("kind") == 0, sale), ignorenulls=True).over(w_day))
        .where(F.col("kind") == 1)
        .select(_CUST, _CODE, _TS, F.col("best").alias("same_day"))
    )

    # Earlier days: one summary row per customer, product and day.
    day_best = sale_times.groupBy(_CUST, _CODE, F.col(_TS).cast("date").alias("day")).agg(
        F.max(F.struct(F.col(_TS).alias("sale_ts"), F.col("sale_id"))).alias("best")
    )
    cancel_days = cancel_times.select(_CUST, _CODE, F.col(_TS).cast("date").alias("day")).distinct()
    day_rows = day_best.select(_CUST, _CODE, "day", F.lit(1).alias("kind"), "best").unionByName(
        cancel_days.select(
            _CUST, _CODE, "day", F.lit(0).alias("kind"),
            F.lit(None).cast(day_best.schema["best"].dataType).alias("best"),
        )
    )
    w_hist = (
        Window.partitionBy(_CUST, _CODE)
        .orderBy(F.col("day"), F.col("kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier = (
        day_rows.withColumn("prior", F.last("best", ignorenulls=True).over(w_hist))
        .where(F.col("kind") == 0)
        .select(_CUST, _CODE, "day", "prior")
    )

    per_time = (
        same_day.withColumn("day", F.col(_TS).cast("date"))
        .join(earlier, [_CUST, _CODE, "day"], "left")
        .withColumn("cand", F.coalesce("same_day", "prior"))
        .withColumn(
            "match",
            F.when(F.col("cand.sale_ts") >= F.col(_TS) - F.make_dt_interval(F.lit(window_days)), F.col("cand")),
        )
        .select(_CUST, _CODE, _TS, "match")
    )
    return cancels.join(per_time, [_CUST, _CODE, _TS], "left").select(
        F.col("order_line_id").alias("cancel_order_line_id"),
        F.col("match.sale_id").alias("sale_order_line_id"),
        F.datediff(F.col(_TS).cast("date"), F.col("match.sale_ts").cast("date")).cast("long").alias("days_between"),
    )


def allocate_cancellations_fifo(stg: DataFrame) -> DataFrame:
    """Allocate cancelled units to earlier purchases of the same customer and product, oldest first.

    Cancellations are taken in order of invoice time, then ``order_line_id``;
    each takes up to its units from the units still available on sales lines
    (positive quantity) at or before its time.  Returns
    ``order_line_id, cancelled_units, matched_units, unmatched_units``.

    With S the units supplied up to a cancellation's time and T the units
    asked up to and including it, the units matched so far are
    ``M = T + min(0, min over earlier-or-equal cancellations of (S - T))``,
    and each line's share is the increase of M.  S is a running sum over
    distinct sale and cancellation times; the running minimum runs over
    distinct cancellation times; only lines that share a time are ordered
    among themselves by key.
    """
    lines = keyed_lines(stg)
    supply = (
        lines.where(~F.col("is_cancellation") & (F.col("quantity") > 0))
        .groupBy(_CUST, _CODE, _TS)
        .agg(F.sum("quantity").alias("units"))
    )
    cancels = lines.where(F.col("is_cancellation")).select(
        "order_line_id", _CUST, _CODE, _TS,
        (-F.col("quantity")).alias("cancelled_units"),
        F.greatest(-F.col("quantity"), F.lit(0)).alias("asked"),
    )
    asked_at = cancels.groupBy(_CUST, _CODE, _TS).agg(F.sum("asked").alias("units"))

    timeline = supply.select(_CUST, _CODE, _TS, F.lit(0).alias("kind"), "units").unionByName(
        asked_at.select(_CUST, _CODE, _TS, F.lit(1).alias("kind"), "units")
    )
    w = Window.partitionBy(_CUST, _CODE).orderBy(F.col(_TS), F.col("kind"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    per_time = (
        timeline.withColumn("supplied", F.sum(F.when(F.col("kind") == 0, F.col("units")).otherwise(0)).over(running))
        .withColumn("asked_end", F.sum(F.when(F.col("kind") == 1, F.col("units")).otherwise(0)).over(running))
        .withColumn("slack", F.when(F.col("kind") == 1, F.col("supplied") - F.col("asked_end")))
        .withColumn("prior_min", F.min("slack").over(before))
        .where(F.col("kind") == 1)
        .select(
            _CUST, _CODE, _TS,
            F.col("supplied"),
            (F.col("asked_end") - F.col("units")).alias("asked_before"),
            F.least(F.lit(0), F.coalesce(F.col("prior_min"), F.lit(0))).alias("carry"),
        )
    )
    w_same = Window.partitionBy(_CUST, _CODE, _TS).orderBy("order_line_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordered = cancels.withColumn("asked_here", F.sum("asked").over(w_same))
    joined = ordered.join(per_time, [_CUST, _CODE, _TS])
    t_k = F.col("asked_before") + F.col("asked_here")
    m_k = F.least(t_k + F.col("carry"), F.col("supplied"))
    m_prev = F.least(t_k - F.col("asked") + F.col("carry"), F.col("supplied"))
    return joined.select(
        "order_line_id",
        F.col("cancelled_units").cast("long"),
        (m_k - m_prev).cast("long").alias("matched_units"),
        (F.col("cancelled_units") - (m_k - m_prev)).cast("long").alias("unmatched_units"),
    )


def returns_by_customer(lines: DataFrame, window_days: int = 90) -> DataFrame:
    """Per identified customer, what they bought and cancelled, and the share of cancelled units with an earlier sale.

    ``lines`` are keyed lines with their ``line_amount``.  A cancellation line
    counts as matched as a whole if ``match_cancellations`` finds a sale for it.
    ``matched_share`` is null for a customer without cancelled units.  Every
    side of the joins but the cancellation lines has one row per customer.
    """
    cancelled = F.col("is_cancellation")

    def total(amount, of):
        return F.coalesce(F.sum(F.when(of, amount)), F.lit(0))

    def amount_total(of):
        return F.coalesce(exact_sum(F.when(of, F.col("line_amount"))), F.lit(0)).cast("double")

    totals = lines.where(F.col(_CUST).isNotNull()).groupBy(_CUST).agg(
        total(F.col("quantity"), ~cancelled).cast("long").alias("units_bought"),
        amount_total(~cancelled).alias("amount_bought"),
        total(-F.col("quantity"), cancelled).cast("long").alias("units_cancelled"),
        (F.lit(0.0) - amount_total(cancelled)).alias("amount_cancelled"),
    )
    matched = match_cancellations(lines, window_days).where(F.col("sale_order_line_id").isNotNull())
    matched_units = (
        lines.where(cancelled)
        .join(matched.select(F.col("cancel_order_line_id").alias("order_line_id")), "order_line_id", "left_semi")
        .groupBy(_CUST)
        .agg((-F.sum("quantity")).alias("matched"))
    )
    share = F.coalesce(F.col("matched"), F.lit(0)) / F.nullif(F.col("units_cancelled"), F.lit(0))
    return totals.join(matched_units, _CUST, "left").select(*totals.columns, share.alias("matched_share"))
