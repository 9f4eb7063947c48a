"""Sales and collections trend reports.

Every report first aggregates its facts by month. Subsequent windows see one row per month, so
their size is bounded by the number of months, not by the receipts per project or booking.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from plinth.domain import AS_OF, LEDGER_START, Booking, Instalment
from plinth.functions.columns import is_distinct_from
from plinth.functions.dates import (
    fiscal_year,
    month_index,
    date_to_month_index,
    month_start,
)
from plinth.functions.money import (
    TOTAL,
    subtract_amount,
    percent,
    percent_of_positive,
    total,
)
from plinth.sources.snapshots import Source, open_tables


def _monthly_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("month")


def _running_total(measure: str, key: str) -> Column:
    window = _monthly_window(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(measure).over(window)


def _fill_missing_months(
    monthly: DataFrame, key: str, end_month: int | None = None
) -> DataFrame:
    """Zero-fill each key's missing months, up to ``end_month`` or else the key's last month."""
    last_month = F.col("month") if end_month is None else F.lit(end_month)
    fill_until = F.coalesce(F.lead("month").over(_monthly_window(key)) - 1, last_month)
    measures = [name for name in monthly.columns if name not in (key, "month")]
    is_original = F.col("filled") == F.col("month")
    return (
        monthly.withColumn("until", fill_until)
        .withColumn("filled", F.explode(F.sequence("month", "until")))
        .select(
            key,
            F.col("filled").alias("month"),
            *(
                F.when(is_original, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def _paid_per_booking(payments: DataFrame, month: Column) -> DataFrame:
    return payments.groupBy("booking_id", month.alias("month")).agg(
        F.sum("amount").alias("paid")
    )


def monthly_revenue(payments: DataFrame) -> DataFrame:
    """Aggregate revenue and receipt count by payment month. Also supports streaming input."""
    return payments.groupBy(F.trunc("payment_date", "month").alias("month")).agg(
        total("amount").alias("total_revenue"), F.count("*").alias("receipt_count")
    )


def revenue_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return total collections per calendar month, including tax and refunds."""
    revenue = monthly_revenue(open_tables(spark, source)["payments"])
    return revenue.select("month", "total_revenue").orderBy("month")


def booking_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and total value of non-cancelled bookings per month."""
    return (
        open_tables(spark, source)["bookings"]
        .filter(is_distinct_from("booking_status", Booking.CANCELLED))
        .groupBy(F.trunc("booking_date", "month").alias("month"))
        .agg(
            F.count("*").alias("booking_count"),
            total("booking_price").alias("booking_revenue"),
        )
    )


def revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly collections per project, with running totals and year-over-year growth."""
    monthly = (
        open_tables(spark, source)["payments"]
        .groupBy("project_id", month_index("payment_date").alias("month"))
        .agg(total("amount").alias("revenue"))
    )
    window = _monthly_window("project_id")
    yoy_growth = percent_of_positive(
        subtract_amount("revenue", "year_before"), "year_before"
    )
    return (
        _fill_missing_months(monthly, "project_id")
        .withColumns(
            {
                "running_revenue": _running_total("revenue", "project_id").cast(TOTAL),
                "revenue_3m": F.sum("revenue")
                .over(window.rowsBetween(-2, 0))
                .cast(TOTAL),
                "year_before": F.lag("revenue", 12).over(window),
            }
        )
        .withColumns({"month": month_start("month"), "yoy_percent": yoy_growth})
        .drop("year_before")
    )


def collection_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Compare amounts due and collected per project and month, including future months."""
    tables = open_tables(spark, source)
    demands = (
        tables["payment_schedules"]
        .filter(
            F.col("due_date").isNotNull()
            & is_distinct_from("status", Instalment.CANCELLED)
        )
        .select(
            "booking_id",
            F.col("due_date").alias("day"),
            F.col("due_amount").alias("demanded"),
        )
    )
    receipts = tables["payments"].select(
        "booking_id",
        F.col("payment_date").alias("day"),
        F.col("amount").alias("collected"),
    )
    active_bookings = tables["bookings"].filter(
        is_distinct_from("booking_status", Booking.CANCELLED)
    )
    sum_exprs = [total(name).alias(name) for name in ("demanded", "collected")]
    return (
        demands.unionByName(receipts, allowMissingColumns=True)
        .groupBy("booking_id", F.trunc("day", "month").alias("month"))
        .agg(*sum_exprs)
        .join(active_bookings.select("booking_id", "project_id"), "booking_id")
        .groupBy("project_id", "month")
        .agg(*sum_exprs)
        .withColumns(
            {
                f"all_{n}": _running_total(n, "project_id")
                for n in ("demanded", "collected")
            }
        )
        .select(
            "project_id",
            "month",
            "demanded",
            "collected",
            subtract_amount("all_demanded", "all_collected").alias("shortfall"),
            percent_of_positive("all_collected", "all_demanded").alias(
                "efficiency_percent"
            ),
        )
    )


def month_end_outstanding(
    spark: SparkSession, source: Source, as_of: date = AS_OF, since: date = LEDGER_START
) -> DataFrame:
    """Reconstruct each project's receivables and advances as of every past month end.

    A booking contributes a delta only in the months in which its balance changes. A running sum
    of the deltas gives every month-end balance without a row per booking and month.
    """
    tables = open_tables(spark, source)
    cutoff = as_of.replace(day=1)
    first_month = F.lit(date_to_month_index(since))

    def balance_measures(balance: Column) -> dict[str, Column]:
        return {
            "owing_count": (balance > 0).cast("long"),
            "outstanding": F.greatest(balance, F.lit(0)).cast(TOTAL),
            "advances": F.greatest(-balance, F.lit(0)).cast(TOTAL),
        }

    bookings = (
        tables["bookings"]
        .filter(
            (F.col("booking_date") < cutoff)
            & is_distinct_from("booking_status", Booking.CANCELLED)
        )
        .withColumn("opened", F.greatest(month_index("booking_date"), first_month))
    )
    monthly_payments = _paid_per_booking(
        tables["payments"].filter(F.col("payment_date") < cutoff),
        F.greatest(month_index("payment_date"), first_month),
    )
    after = balance_measures(F.col("balance"))
    before = balance_measures(F.col("balance") + F.col("paid"))
    payment_deltas = (
        monthly_payments.join(bookings, "booking_id")
        .withColumn(
            "balance",
            subtract_amount("booking_price", _running_total("paid", "booking_id")),
        )
        .withColumns({name: after[name] - before[name] for name in after})
        .withColumns(
            {"month": F.greatest("month", "opened"), "booking_count": F.lit(0)}
        )
    )
    opening_balances = bookings.withColumns(
        {"month": F.col("opened"), "booking_count": F.lit(1)}
        | balance_measures(F.col("booking_price"))
    )

    dtypes = dict(
        booking_count="long", owing_count="long", outstanding=TOTAL, advances=TOTAL
    )
    monthly_deltas = (
        payment_deltas.select("project_id", "month", *dtypes)
        .unionByName(opening_balances.select("project_id", "month", *dtypes))
        .groupBy("project_id", "month")
        .agg(*(F.sum(name).alias(name) for name in dtypes))
    )
    return _fill_missing_months(
        monthly_deltas, "project_id", date_to_month_index(cutoff) - 1
    ).select(
        "project_id",
        F.last_day(month_start("month")).alias("month_end"),
        *(
            _running_total(name, "project_id").cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        ),
    )


def cohort_collection_curve(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the cumulative share of booked value collected, by monthly cohort and age in months."""
    tables = open_tables(spark, source)
    cutoff = as_of.replace(day=1)
    bookings = (
        tables["bookings"]
        .filter((F.col("booking_price") > 0) & (F.col("booking_date") < cutoff))
        .select(
            "booking_id", "booking_price", month_index("booking_date").alias("cohort")
        )
    )
    payments = tables["payments"].filter(F.col("payment_date") < cutoff)
    receipts = (
        _paid_per_booking(payments, month_index("payment_date"))
        .join(bookings, "booking_id")
        .select("cohort", F.greatest("month", "cohort").alias("month"), "paid")
    )
    monthly = (
        bookings.select("cohort", F.col("cohort").alias("month"), "booking_price")
        .unionByName(receipts, allowMissingColumns=True)
        .groupBy("cohort", "month")
        .agg(
            F.count("booking_price").alias("bookings"),
            total("booking_price").alias("booked"),
            total("paid").alias("paid"),
        )
    )
    return (
        _fill_missing_months(monthly, "cohort", date_to_month_index(cutoff) - 1)
        .select(
            month_start("cohort").alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("age_months"),
            _running_total("bookings", "cohort").alias("booking_count"),
            _running_total("booked", "cohort").cast(TOTAL).alias("booked_value"),
            _running_total("paid", "cohort").cast(TOTAL).alias("collected"),
        )
        .withColumn("collected_percent", percent("collected", "booked_value"))
    )


def collections_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up collections and tax by fiscal year, project and payment type, with subtotals."""
    levels = ("fiscal_year", "project_id", "payment_type")
    amount_cols = ("basic_amount", "gst_amount", "amount")
    sum_exprs = [
        F.sum("receipt_count").alias("receipt_count"),
        *(total(n).alias(n) for n in amount_cols),
    ]
    depth = (
        len(levels) - sum(F.grouping(level).cast("int") for level in levels)
    ).alias("depth")
    payments = open_tables(spark, source)["payments"].withColumns(
        {"fiscal_year": fiscal_year("payment_date"), "receipt_count": F.lit(1)}
    )

    # Partial aggregation reduces the sums to a few rows before the shuffle. Only the distinct count
    # needs a row per booking, so compute it separately to avoid shuffling the amount columns.
    totals = (
        payments.groupBy(*levels).agg(*sum_exprs).rollup(*levels).agg(depth, *sum_exprs)
    )
    booking_counts = (
        payments.select(*levels, "booking_id")
        .distinct()
        .rollup(*levels)
        .agg(depth, F.count_distinct("booking_id").alias("booking_count"))
    )
    measures = ("receipt_count", "booking_count", *amount_cols)
    return (
        totals.unionByName(booking_counts, allowMissingColumns=True)
        .groupBy("depth", *levels)
        .agg(*(F.max(name).alias(name) for name in measures))
    )
