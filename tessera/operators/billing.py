"""Per-seat monthly billing, prorated by day.

A seat is a closed date interval [activated_on, deactivated_on] (an open end
means still active). Each month a seat is billed ``price * days / days_in_month``
(capped at one month) under every subscription of its customer; the month's
bill sums its seats and rounds once, half up, to whole cents.

Seats are expanded to the months they overlap with ``explode(sequence(...))``:
a map-side step bounded by the number of billed months, so no interval join
and no shuffle is needed until the per-customer aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.calendar import month_bounds, month_sequence, month_start


def seat_active_days(seats: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """One row per (seat, month) with at least one billable day.

    Columns: seat_id, customer_id, month, start_day, end_day, active_days,
    plus first_day, last_day, days_in_month, activated_on and deactivated_on
    for callers that need them. Seats without activated_on, or ending before
    they start, give no rows.
    """
    range_start = month_start(first_month)
    range_end = F.last_day(month_start(last_month))
    clipped_start = F.greatest(F.col("activated_on"), range_start)
    clipped_end = F.least(F.coalesce(F.col("deactivated_on"), range_end), range_end)
    expanded = (
        seats.filter(F.col("activated_on").isNotNull())
        .filter(clipped_start <= clipped_end)
        .select(
            F.col("id").alias("seat_id"), "customer_id", "activated_on", "deactivated_on",
            F.explode(month_sequence(clipped_start, clipped_end)).alias("m"),
        )
    )
    bounds = month_bounds(F.col("m"))
    with_bounds = expanded.select(
        "seat_id", "customer_id", "activated_on", "deactivated_on",
        *[bounds[k].alias(k) for k in ("month", "first_day", "last_day", "days_in_month")],
    )
    start_day = F.greatest(F.col("activated_on"), F.col("first_day"))
    end_day = F.least(F.coalesce(F.col("deactivated_on"), F.col("last_day")), F.col("last_day"))
    return with_bounds.select(
        "seat_id", "customer_id", "month",
        start_day.alias("start_day"), end_day.alias("end_day"),
        (F.datediff(end_day, start_day) + 1).alias("active_days"),
        "first_day", "last_day", "days_in_month", "activated_on", "deactivated_on",
    )


def seat_charges(subscriptions: DataFrame, active_days: DataFrame) -> DataFrame:
    """Unrounded charge of each active seat-month under each subscription of
    its customer: ``price * min(active_days / days_in_month, 1)``."""
    subs = subscriptions.select(
        F.col("id").alias("subscription_id"), "customer_id", "monthly_price_in_cents"
    )
    joined = active_days.join(subs, "customer_id")
    ratio = F.least(F.col("active_days") / F.col("days_in_month"), F.lit(1.0))
    return joined.select(
        "subscription_id", "seat_id", "month", "active_days", "days_in_month",
        (F.col("monthly_price_in_cents") * ratio).alias("charge_cents"),
    )


def rounded_amount(price: str, seat_days: str, days_in_month: str) -> Column:
    """``price * seat_days / days_in_month`` rounded half up to a whole cent,
    in exact integer arithmetic: ``(2*p*d + m) div (2*m)``."""
    return F.expr(
        f"(2 * CAST({price} AS BIGINT) * {seat_days} + {days_in_month}) div (2 * {days_in_month})"
    )


def monthly_charge(subscriptions: DataFrame, seats: DataFrame, first_month: str, last_month: str,
                   customers: DataFrame | None = None) -> DataFrame:
    """One bill per (subscription, month) for every month in the range.

    Seat days are summed per (customer, month) first, so the join with
    subscriptions sees one row per customer-month, not one per seat; a customer
    owning a large share of seats costs no more than any other. ``customers``
    (a ``customer_id`` column) limits the bills to those customers, for
    re-billing a few accounts.
    """
    if customers is not None:
        wanted = customers.select("customer_id").distinct()
        subscriptions = subscriptions.join(wanted, "customer_id", "left_semi")
        seats = seats.join(wanted, "customer_id", "left_semi")
    usage = (
        seat_active_days(seats, first_month, last_month)
        .groupBy("customer_id", "month")
        .agg(F.count(F.lit(1)).alias("active_seats"), F.sum("active_days").cast("long").alias("total_seat_days"))
    )
    sub_months = subscriptions.select(
        F.col("id").alias("subscription_id"), "customer_id", "monthly_price_in_cents",
        F.explode(month_sequence(month_start(first_month), month_start(last_month))).alias("m"),
    )
    bounds = month_bounds(F.col("m"))
    sub_months = sub_months.select(
        "subscription_id", "customer_id", "monthly_price_in_cents",
        bounds["month"].alias("month"), bounds["days_in_month"].alias("days_in_month"),
    )
    billed = sub_months.join(usage, ["customer_id", "month"], "left").select(
        "subscription_id", "customer_id", "month",
        F.coalesce("active_seats", F.lit(0)).cast("long").alias("active_seats"),
        F.coalesce("total_seat_days", F.lit(0)).cast("long").alias("total_seat_days"),
        "monthly_price_in_cents", "days_in_month",
    )
    return billed.select(
        "subscription_id", "customer_id", "month", "active_seats", "total_seat_days",
        rounded_amount("monthly_price_in_cents", "total_seat_days", "days_in_month").cast("long").alias("amount_cents"),
    )


def bill_corrections(owed: DataFrame, correct: DataFrame) -> DataFrame:
    """What to credit or charge so that the amounts ``owed`` so far become ``correct``.

    Both hold subscription_id, customer_id, month and amount_cents; ``owed`` may hold
    several amounts of one bill, which add up. Bills that are right give no row. A bill
    that only one side has counts as zero on the other.
    """
    bill = ["subscription_id", "customer_id", "month"]
    none = F.lit(0).cast("long")
    sides = owed.select(*bill, F.col("amount_cents").alias("issued_cents"), none.alias("correct_cents")).unionByName(
        correct.select(*bill, none.alias("issued_cents"), F.col("amount_cents").alias("correct_cents"))
    )
    sums = sides.groupBy(*bill).agg(*[F.sum(c).cast("long").alias(c) for c in ("issued_cents", "correct_cents")])
    return sums.filter(F.col("issued_cents") != F.col("correct_cents")).withColumn(
        "correction_cents", F.col("correct_cents") - F.col("issued_cents")
    )


def monthly_revenue(bills: DataFrame) -> DataFrame:
    """Roll bills up per month: bill count, billed count, paying customers,
    seat days and revenue (sum of already rounded bills)."""
    paying = F.col("amount_cents") > 0
    return bills.groupBy("month").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(paying).alias("billed"),
        F.count_distinct(F.when(paying, F.col("customer_id"))).alias("customers"),
        F.sum("total_seat_days").cast("long").alias("seat_days"),
        F.sum("amount_cents").cast("long").alias("revenue_cents"),
    )


def seat_churn(active_days: DataFrame) -> DataFrame:
    """Seat movements per (customer, month): active, started, ended, open at
    the month's end, active the full month."""
    def in_month(c: str):
        return (F.col(c) >= F.col("first_day")) & (F.col(c) <= F.col("last_day"))

    return active_days.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("active_seats"),
        F.count_if(in_month("activated_on")).alias("started"),
        F.count_if(F.coalesce(in_month("deactivated_on"), F.lit(False))).alias("ended"),
        F.count_if(F.col("end_day") == F.col("last_day")).alias("open_at_end"),
        F.count_if(F.col("active_days") == F.col("days_in_month")).alias("full_month"),
    )


def seat_problems(seats: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Seats that cannot be billed as recorded, with the first problem found:
    null_activation, ends_before_start or no_subscription."""
    customers = subscriptions.select("customer_id").distinct().withColumn("has_subscription", F.lit(True))
    checked = seats.select(
        F.col("id").alias("seat_id"), "customer_id", "activated_on", "deactivated_on"
    ).join(customers, "customer_id", "left")
    problem = (
        F.when(F.col("activated_on").isNull(), "null_activation")
        .when(F.col("deactivated_on") < F.col("activated_on"), "ends_before_start")
        .when(F.col("has_subscription").isNull(), "no_subscription")
    )
    return checked.select("seat_id", "customer_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def customer_invoices(bills: DataFrame) -> DataFrame:
    """One invoice line per (customer, month): subscriptions billed, seat days
    and the sum of the already rounded subscription bills."""
    return bills.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("total_seat_days").cast("long").alias("seat_days"),
        F.sum("amount_cents").cast("long").alias("amount_cents"),
    )
