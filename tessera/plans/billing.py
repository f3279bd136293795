"""Billing jobs over the ``subscriptions`` and ``seats`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import billing
from tessera.session import scratch_path
from tessera.sources.store import VersionedStore
from tessera.sources.tables import load

# The billed months when a caller names none.
FIRST_MONTH = "2024-01"
LAST_MONTH = "2026-12"


def seat_active_days(spark: SparkSession, data_dir: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Billable days of every seat in every month."""
    days = billing.seat_active_days(load(spark, data_dir, "seats"), first_month, last_month)
    return days.select("seat_id", "customer_id", "month", "start_day", "end_day", "active_days")


def seat_charges(spark: SparkSession, data_dir: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Unrounded prorated charge per subscription, seat and month."""
    days = billing.seat_active_days(load(spark, data_dir, "seats"), first_month, last_month)
    return billing.seat_charges(load(spark, data_dir, "subscriptions"), days)


def monthly_charge(spark: SparkSession, data_dir: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Every subscription's bill for every month, rounded once to cents."""
    return billing.monthly_charge(
        load(spark, data_dir, "subscriptions"), load(spark, data_dir, "seats"), first_month, last_month
    )


def monthly_revenue(spark: SparkSession, data_dir: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Revenue roll-up per month over all bills."""
    return billing.monthly_revenue(monthly_charge(spark, data_dir, first_month, last_month))


def seat_churn_by_month(spark: SparkSession, data_dir: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Seats active, started, ended, open and full per customer and month."""
    days = billing.seat_active_days(load(spark, data_dir, "seats"), first_month, last_month)
    return billing.seat_churn(days)


def seat_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats that cannot be billed as recorded."""
    return billing.seat_problems(load(spark, data_dir, "seats"), load(spark, data_dir, "subscriptions"))


def run_monthly_billing(
    spark: SparkSession, data_dir: str, store_root: str,
    first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH,
) -> int:
    """Commit the bills, partitioned by month, and the seat problem report as
    one new version of the billing store; returns the version.

    Only the billed months are replaced, so rerunning a month replaces its
    bills and leaves other months alone. Earlier files are never removed.
    """
    bills = monthly_charge(spark, data_dir, first_month, last_month)
    return VersionedStore(spark, store_root).commit(
        replace={"seat_problems": seat_validation(spark, data_dir)},
        replace_partitions={"bills": (bills.hint("rebalance", "month"), "month")},
    )


def committed_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bills that the billing job commits, by month."""
    root = scratch_path(spark, "billing")
    run_monthly_billing(spark, data_dir, root)
    like = monthly_charge(spark, data_dir)
    return VersionedStore(spark, root).read("bills", schema=like.schema).select(like.columns)


def customer_monthly_invoice(spark: SparkSession, data_dir: str, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """Per customer and month: subscriptions, seat days and invoice total."""
    return billing.customer_invoices(monthly_charge(spark, data_dir, first_month, last_month))


def issue_bills(store: VersionedStore, subscriptions: DataFrame, seats: DataFrame,
                first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> int:
    """Issue the bills of those months that have none yet, from the seats known now.

    Issued bills are final: a later run leaves them as they are, whatever the seats
    say by then. Returns the store's newest version.
    """
    bills = billing.monthly_charge(subscriptions, seats, first_month, last_month)
    if store.has("issued"):
        issued = store.read("issued", schema=bills.schema).select("month").distinct()
        bills = bills.join(F.broadcast(issued), "month", "left_anti")  # one row a month
    bills = bills.checkpoint()
    if bills.isEmpty():
        return store.latest()
    return store.commit(replace_partitions={"issued": (bills.hint("rebalance", "month"), "month")})


def correct_bills(store: VersionedStore, subscriptions: DataFrame, seats: DataFrame,
                  first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> int:
    """Store the credits and further charges that make the issued bills agree with
    today's record of seats, beside the bills themselves.

    Earlier corrections count as issued, so a rerun adds nothing and a second late
    entry adds only what it changes. Months without issued bills are left to
    ``issue_bills``. Returns the store's newest version.
    """
    correct = billing.monthly_charge(subscriptions, seats, first_month, last_month)
    issued = store.read("issued", schema=correct.schema).filter(F.col("month").between(first_month, last_month))
    months = issued.select("month").distinct()
    owed = issued.select("subscription_id", "customer_id", "month", "amount_cents")
    if store.has("corrections"):
        earlier = store.read("corrections").filter(F.col("month").between(first_month, last_month))
        owed = owed.unionByName(
            earlier.select("subscription_id", "customer_id", "month", F.col("correction_cents").alias("amount_cents"))
        )
    due = correct.join(F.broadcast(months), "month", "left_semi")  # one row a month
    found = billing.bill_corrections(owed, due).checkpoint()
    if found.isEmpty() and store.has("corrections"):
        return store.latest()
    return store.commit(append={"corrections": found})
