import datetime as dt

import pytest
from pyspark.sql import types as T

from tessera.functions.calendar import billing_periods
from tessera.operators import billing
from tessera.plans import billing as jobs
from tessera.sources.store import VersionedStore
from tests.compare import assert_same, duck

D = dt.date


def seats_df(spark, rows):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("customer_id", T.LongType()), T.StructField("activated_on", T.DateType()),
        T.StructField("deactivated_on", T.DateType()),
    ])
    return spark.createDataFrame(rows, schema)


def subs_df(spark, rows):
    return spark.createDataFrame(rows, "id long, customer_id long, monthly_price_in_cents long")


def bill(spark, month, price, seats):
    # Subscriptions and seats made up for the test.
    subs = subs_df(spark, [(763, 1, price)])
    rows = [(i, f"Employee #{i}", 1, a, b) for i, (a, b) in enumerate(seats, start=1)]
    out = billing.monthly_charge(subs, seats_df(spark, rows), month, month).collect()
    assert len(out) == 1
    return out[0]["amount_cents"]


def test_billing_periods(spark):
    rows = billing_periods(spark, "2022-02", "2022-04").collect()
    assert [r.month for r in rows] == ["2022-02", "2022-03", "2022-04"]
    assert rows[1].first_day == D(2022, 3, 1) and rows[1].last_day == D(2022, 3, 31)
    assert rows[1].next_day == D(2022, 4, 1) and rows[0].days_in_month == 28


@pytest.mark.parametrize(
    "month,price,seats,cents",
    [
        ("2022-04", 359, [(D(2021, 11, 4), D(2022, 4, 10)), (D(2021, 12, 4), None)], 479),
        ("2022-04", 100, [(D(2022, 4, 5), D(2022, 4, 5))] * 3, 10),
        ("2022-04", 15, [(D(2022, 4, 5), D(2022, 4, 5))], 1),
        ("2024-02", 2900, [(D(2024, 2, 29), None)], 100),
        ("2022-04", 359, [], 0),
        ("2022-04", 359, [(D(2022, 5, 1), None), (D(2022, 1, 1), D(2022, 3, 31))], 0),
    ],
)
def test_monthly_charge_golden(spark, month, price, seats, cents):
    assert bill(spark, month, price, seats) == cents


def test_splitting_a_seat_keeps_the_bill(spark):
    whole = bill(spark, "2022-04", 359, [(D(2022, 4, 3), D(2022, 4, 20))])
    split = bill(spark, "2022-04", 359, [(D(2022, 4, 3), D(2022, 4, 9)), (D(2022, 4, 10), D(2022, 4, 20))])
    assert whole == split


def test_seat_validation_cases(spark):
    seats = seats_df(spark, [
        (1, "a", 1, None, None),
        (2, "b", 1, D(2024, 3, 2), D(2024, 3, 1)),
        (3, "c", 2, D(2024, 3, 2), None),
        (4, "d", 1, D(2024, 3, 2), D(2024, 3, 2)),
    ])
    subs = subs_df(spark, [(1, 1, 100)])
    got = {r.seat_id: r.problem for r in billing.seat_problems(seats, subs).collect()}
    assert got == {1: "null_activation", 2: "ends_before_start", 3: "no_subscription"}


def test_run_monthly_billing_replaces_month(spark, sf001, tmp_out):
    from tessera.sources.store import VersionedStore

    root = f"{tmp_out}/billing"
    jobs.run_monthly_billing(spark, sf001, root, "2024-01", "2024-02")
    store = VersionedStore(spark, root)
    first = sorted(map(tuple, store.read("bills").select("subscription_id", "month", "amount_cents").collect()))
    jobs.run_monthly_billing(spark, sf001, root, "2024-02", "2024-03")
    again = sorted(map(tuple, store.read("bills").select("subscription_id", "month", "amount_cents").collect()))
    assert [r for r in again if r[1] != "2024-03"] == first
    assert {r[1] for r in again} == {"2024-01", "2024-02", "2024-03"}
    assert store.read("seat_problems").count() == jobs.seat_validation(spark, sf001).count()


def test_billing_limited_to_given_customers(spark, sf001):
    subs = spark.read.parquet(f"{sf001}/subscriptions.parquet")
    seats = spark.read.parquet(f"{sf001}/seats.parquet")
    some = subs.select("customer_id").distinct().orderBy("customer_id").limit(5)
    part = billing.monthly_charge(subs, seats, "2024-01", "2024-06", customers=some)
    whole = billing.monthly_charge(subs, seats, "2024-01", "2024-06").join(some, "customer_id", "left_semi")
    assert sorted(map(tuple, part.collect())) == sorted(map(tuple, whole.select(*part.columns).collect()))


def test_corrections_settle_late_seats_once(spark, tmp_out):
    store = VersionedStore(spark, f"{tmp_out}/bills")
    subs = subs_df(spark, [(1, 1, 3100), (2, 1, 310), (3, 2, 3100)])
    early = [(1, "a", 1, D(2024, 1, 1), None), (2, "b", 2, D(2024, 1, 1), None)]
    jobs.issue_bills(store, subs, seats_df(spark, early), "2024-01", "2024-02")
    issued = sorted(store.read("issued").collect())

    ended = [(1, "a", 1, D(2024, 1, 1), D(2024, 1, 10)), early[1]]

    def correct(rows):
        version = jobs.correct_bills(store, subs, seats_df(spark, rows), "2024-01", "2024-03")
        found = store.read("corrections").collect()
        return version, sorted((r.subscription_id, r.month, r.issued_cents, r.correct_cents, r.correction_cents) for r in found)

    first = [(1, "2024-01", 3100, 1000, -2100), (1, "2024-02", 3100, 0, -3100), (2, "2024-01", 310, 100, -210), (2, "2024-02", 310, 0, -310)]
    version, found = correct(ended)
    assert found == first
    assert correct(ended) == (version, first)
    late = [*ended, (3, "c", 2, D(2024, 2, 29), None)]
    assert correct(late)[1] == sorted([*first, (3, "2024-02", 3100, 3207, 107)])
    assert jobs.issue_bills(store, subs, seats_df(spark, late), "2024-01", "2024-02") == store.latest()
    assert sorted(store.read("issued").collect()) == issued
    jobs.issue_bills(store, subs, seats_df(spark, late), "2024-01", "2024-03")
    assert store.read("issued").count() == 9 and correct(late)[1] == sorted([*first, (3, "2024-02", 3100, 3207, 107)])
