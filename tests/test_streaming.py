import datetime as dt

from helpers import products
from ordersmith.plans import cleaning, enrich, reports
from ordersmith.sources.raw import CUSTOMER_SCHEMA, ORDER_SCHEMA, bind_columns
from ordersmith.streaming import counts, intake, revenue, upsert
from ordersmith.streaming.sources import read_customer_stream, read_order_stream

T = dt.datetime(2024, 1, 1)

ORDER_BATCHES = [
    [
        ("O1", "C1", "Lamp", "10", "2024-01-05", "done", T),
        ("O2", "C1", "Lamp", None, "2024-01-06", "completed", T),
        (None, None, "Lamp", "5", "2024-01-06", "completed", T),
    ],
    [
        ("O3", "C2", "Vase", "7", "2024-02-01", " Complete ", T + dt.timedelta(days=30)),
        ("O1", "C1", "Lamp", "10", "2024-01-05", "done", T + dt.timedelta(days=31)),
    ],
    [
        ("O4", "C2", "Lamp", "30", "2023-06-01", "completed", T + dt.timedelta(days=300)),
        ("O5", "C3", "Vase", "oops", "2024-02-02", "refunded", T + dt.timedelta(days=301)),
    ],
]


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def all_orders(spark):
    rows = [r for batch in ORDER_BATCHES for r in batch]
    return bind_columns(spark.createDataFrame(rows, ORDER_SCHEMA), ORDER_SCHEMA, "raw_orders")


def test_order_intake_resumes_without_loss_or_duplicates(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, ORDER_BATCHES[0], ORDER_SCHEMA, f"{landing}/a")
    intake.run_order_intake(spark, read_order_stream(spark, landing), out)
    first = intake.intake_orders(spark, out).count()
    land(spark, ORDER_BATCHES[1], ORDER_SCHEMA, f"{landing}/b")
    land(spark, ORDER_BATCHES[2], ORDER_SCHEMA, f"{landing}/c")
    intake.run_order_intake(spark, read_order_stream(spark, landing), out)
    intake.run_order_intake(spark, read_order_stream(spark, landing), out)  # nothing new: no change
    got = sorted(map(tuple, intake.intake_orders(spark, out).collect()), key=str)
    want = sorted(map(tuple, cleaning.clean_orders_without_imputation(all_orders(spark)).collect()), key=str)
    assert first == 2 and got == want
    assert intake.intake_quarantine(spark, out).count() == 1


def test_running_status_counts_and_revenue_equal_the_batch(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    catalog = products(spark, [("P1", "Lamp", "Home", 1.0), ("P2", "Vase", "Home", 1.0), ("P3", "Vase", "Decor", 1.0)])
    for i, batch in enumerate(ORDER_BATCHES):
        land(spark, batch, ORDER_SCHEMA, f"{landing}/{i}")
        counts.run_status_counts(spark, read_order_stream(spark, landing), out)
        revenue.run_revenue_state(spark, read_order_stream(spark, landing), out)
    batch_orders = cleaning.clean_orders(all_orders(spark))
    want_counts = sorted(map(tuple, reports.status_counts(batch_orders).collect()))
    assert sorted(map(tuple, counts.status_counts(spark, out).collect())) == want_counts
    customers = cleaning.clean_customers(
        bind_columns(spark.createDataFrame([("C1", "A", None, "North", "2020-01-01", T)], CUSTOMER_SCHEMA), CUSTOMER_SCHEMA, "c")
    )
    want_rev = [tuple(r) for r in reports.monthly_revenue(enrich.enriched_orders(batch_orders, customers, catalog)).collect()]
    got_rev = [tuple(r) for r in revenue.monthly_revenue(spark, out, catalog).collect()]
    assert got_rev == want_rev
    # The late 2023 order moved the Lamp median, which fills O2's amount in January.
    assert dict(got_rev)["2024-01"] == 10 + 20


def test_customer_upsert_is_order_free_and_idempotent(spark, scratch):
    # Invented customer rows, made up for this test.
    rows = [
        ("C1", "Ann", "ann@x.com", "North", "2024-01-02", T),
        ("C1", " Ann B ", "ANN@X.COM", " West ", "2024-03-01", T),
        ("C2", "Bob", None, None, "TBD", T),
        ("C2", "Bo", "bo@x.com", "South", "2022-01-01", T),
        ("C1", "Old", "old@x.com", "East", "01/02/2020", T),
    ]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(spark, rows[3:], CUSTOMER_SCHEMA, f"{landing}/a")
    upsert.run_customer_upsert(spark, read_customer_stream(spark, landing), out)
    land(spark, rows[:3], CUSTOMER_SCHEMA, f"{landing}/b")
    land(spark, rows[:3], CUSTOMER_SCHEMA, f"{landing}/c")  # the same batch again
    upsert.run_customer_upsert(spark, read_customer_stream(spark, landing), out)
    got = sorted(map(tuple, upsert.clean_customer_table(spark, out).collect()))
    raw = bind_columns(spark.createDataFrame(rows, CUSTOMER_SCHEMA), CUSTOMER_SCHEMA, "c")
    want = sorted(map(tuple, cleaning.clean_customers(raw).collect()))
    assert got == want
    assert dict((r[0], r[3]) for r in got) == {"C1": "West", "C2": "South"}
