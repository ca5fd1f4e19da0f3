import datetime as dt

from pyspark.sql import functions as F

from helpers import raw_customers, raw_orders
from ordersmith.plans import cleaning


def by_id(df, key="customer_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_customer_row_is_kept_whole_and_its_fields_are_cleaned(spark):
    # Made-up register: one id re-registered in another region with a worse address.
    raw = raw_customers(
        spark,
        [
            ("K-77", "Oda Vik", "oda@shop.test", "East", "2021/11/30"),
            ("K-77", "\u2003Oda  Vik\t", " ODA@shop ", " west", "Dec 1, 2021"),
            ("k-77", None, "x@y.z", "N/A", "31/12/2020"),
        ],
    )
    out = by_id(cleaning.clean_customers(raw))
    assert out == {
        "K-77": {
            "customer_id": "K-77", "name": "Oda  Vik", "email": "oda@shop", "region": "west",
            "signup_date": dt.date(2021, 12, 1), "is_valid_email": False,
        },
        "k-77": {
            "customer_id": "k-77", "name": None, "email": "x@y.z", "region": "Unknown",
            "signup_date": dt.date(2020, 12, 31), "is_valid_email": True,
        },
    }


def test_customer_dedup_compares_time_of_day_and_nulls_lose(spark):
    raw = raw_customers(
        spark,
        [
            ("C1", "Early", None, "West", "2024-05-01 08:00:00"),
            ("C1", "Late", None, "West", "2024-05-01 17:30:00"),
            ("C2", "Old", None, "West", "28-Jan-2020"),
            ("C2", "New", None, "West", "2023-06-01"),
            ("C2", "Unparsed", None, "West", "TBD"),
            ("C3", "Only", None, "NA", None),
            ("C3", "Other", None, "East", None),
        ],
    )
    out = by_id(cleaning.clean_customers(raw))
    assert out["C1"]["name"] == "Late"
    assert out["C2"]["name"] == "New"
    assert out["C3"]["name"] == "Only"
    assert out["C3"]["signup_date"] is None
    assert out["C3"]["region"] == "Unknown"


def test_customer_dedup_is_the_same_under_any_partitioning(spark):
    rows = [(f"C{i % 7}", f"Name {i % 3}", f"user{i % 5}@example.com", ["North", "South"][i % 2], "2024-01-01") for i in range(60)]
    raw = raw_customers(spark, rows)
    a = sorted(map(tuple, cleaning.clean_customers(raw).collect()))
    b = sorted(map(tuple, cleaning.clean_customers(raw.repartition(9)).collect()))
    c = sorted(map(tuple, cleaning.clean_customers(raw.coalesce(1)).collect()))
    assert a == b == c


def test_latest_rows_keep_the_whole_raw_row(spark):
    raw = raw_customers(spark, [("C1", " Ann ", "A@X.COM", " North", "2024-01-02"), ("C1", "Ann", "a@x.com", "North", "2024-01-01")])
    row = cleaning.latest_customer_rows(raw).collect()[0]
    assert row["name"] == " Ann " and row["region"] == " North" and row["signup_date"] == "2024-01-02"


def test_order_cleaning_drops_only_keyless_rows_and_keeps_repeats(spark):
    raw = raw_orders(
        spark,
        [
            ("O1", "C1", "Lamp", "10.00", "2024-01-05", "done"),
            ("O1", "C1", "Lamp", "10.00", "2024-01-05", "done"),
            (None, "C2", "Lamp", "12.00", "05/01/2024", "complete"),
            ("O3", None, "Lamp", "14.00", "01-05-2024", "shipped"),
            (None, None, "Lamp", "99.00", "2024-01-05", "completed"),
        ],
    )
    clean = cleaning.clean_orders(raw)
    assert clean.count() == 4
    assert cleaning.keyless_orders(raw).count() == 1
    statuses = sorted(r["status"] for r in clean.collect())
    assert statuses == ["completed", "completed", "completed", "pending"]
    months = {r["order_year_month"] for r in clean.collect()}
    assert months == {"2024-01"}


def test_median_imputation_by_product(spark):
    raw = raw_orders(
        spark,
        [
            ("O1", "C1", "Lamp", "10.01", "2024-01-01", "completed"),
            ("O2", "C1", "Lamp", "10.02", "2024-01-01", "cancelled"),
            ("O3", "C1", "Lamp", None, None, "pending"),
            (None, None, "Lamp", "999", "2024-01-01", "completed"),
            ("O4", "C1", "Vase", "NaN", "2024-01-01", "completed"),
            ("O5", "C1", None, None, "2024-01-01", "completed"),
        ],
    )
    filled = {r["order_id"]: r.asDict() for r in cleaning.impute_order_amounts(cleaning.parsed_orders(raw)).collect()}
    assert abs(filled["O3"]["amount"] - 10.015) < 1e-12 and filled["O3"]["imputed"] is True
    assert filled["O4"]["amount"] is None and filled["O4"]["imputed"] is False
    assert filled["O5"]["amount"] is None
    assert filled["O1"]["imputed"] is False
    medians = {r["product"]: (r["median_amount"], r["amounts"]) for r in cleaning.product_median_amounts(cleaning.parsed_orders(raw)).collect()}
    assert medians["Vase"] == (None, 0)
    assert medians["Lamp"][1] == 2


def test_median_counts_repeats_and_averages_middle_values(spark):
    raw = raw_orders(spark, [(f"O{i}", "C1", "Lamp", a, "2024-01-01", "completed") for i, a in enumerate(["1", "1", "1", "5", None])])
    med = cleaning.product_median_amounts(cleaning.parsed_orders(raw)).collect()[0]
    assert med["median_amount"] == 1.0 and med["amounts"] == 4


def test_cleaning_is_idempotent_on_clean_text(spark):
    raw = raw_customers(spark, [("C1", " Ann  ", " ANN@X.COM ", " North ", "2024-01-02")])
    once = cleaning.clean_customers(raw)
    again = cleaning.clean_customers(
        once.select("customer_id", "name", "email", "region", F.date_format("signup_date", "yyyy-MM-dd").alias("signup_date"), F.lit(None).cast("timestamp_ntz").alias("received_at"))
    )
    assert once.collect() == again.collect()
