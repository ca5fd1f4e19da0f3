import json
from ordersmith.sources.raw import EmptyInputError, MissingColumnError, read_checked_products, read_raw_orders, read_table
from ordersmith.sources.sinks import  write_partitioned

import pytest


def test_partitioned_write_keeps_the_null_partition(spark, scratch):
    df = spark.createDataFrame([("O1", "2024-01"), ("O2", None), ("O3", "2024-01")], "order_id string, order_year_month string")
    write_partitioned(df, f"{scratch}/t", ["order_year_month"])
    back = spark.read.parquet(f"{scratch}/t")
    counts = {r[0]: r[1] for r in back.groupBy("order_year_month").count().collect()}
    assert counts == {"2024-01": 2, None: 1}
    only = spark.read.parquet(f"{scratch}/t/order_year_month=2024-01")
    assert sorted(r[0] for r in only.collect()) == ["O1", "O3"]


def test_large_partitions_are_dealt_over_files(spark, scratch):
    df = spark.range(5300).selectExpr("id", "case when id < 5000 then 'hot' when id < 5299 then 'small' end as month")
    write_partitioned(df, f"{scratch}/t", ["month"], rows_per_file=500)
    back = spark.read.parquet(f"{scratch}/t").select("id", "month", "_metadata.file_name")
    assert sorted((r["id"], r["month"]) for r in back.collect()) == [(r["id"], r["month"]) for r in df.collect()]
    files = {(r["month"], r["file_name"]): r["count"] for r in back.groupBy("month", "file_name").count().collect()}
    assert max(files.values()) <= 1000
    assert sum(month == "hot" for month, _ in files) >= 5 and sum(month == "small" for month, _ in files) == 1


def test_readers_bind_by_name_and_fail_on_missing_columns(spark, scratch):
    with open(f"{scratch}/orders.csv", "w", encoding="utf-8") as f:
        f.write("status,order_date,extra,amount,product,customer_id,order_id,received_at\n")
        f.write("done,2024-01-01,x,NA, Lamp ,C1,O1,2024-01-02 00:00:00\n")
    row = read_raw_orders(spark, f"{scratch}/orders.csv", "csv").collect()[0]
    assert row["order_id"] == "O1" and row["amount"] is None and row["product"] == " Lamp "
    with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as f:
        f.write("order_id,amount\nO1,1\n")
    with pytest.raises(MissingColumnError):
        read_raw_orders(spark, f"{scratch}/bad.csv", "csv")


def test_checked_products_fail_when_missing_or_empty(spark, scratch):
    with pytest.raises(Exception, match="nope"):
        read_checked_products(spark, f"{scratch}/nope.csv", "csv")
    with open(f"{scratch}/empty.csv", "w", encoding="utf-8") as f:
        f.write("product_id,product_name,category,unit_price\n")
    with pytest.raises(EmptyInputError):
        read_checked_products(spark, f"{scratch}/empty.csv", "csv")
