"""Exports with damaged lines, and types found from text."""

import re

from ordersmith.sources.exports import read_export, read_records
from ordersmith.sources.inference import column_types, with_types
from ordersmith.sources.raw import read_table

#: A made-up export: too many and too few fields, quotes, line breaks, an empty line and padding.
RECORDS = [
    'O1,C1,Pen,1.50,2024-01-01,done',
    'O2,C2,Pen,12,50,2024-01-01,done',
    'O3,C3,Ink,2.00,2024-01-02',
    'O4,C4,"Pen ""gold""\nwith case, black",3,2024-01-03, done ',
    '',
    'O5,C5,"two\n\nbreaks, and more",4,2024-01-04',
    ',,NA,,,',
    'O6,C6,"""",5,2024-01-05,done',
]
COLUMNS = ["order_id", "customer_id", "product", "amount", "order_date", "status"]


def write(folder, records, copies=1):
    for i in range(copies):
        with open(f"{folder}/{i}.csv", "w", newline="") as f:
            f.write("\n".join([",".join(COLUMNS), *records]) + "\n")
    return folder


def test_damaged_records_come_back_as_written(spark, scratch):
    orders, damaged = read_export(spark, write(scratch, RECORDS, copies=2), COLUMNS)
    assert sorted(map(tuple, damaged.collect())) == sorted([(RECORDS[1], 7), (RECORDS[2], 5), (RECORDS[4], 1), (RECORDS[5], 5)] * 2)
    want = [
        ("O1", "C1", "Pen", "1.50", "2024-01-01", "done"),
        ("O4", "C4", 'Pen "gold"\nwith case, black', "3", "2024-01-03", " done "),
        (None,) * 6,
        ("O6", "C6", '"', "5", "2024-01-05", "done"),
    ]
    assert sorted(map(tuple, orders.collect()), key=str) == sorted(want * 2, key=str)


def test_records_are_whole_however_files_are_cut(spark, scratch):
    records = [f'{i},"a\n{"b" * (i % 40)}\n""c"", {i}"' if i % 3 else f"{i},plain" for i in range(400)]
    path = write(scratch, records)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        found = read_records(spark, path)
        assert found.count() == len(records)
        assert sorted(r[0] for r in found.collect()) == sorted(records)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_lines_of_broken_records_are_moved(spark, scratch):
    spark.range(2000).selectExpr("concat(id, ',plain') as line").coalesce(1).write.mode("overwrite").text(scratch)
    plan = read_records(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    # Lines are not sorted by piece; only those of values with line breaks are, by file.
    assert "windowspecdefinition(file#" in plan and not re.search(r"windowspecdefinition\(file#\w+, piece#\w+, ", plan)
    assert read_records(spark, scratch, header=False).count() == 2000


def test_files_with_line_breaks_in_fields_are_read_in_pieces(spark, scratch):
    rows = [(str(i), f'a\n"{i}", b' if i % 3 else None, " padded ") for i in range(400)]
    spark.createDataFrame(rows, "id string, `two\nlines` string, `c``d` string").coalesce(1).write.mode("overwrite").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        text = read_table(spark, scratch, "csv", line_breaks=True)
        assert text.columns == ["id", "two\nlines", "c`d"]
        assert text.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, text.collect()), key=lambda r: int(r[0])) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_types_follow_from_all_values(spark):
    columns = {
        "whole": ["1", " -2 ", None, "9223372036854775807"],
        "too large": ["1", "9223372036854775808", "NA", "3"],
        "number": ["1", "2.5", "inf", ""],
        "truth": ["True", "false", "TRUE", None],
        "odd one": ["1", "2", "12,50", "nan"],
        "mixed": ["1", "true", "0", "false"],
        "empty": [None, "", "NA", "None"],
        "day": ["2024-01-01"] * 4,
    }
    text = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    types = column_types(text)
    assert {tuple(r) for r in types.collect()} == {
        ("whole", "BIGINT", 1, 0), ("too large", "DOUBLE", 1, 0), ("number", "DOUBLE", 1, 0), ("truth", "BOOLEAN", 1, 3),
        ("odd one", "STRING", 1, 1), ("mixed", "STRING", 0, 2), ("empty", "STRING", 4, 0), ("day", "STRING", 0, 4),
    }
    typed = with_types(text, types)
    assert [t for _, t in typed.dtypes] == ["bigint", "double", "double", "boolean", "string", "string", "string", "string"]
    assert tuple(typed.collect()[1])[:4] == (-2, float(2**63), 2.5, False)
    assert {r["column_type"] for r in column_types(text.limit(0)).collect()} == {"STRING"}
