"""Read comma-separated exports whose lines may be damaged.

A reader with a fixed schema cuts or pads a record with too many or too few fields, so values are
lost or move to another column unseen. Here records are taken apart as text first: those with the right
number of fields become the table, all others are returned as they were written.

Large files are read in pieces. A quoted value may hold line breaks, so whether a line begins a record
depends on the quotes in all lines before it; they are counted by piece and then summed up over the pieces.
Lines are counted as they are read, so only those of values with line breaks are ever moved.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.functions.text import null_tokens_to_null

#: A comma and the field behind it: quoted parts, in which quotes are doubled, and plain text.
_FIELD = r',((?:"(?:[^"]++|"")*+"|[^,"]++)*+)'


def read_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``record_text`` of every record in the text files at ``path``, line breaks inside quotes included.

    With ``header`` the first record of each file is left out. Quotes are expected around values with
    quotes or line breaks only, and doubled inside."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"),
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add how many odd lines of its piece lie before each line, and whether it is the first one."""
        last, carried = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            file, piece, odd = (batch.column(c).to_numpy() for c in ("file", "piece", "odd"))
            first = np.append((file[0], piece[0]) != last, (file[1:] != file[:-1]) | (piece[1:] != piece[:-1]))
            before = np.cumsum(odd) - odd
            starts = np.append(-carried, before[first])
            within = before - starts[np.cumsum(first)]
            last, carried = (file[-1], piece[-1]), within[-1] + odd[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(within), pa.array(first)], [*batch.schema.names, "within", "first"])

    # A line with an odd number of quotes opens or closes a value with line breaks.
    lines = lines.withColumn("odd", (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).cast("long") % 2)
    pieces = lines.groupBy("file", "piece").agg(F.sum("odd").alias("odds"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("file", "piece", F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("earlier"))
    lines = lines.mapInArrow(counted, "line string, file long, piece long, place long, odd long, within long, first boolean")
    # There is one row for each piece of a file, which is a hundred megabytes or so.
    lines = lines.join(F.broadcast(pieces), ["file", "piece"]).withColumn("names", F.lit(header) & F.col("first") & (F.col("piece") == 0))
    inside = (F.col("within") + F.col("earlier")) % 2 == 1
    single = lines.where(~inside & (F.col("odd") == 0) & ~F.col("names")).select(F.col("line").alias("record_text"))
    # Only lines of values with line breaks are brought together.
    opened = Window.partitionBy("file").orderBy("piece", "place")
    split = lines.where(inside | (F.col("odd") == 1)).withColumn("record", F.sum((~inside).cast("int")).over(opened))
    parts = F.array_sort(F.collect_list(F.struct("piece", "place", "line")))["line"]
    joined = split.groupBy("file", "record").agg(F.array_join(parts, "\n").alias("record_text"), F.bool_or("names").alias("names"))
    return single.unionByName(joined.where(~F.col("names")).select("record_text"))


def fields_of(record: Column) -> Column:
    """The values of a record in order, quotes taken off; an empty field is null."""

    def value(field: Column) -> Column:
        plain = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), plain).when(field != "", field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), value)


def read_export(spark: SparkSession, path: str, columns: Sequence[str], header: bool = True) -> tuple[DataFrame, DataFrame]:
    """The records with one field for each of ``columns`` as a table of text with null tokens as null;
    and the damaged ones, as ``record_text`` and the number of their ``fields``."""
    records = read_records(spark, path, header).withColumn("values", fields_of(F.col("record_text")))
    whole = F.size("values") == len(columns)
    table = records.where(whole).select(*(null_tokens_to_null(F.col("values")[i]).alias(c) for i, c in enumerate(columns)))
    return table, records.where(~whole).select("record_text", F.size("values").alias("fields"))
