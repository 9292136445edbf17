"""Sorting out history rows that no rollup should see: orphans, rows from after the application, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERDICTS = ("no_parent", "after_application", "repeated", "clean")


def judged_rows(rows: DataFrame, parents: DataFrame, key: str, offsets: list[str]) -> DataFrame:
    """Give every row the first verdict that applies.

    `no_parent`: `key` is null or not among `parents` (distinct ids in a column of that name). `after_application`: one of
    the `offsets` columns is above 0. `repeated`: a further copy of a row that is equal in every column. Otherwise `clean`.
    Returns the distinct rows with `verdict` and `copies`, the number of input rows that each stands for: equal rows are
    counted before they are shuffled, so a row that fills a third of the table costs no more than any other.
    """
    known = parents.select(F.col(key).alias("__parent"))
    late = F.lit(False)
    for column in offsets:
        late = late | F.coalesce(F.col(column) > 0, F.lit(False))
    counted = rows.groupBy(rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    fault = F.when(F.col("__parent").isNull(), "no_parent").when(late, "after_application")
    found = counted.join(known, F.col(key) == F.col("__parent"), "left").withColumn("__fault", fault)
    one, more = F.lit(1).cast("bigint"), F.col("copies") - 1
    parts = F.when(
        F.col("__fault").isNull(),
        F.array(F.struct(F.lit("clean").alias("verdict"), one.alias("n")), F.struct(F.lit("repeated").alias("verdict"), more.alias("n"))),
    ).otherwise(F.array(F.struct(F.col("__fault").alias("verdict"), F.col("copies").alias("n"))))
    split = found.select(*rows.columns, F.explode(parts).alias("__part")).where("__part.n > 0")
    return split.select(*rows.columns, F.col("__part.verdict").alias("verdict"), F.col("__part.n").alias("copies"))
