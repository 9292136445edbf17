"""Reading the text tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import work_folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved(df: DataFrame, name: str, codec: str = "zstd") -> DataFrame:
    """Write `df` below the checkpoint folder and return the table read back.

    Later jobs read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`docs` without the rows that `judge` gives kept = false; it takes rows (doc_id, text) and returns (doc_id, kept).

    Rows that share a doc_id but not their text are judged apart: each goes to `judge` with an id made of both, above usual ids.
    Of rows with equal doc_id and text one stays at most. Rows without a doc_id stay. The lists of repeated and dropped ids are
    written first, so that Spark knows their size and can often send them to the texts instead of moving the texts.
    """
    repeated = docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("repeated_id")).count().where("count > 1")
    repeated = saved(repeated.select("repeated_id"), "repeated-ids")
    own_id = F.expr(f"shiftrightunsigned(xxhash64(doc_id, text), 2) | {1 << 62}L")
    rows = docs.join(repeated, F.col("doc_id") == F.col("repeated_id"), "left")
    rows = rows.withColumn("row_id", F.when(F.col("repeated_id").isNull(), F.col("doc_id")).otherwise(own_id))
    verdicts = judge(rows.select(F.col("row_id").alias("doc_id"), "text"))
    dropped = saved(verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")), "dropped-ids")
    left = rows.join(dropped, F.col("row_id") == F.col("dropped_id"), "left_anti")
    copies = left.where("repeated_id is not null").dropDuplicates(["doc_id", "text"])
    return left.where("repeated_id is null").unionByName(copies).select(docs.columns)
