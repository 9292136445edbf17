"""Cutting lineage by writing intermediate tables to the shared checkpoint folder.

A written table survives the loss of any executor, and jobs that reuse it
(several model fits, reports) read it instead of recomputing the history
rollups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskweave.session import work_folder


def write_table(df: DataFrame, name: str, files: int | None = None) -> str:
    """Write `df` as Parquet below the checkpoint root and return its path.

    The table is spread over `spark.sql.shuffle.partitions` files, which a cluster sizes for its data, and never fewer
    than it has cores (or over `files`). So the CPU-heavy work that reads it back (unpivoted statistics,
    Newton passes, Shapley values) uses every core even when the table is small.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    n = files or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df.repartition(n).write.mode("errorifexists").parquet(path)
    return path


def written(df: DataFrame, name: str, files: int | None = None) -> DataFrame:
    """`write_table`, and the table read back."""
    return df.sparkSession.read.parquet(write_table(df, name, files))
