"""Exact duplicates, found by refining groups: same length, then same beginning, then same full hash.

Only narrow rows are grouped. The full hash is worked out where the text is read, since
moving texts to their groups would cost far more than hashing them; it travels
only for documents that still share length and beginning with another one. Groups are written before documents look
them up: Spark then knows their size and can split the many copies of one text between tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.storage import read_documents, saved, without_rows

PREFIX_CHARS = 64


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group `documents` (doc_id, text) whose texts are equal after lower-casing A-Z; null counts as empty.

    Returns for each row: doc_id, keep_id (the group's largest doc_id), group_size, kept (doc_id = keep_id) and
    text_sha256 of the lower-cased text. Rows that repeat a doc_id count as documents of their own in group_size,
    and all of them carry the same kept flag. A null doc_id is kept only in a group without any other.
    """
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    read = documents.select("doc_id", text.alias("text"))
    marks = saved(
        read.select(
            "doc_id",
            F.octet_length("text").alias("n_bytes"),
            F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix_hash"),
            F.unhex(F.sha2("text", 256)).alias("full_hash"),
        ),
        "text-marks",
    )
    groups = marks
    for level in (["n_bytes"], ["n_bytes", "prefix_hash"]):
        shared = groups.groupBy(level).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(level)
        groups = groups.join(saved(shared, "shared-marks"), level, "left_semi")
    keys = ["n_bytes", "prefix_hash", "full_hash"]
    groups = groups.groupBy(keys).agg(F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    keep_id = F.coalesce("last", "doc_id")
    return marks.join(saved(groups, "equal-texts"), keys, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("full_hash")).alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their group of equal texts and the one that stays."""
    return exact_duplicates(read_documents(spark, folder))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: one document of each group of equal texts."""
    return without_rows(docs, exact_duplicates)
