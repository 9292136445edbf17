"""From raw documents to packed training sequences.

Each stage takes all that the one before has left, and its result is written before the next one reads it. So a
lost executor or a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.llm.exact_duplicates import without_exact_duplicates
from riskweave.llm.mixing import mixed
from riskweave.llm.near_duplicates import without_near_duplicates
from riskweave.llm.packing import packed
from riskweave.llm.quality import good_documents
from riskweave.llm.storage import read_documents, saved

STAGES = [
    ("quality classifier", good_documents),
    ("exact deduplication", without_exact_duplicates),
    ("near deduplication", without_near_duplicates),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below `sf_dir`; returns the pieces with their place in the training sequences."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
