"""The main text of web pages, found by boosted trees over the blocks of each page.

The trees give each block the chance that it holds main text, from its density, its own and surrounding names, depth
and siblings. All blocks of a page are then decided together: the most likely choice in which a block that is kept
has kept ancestors, and nothing is kept below a block that is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.page_layouts import training_page
from riskweave.llm.page_nodes import PageNodes
from riskweave.llm.storage import saved
from riskweave.operators.models import FEATURES as VECTOR
from riskweave.operators.models import BoostedModel, fit_gbt, staged_log_odds
from riskweave.session import work_folder

TRAINING_PAGES = 600
TREES = 20
#: Nodes that are read and decided at once; a larger page is decided alone.
NODES = 20_000


def training_nodes(spark: SparkSession, pages: int = TRAINING_PAGES, first: int = 0) -> DataFrame:
    """Blocks (features, main) of `pages` made-up pages of known main text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = PageNodes()
            for seed in batch.column("id").to_pylist():
                nodes.read(seed, training_page(seed))
            if len(nodes):
                features, main = nodes.features()
                known = main >= 0
                yield pa.RecordBatch.from_arrays([pa.array(features[known].tolist()), pa.array(main[known], pa.int32())], ["x", "main"])

    rows = spark.range(first, first + pages, 1, 4).mapInArrow(read, "x array<double>, main int")
    return rows.select(array_to_vector("x").alias(VECTOR), "main", F.lit(1.0).alias("weight"))


def fit_main_text(spark: SparkSession, pages: int = TRAINING_PAGES) -> BoostedModel:
    """Learn from `pages` made-up pages. The pages are always the same ones, so the model is too."""
    nodes = saved(training_nodes(spark, pages), "page-blocks")
    folder = work_folder(spark, "main-text-model")
    trees, weights = fit_gbt(nodes, folder, TREES, 0.3, 5, 0.5, label="main", weight="weight")
    return BoostedModel(trees, weights, len(trees), len(nodes.first()[VECTOR]))


def kept_nodes(nodes: PageNodes, log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which each one that is kept has a kept parent."""
    keep = -np.logaddexp(0, -log_odds)
    below = np.concatenate([[0], np.cumsum(-np.logaddexp(0, log_odds))])
    drop = below[nodes.end] - below[:-1]
    gain = (keep - drop).tolist()  # what keeping a node adds to dropping all that is below it
    own_drop = drop.tolist()
    for i in range(len(nodes) - 1, -1, -1):
        parent = nodes.parent[i]
        if parent >= 0:
            gain[parent] += own_drop[i] + max(gain[i], 0.0)
    kept = np.zeros(len(nodes), bool)
    for i, parent in enumerate(nodes.parent):
        kept[i] = gain[i] > 0 and (parent < 0 or kept[parent])
    return kept


def main_text(pages: DataFrame, model: BoostedModel) -> DataFrame:
    """The main text of `pages` (page_id, url, html; more columns are ignored), one row for each row.

    Returns page_id, url, text and n_chars (its code points). Character references are decoded; white space inside a block is one
    space; blocks follow in page order, each on its own line. A page that is null, empty or has no main text has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model.arrays())

    def texts(nodes: PageNodes, first: int, stop: int) -> list[str]:
        features, main = nodes.features()
        log_odds = np.concatenate([staged_log_odds(features[i : i + NODES], shared.value)[:, -1] for i in range(0, len(nodes), NODES)])
        kept = kept_nodes(nodes, np.where(main < 0, 0.0, log_odds))
        out: list[list[str]] = [[] for _ in range(first, stop)]
        for i in np.flatnonzero(kept):
            if nodes.text[i] is not None:
                out[nodes.page[i] - first].append(nodes.text[i])
        return ["\n".join(lines) for lines in out]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, first, found = PageNodes(), 0, []
            for i, source in enumerate(batch.column("html")):
                nodes.read(i, source.as_py() or "")
                if len(nodes) >= NODES:
                    found += texts(nodes, first, i + 1)
                    nodes, first = PageNodes(), i + 1
            if len(nodes):
                found += texts(nodes, first, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"), fit_main_text(spark))
