"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.storage import saved


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of a partition by one from each node to the least node it reaches with them."""
    above: dict[int, int] = {}

    def least(x: int) -> int:
        top = x
        while above.get(top, top) != top:
            top = above[top]
        while x != top:
            above[x], x = top, above.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            x, y = least(a), least(b)
            above[max(x, y)] = min(x, y)
    nodes = [x for x in above if least(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([above[x] for x in nodes], pa.int64())], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node reaches, for every node that is not itself the least.

    Takes edges (a, b) in any direction, loops and repeats allowed; returns node and component. Each round hands all greater
    neighbours of a node to its least one, then links the least neighbours of each node; it ends when nothing changes,
    after a number of rounds that grows with the logarithm of the longest path. Each round is written to the checkpoint folder.
    """
    links, before = saved(edges.select("a", "b").mapInArrow(_contract, "a long, b long").distinct(), "links"), None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        rest = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(rest.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
