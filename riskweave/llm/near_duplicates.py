"""Near-duplicate documents with an LSH forest over MinHash signatures.

Documents are sets of five-word shingles; equal sets form a class and go on as one. Each class has a MinHash
signature of 64 values. The forest holds 64 orders of all signatures, each sorted from another value on. Documents
that share a prefix stand next to each other, and neighbours with a common prefix of `LEAST_DEPTH` values or more are
candidates. How deep the prefix goes depends on the region: where many documents share their
first values, neighbours agree on many more. A pair with similarity 0.75 shares no three values in any order about once in
10 million pairs. Where many documents share a passage, a pair stands side by side in the orders that soon reach a value
from its own words, so it takes all 64 orders to find most of them. Every candidate is confirmed on the full sets.

A document is crowded if more others than `NEIGHBOURS` stand on one side of it with a common prefix of `LEAST_DEPTH` values, so that
some of them are not compared. Crowded documents also go through an exact join: with shingles sorted from rare to frequent, two
sets that are similar enough share one among the first of both, and a passage that many share comes last.

Candidates of the forest are confirmed in two steps. The nearest neighbours of the first orders join most of each group; after that, only
candidates between different groups are left to confirm, so that large groups don't move their texts again and again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.batches import mix, text_slices, windows_of, words_of
from riskweave.llm.components import connected_components
from riskweave.llm.storage import read_documents, saved, without_rows

SHINGLE_WORDS = 5
VALUES = 64
ORDERS = 64
#: Order k starts at value k * STRIDE, modulo the number of values, so that the first orders have little in common.
STRIDE = 17
ORDER_DEPTH = 8
LEAST_DEPTH = 3
NEIGHBOURS = 3
#: A neighbour this far away marks both documents as crowded.
CROWDED = NEIGHBOURS + 1
FIRST_ORDERS = 3
FILTER_BITS = 1 << 24
COUNTERS = 1 << 20

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_SALT = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    """The doc_id and sorted distinct shingle hashes of each row. A shorter text is one shingle; one without words has none."""
    for texts in text_slices(batch):
        words = words_of(texts)
        windows = windows_of(words, SHINGLE_WORDS)
        for i, doc_id in enumerate(texts.rows.column("doc_id").to_pylist()):
            start, stop = words.offsets[i], words.offsets[i + 1]
            if 0 < stop - start < SHINGLE_WORDS:
                own = words.hashes[start:stop] * _FACTORS[: stop - start]
                yield doc_id, mix(own.sum(keepdims=True) + np.uint64(stop - start))
            else:
                yield doc_id, np.unique(windows[start : max(start, stop - SHINGLE_WORDS + 1)])


def signature(shingles: np.ndarray) -> bytes:
    """The least value of the set under each of `VALUES` hash functions, as big-endian 32-bit integers."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        least = np.minimum(least, (part[None] * _FACTORS[:, None]).min(1))
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "set_key", "signature"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    for batch in batches:
        rows = []
        for doc_id, shingles in shingle_sets(batch):
            key = np.array([mix(shingles).sum(), mix(shingles ^ _SALT).sum()], np.uint64).tobytes()
            rows.append((doc_id, len(shingles), key, signature(shingles)))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = list(shingle_sets(batch))
        edges = np.cumsum([0, *(len(s) for _, s in rows)])
        values = np.concatenate([s for _, s in rows]) if rows else np.zeros(0, np.uint64)
        lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values.view(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), lists], ["doc_id", "shingles"])


_PAIRS = "a long, b long, tree int, distance int, prefix binary"


def _neighbours(batches: Iterator[pa.RecordBatch], borders: bool = True) -> Iterator[pa.RecordBatch]:
    """Candidates among the sorted rows (tree, prefix, id) of a partition.

    With `borders`, the first and last rows of the partition follow with a null b, to be compared with those of the next.
    """

    def rows(a, b, tree, distance, prefix) -> pa.RecordBatch:
        columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(tree, pa.int32()), pa.array(distance, pa.int32())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(prefix, pa.binary())], ["a", "b", "tree", "distance", "prefix"])

    ids, trees, keys = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, ORDER_DEPTH), np.uint32)
    first = None
    for batch in batches:
        fresh = len(ids)
        ids = np.concatenate([ids, batch.column("id").to_numpy()])
        trees = np.concatenate([trees, batch.column("tree").to_numpy()])
        prefixes = b"".join(batch.column("prefix").to_pylist())
        keys = np.concatenate([keys, np.frombuffer(prefixes, np.uint32).reshape(-1, ORDER_DEPTH)])
        for distance in range(1, CROWDED + 1):
            start = max(0, fresh - distance)
            if len(ids) - distance <= start:
                continue
            now, then = slice(start, len(ids) - distance), slice(start + distance, len(ids))
            near = (keys[now, :LEAST_DEPTH] == keys[then, :LEAST_DEPTH]).all(1) & (trees[now] == trees[then])
            a, b = ids[now][near], ids[then][near]
            n = len(a)
            yield rows(np.minimum(a, b), np.maximum(a, b), trees[now][near], np.full(n, distance), [None] * n)
        if first is None:
            first = (ids[:CROWDED], trees[:CROWDED], keys[:CROWDED])
        ids, trees, keys = ids[-CROWDED:], trees[-CROWDED:], keys[-CROWDED:]
    if borders and first is not None:
        ends = {(t, k.tobytes(), i) for part in (first, (ids, trees, keys)) for i, t, k in zip(*part)}
        trees, keys, ids = zip(*sorted(ends))
        yield rows(ids, [None] * len(ids), trees, [0] * len(ids), keys)


def forest_candidates(classes: DataFrame) -> DataFrame:
    """Pairs (a < b) of classes (id, signature), with the first order that has them, their least distance and whether they are crowded.

    Those with a distance of `CROWDED` are no candidates.
    """
    doubled = F.concat("signature", "signature")
    tree = classes.select("id", doubled.alias("signature"), F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
    prefix = F.substring("signature", F.col("tree") * STRIDE % VALUES * 4 + 1, F.lit(4 * ORDER_DEPTH))
    keys = ["tree", "prefix", "id"]
    ordered = tree.select("id", "tree", prefix.alias("prefix")).repartitionByRange(*keys).sortWithinPartitions(*keys)
    found = saved(ordered.mapInArrow(_neighbours, _PAIRS), "neighbours")
    borders = found.where("b is null").select(F.col("a").alias("id"), "tree", "prefix")
    borders = borders.coalesce(1).sortWithinPartitions(*keys)  # a few rows for each partition
    across = borders.mapInArrow(lambda batches: _neighbours(batches, borders=False), _PAIRS)
    pairs = found.where("b is not null").unionByName(across).where("a <> b")
    crowded = F.max("distance") == CROWDED
    return pairs.groupBy("a", "b").agg(F.min("tree").alias("tree"), F.min("distance").alias("distance"), crowded.alias("crowded"))


def likely_rows(texts: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """All rows of `texts` whose `key` is in `ids` (id), and few others, without moving any text.

    The ids are hashed into a bit map of `FILTER_BITS` bits, whatever the data, and texts are looked up where they are read.
    """
    word, bit = (f"pmod(xxhash64({{0}}), {FILTER_BITS}) {part}" for part in ("div 64", "% 64"))
    bits = ids.groupBy(F.expr(word.format("id")).alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({bit.format('id')} as int)))").alias("bits")
    )
    found = texts.join(F.broadcast(bits), F.expr(word.format(key)) == F.col("word"))
    return found.where(f"getbit(bits, cast({bit.format(key)} as int)) = 1").select(texts.columns)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets have at least `percent` of their union in common."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    sized = pairs.select("a", "b").join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - F.col("common")
    return sized.withColumn("common", common).where(100 * F.col("common") >= percent * union).select("a", "b")


def crowded_candidates(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a < b) from different groups of `groups` (id, group) that can have `percent` of their union in common, and few others.

    Shingles have one order for all sets: by how often their counter was met, then by value. If the first common shingle of two sets
    has `left` shingles from it on in one of them, they share no more than `left`. That bounds the size of the other set, and a shingle
    whose bound is below all sizes that are similar enough needs no look. The smaller set of a pair looks at fewer still, since the
    bound has to reach its own size; so a passage that makes up too little of all its documents never pairs them.
    """
    sets = likely_rows(sets, groups)
    counter = F.pmod("shingle", F.lit(COUNTERS)).alias("counter")
    met = sets.select(F.explode("shingles").alias("shingle")).groupBy(counter).count().toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[met.column("counter").to_numpy()] = met.column("count").to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, lists = [], batch.column("shingles")
            sizes = np.diff(lists.offsets.to_numpy())
            for size, shingles in zip(sizes, np.split(lists.flatten().to_numpy(), np.cumsum(sizes)[:-1])):
                least = -(-percent * size // 100)  # size of the smallest set that is similar enough
                looked_at = size + 1 + -percent * (size + least) // (100 + percent)
                rare.append(shingles[np.lexsort((shingles, counts[shingles % COUNTERS]))[:looked_at]])
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "rare"])

    rare = sets.mapInArrow(rarest, "doc_id long, size long, rare array<long>").join(groups, F.col("doc_id") == F.col("id"))
    looks = rare.select("id", "group", "size", F.posexplode("rare").alias("place", "shingle"))
    bound = (100 + percent) * (F.col("size") - F.col("place")) - percent * F.col("size")  # `percent` times the largest size
    looks = saved(looks.select("id", "group", "size", "shingle", bound.alias("bound")), "rare-shingles")

    short = F.col("bound") >= percent * F.col("size")
    across = looks.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(short).alias("short"))
    across = across.where("short and low < high").select(F.col("shingle").alias("id"))
    looks = likely_rows(looks, across, "shingle")
    smaller, larger = looks.where(short).alias("x"), looks.alias("y")
    fits = f"x.group <> y.group and x.size <= y.size and {percent} * y.size <= x.bound and {percent} * x.size <= y.bound"
    pairs = smaller.join(larger, F.expr(f"x.shingle = y.shingle and {fits}"))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group `documents` (doc_id, text) by chains of near-duplicates: at least `percent` of all shingles in common.

    Words are separated by ASCII white space; A-Z count as a-z. Returns for each row: doc_id, n_shingles, component_id (the least
    doc_id that links reach, its own included) and kept (doc_id = component_id). Texts without words, null ones too, have no
    shingles and no links. Rows that share a doc_id count as one document with all their links.
    """
    texts = documents.select("doc_id", "text")
    marks = saved(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_key binary, signature binary"), "signatures"
    )
    sets_of_one = ["n_shingles", "set_key"]
    filled = marks.where("n_shingles > 0")
    classes = saved(filled.groupBy(sets_of_one).agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "classes")
    pairs = saved(forest_candidates(classes.where("id is not null").select("id", "signature")), "candidates")

    candidates = likely_rows(texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    sets = saved(candidates.mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingle-sets")

    crowd = pairs.where("crowded").select(F.explode(F.array("a", "b")).alias("id")).distinct()
    pairs = pairs.where(F.col("distance") < CROWDED)
    near = (F.col("tree") < FIRST_ORDERS) & (F.col("distance") == 1)
    groups = connected_components(confirmed(pairs.where(near), sets, percent))
    group_of = {x: groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")) for x in "ab"}
    rest = pairs.where(~near).join(group_of["a"], "a", "left").join(group_of["b"], "b", "left")
    rest = rest.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(confirmed(rest, sets, percent))
    components = connected_components(links)

    groups = crowd.join(components, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("group"))
    more = confirmed(crowded_candidates(saved(groups, "crowd"), sets, percent), sets, percent)
    components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    ids = classes.join(components, F.col("id") == F.col("node"), "left")
    ids = ids.select(*sets_of_one, F.coalesce("component", "id").alias("component_id"))
    component_id = F.coalesce("component_id", "doc_id")
    return marks.join(ids, sets_of_one, "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their group of near-duplicates and the one that stays."""
    return near_duplicates(read_documents(spark, folder))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: one document of each group of near-duplicates."""
    return without_rows(docs, near_duplicates)
