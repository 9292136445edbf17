"""Finding finished tables again, also after a restart and from another application.

A table that cost much to make is recorded below the shared checkpoint folder under what it was made from: the versions of
the input tables, and the options of the job. Who asks for the same table later reads it instead of making it
again. A changed input file or option gives another key, and a table is recorded only after it was written whole,
so a stopped write is never taken for a result.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import __version__
from riskweave.session import checkpoint_root
from riskweave.sources.tables import table_path

FOLDER = "written-tables"


def input_versions(spark: SparkSession, folder: str, names: Iterable[str], fmt: str = "parquet") -> dict[str, str]:
    """A version for each table of a folder, from the names, sizes and times of its files. Spark lists the files; none is opened."""

    def files(name: str) -> DataFrame:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(folder, name, fmt))
        return listed.select(F.lit(name).alias("name"), F.xxhash64("path", "length", "modificationTime").alias("file"))

    found = reduce(DataFrame.unionByName, map(files, names))
    rows = found.groupBy("name").agg(F.count("file"), F.sum(F.col("file").cast("decimal(38,0)"))).collect()
    return {name: f"{files}:{total}" for name, files, total in sorted(map(tuple, rows))}


def _entries(spark: SparkSession, name: str, made_from: dict):
    """The Hadoop file system and folder that hold the records of a table."""
    key = json.dumps([name, __version__, made_from], sort_keys=True, default=str)
    folder = os.path.join(checkpoint_root(spark), FOLDER, f"{name}-{hashlib.sha256(key.encode()).hexdigest()[:24]}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def record_table(spark: SparkSession, name: str, path: str, **made_from) -> None:
    """Record the finished table at `path` as the newest one made from these versions and options."""
    files, folder = _entries(spark, name, made_from)
    new_path, entry = spark._jvm.org.apache.hadoop.fs.Path, uuid.uuid4().hex
    hidden = new_path(folder, f"_{entry}")
    out = files.create(hidden)
    out.writeUTF(path)
    out.close()
    files.rename(hidden, new_path(folder, entry))


def find_table(spark: SparkSession, name: str, **made_from) -> DataFrame | None:
    """The newest table recorded for these versions and options that is still there."""
    files, folder = _entries(spark, name, made_from)
    if not files.exists(folder):
        return None
    entries = [(x.getModificationTime(), x.getPath()) for x in files.listStatus(folder) if not x.getPath().getName().startswith("_")]
    for _, entry in sorted(entries, key=lambda x: (-x[0], x[1].getName())):
        stored = files.open(entry)
        path = stored.readUTF()
        stored.close()
        table = spark._jvm.org.apache.hadoop.fs.Path(path)
        if table.getFileSystem(spark._jsc.hadoopConfiguration()).exists(table):
            return spark.read.parquet(path)
    return None
