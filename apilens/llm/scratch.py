"""Intermediate tables in the cluster's shared checkpoint folder, and small helpers on rows.

A written table cuts the lineage: a lost executor costs a reread, not a
recomputation, and values such as row numbers stay as they were written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apilens.sinks.fs import checkpoint_root


class Scratch:
    """Tables of one run, in a folder of their own under ``spark.checkpoint.dir``.

    Only where the session names no such folder and runs on one machine, a
    temporary local folder takes its place. ``drop`` removes a table that this
    object wrote; what a returned DataFrame still reads stays until the
    checkpoint folder is cleaned.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        named = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
        if not named and spark.sparkContext.master.startswith("local"):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="llm-checkpoints-"))
        self.root = f"{checkpoint_root(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it reread."""
        df.write.parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Remove a table that ``save`` wrote and nothing reads any more."""
        self._written.remove(name)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def row_key(doc_id: Column, text: Column) -> Column:
    """A string that two rows share only if they have the same id and the same text."""
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("-")), F.xxhash64(F.coalesce(text, F.lit(""))))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in the one column of ``keys``, each key once.

    Columns stay as they are. Of fully repeated rows one stays.
    """
    key = free_name(docs, "row_key")
    nth = free_name(docs, "row_nth")
    keyed = docs.withColumn(key, row_key(F.col("doc_id"), F.col("text")))
    chosen = keyed.join(keys.toDF(key), key, "left_semi")
    once = Window.partitionBy(key).orderBy(key)
    return chosen.withColumn(nth, F.row_number().over(once)).where(F.col(nth) == 1).select(*[F.col(f"`{c}`") for c in docs.columns])
