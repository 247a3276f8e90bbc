"""What a stream has counted already, so that nothing is counted twice.

Copies of a delivery arrive with the same arrival time, however far apart their
files are read. So the rows that a stream has counted are kept in Parquet
folders by arrival day, sorted by hour, and each micro-batch is compared only
with the hours it touches. Nothing is forgotten and nothing is dropped for
lateness, and executors hold no state that grows with the stream.

Many small batches would leave many small files. So once a day has ``MERGED`` folders
that are not merged yet, their keys are written to one more folder, and later
batches read that one instead. As many merged folders are merged in the same way. A
merge counts only once it is complete, and what it replaces stays where it is.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apilens.sinks import fs

MERGED = 32
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def hours_since_epoch(time: Column) -> Column:
    return F.coalesce(F.timestamp_diff("HOUR", F.expr(_EPOCH), time), F.lit(0)).cast("long")


class SeenRows:
    """The rows counted so far, told apart by the columns ``identity``.

    ``files_per_day`` is how many files, and so tasks, a batch's rows of one
    arrival day are spread over.
    """

    def __init__(self, spark: SparkSession, root: str, identity: list[str], files_per_day: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.identity = identity
        self.files_per_day = files_per_day

    def _folders(self, day: int, batch_id: int) -> list[list[str]]:
        """The folders that together hold the day's rows of batches before ``batch_id``.

        The first list has those of single batches, the next ones those merged once, twice and so on.
        """
        merged: dict[int, list[tuple[int, str]]] = {}
        for name in fs.list_names(self.spark, f"{self.root}/merged/{day}"):
            times, last, _ = name.split("-")
            merged.setdefault(int(times), []).append((int(last), f"{self.root}/merged/{day}/{name}"))
        found, covered = {}, -1
        for times in sorted(merged, reverse=True):
            kept = []
            for last, path in sorted(merged[times]):
                if last > covered and fs.exists(self.spark, f"{path}/_SUCCESS"):
                    kept.append(path)
                    covered = last
            found[times] = kept
        single = [int(n.partition("=")[2]) for n in fs.list_names(self.spark, f"{self.root}/seen_day={day}") if n.startswith("seen_batch=")]
        found[0] = [f"{self.root}/seen_day={day}/seen_batch={b}" for b in sorted(single) if covered < b < batch_id]
        return [found.get(times, []) for times in range(max(found) + 1)]

    def _keys(self, folders: list[str], schema: str) -> DataFrame:
        """The hour and identity of the rows in ``folders``."""
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders).select("seen_hour", *self.identity)

    def _merge(self, day: int, batch_id: int, schema: str) -> list[str]:
        """Merge the day's folders where there are many, and return those to read."""
        folders = self._folders(day, batch_id)
        for times, paths in enumerate(folders):
            if len(paths) < MERGED:
                continue
            # Named by the last batch that the merged rows come from.
            last = max(int(p.rpartition("=")[2]) if not times else int(p.rpartition("/")[2].split("-")[1]) for p in paths)
            target = f"{self.root}/merged/{day}/{times + 1}-{last}-{uuid.uuid4().hex}"
            spread = F.pmod(F.xxhash64(*self.identity), F.lit(self.files_per_day))
            rows = self._keys(paths, schema).distinct().repartition(self.files_per_day, spread)
            rows.sortWithinPartitions("seen_hour").write.parquet(target)
            return self._merge(day, batch_id, schema)
        return [path for paths in folders for path in paths]

    def add(self, rows: DataFrame, arrived: str, batch_id: int) -> DataFrame:
        """Store the rows that no earlier batch has brought, and return them.

        ``arrived`` names a time that copies share. Rows stored under
        ``batch_id`` itself don't count as seen: they are left from an attempt
        that stopped before its counts were saved.
        """
        columns = rows.columns
        placed = rows.withColumn("seen_hour", hours_since_epoch(F.col(arrived))).distinct()
        placed = placed.withColumn("seen_day", F.floor(F.col("seen_hour") / 24).cast("int"))
        # One small row per arrival day in the batch.
        touched = placed.groupBy("seen_day").agg(F.min("seen_hour"), F.max("seen_hour")).collect()
        if not touched:
            return rows
        days = [t[0] for t in touched]
        stored = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema if f.name != "seen_day")
        stored += ", seen_day int, seen_batch long, seen_attempt string"
        there = set(fs.list_names(self.spark, self.root))
        keys = ["seen_hour", *self.identity]
        plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema if f.name in keys)
        if held := [path for d in days if f"seen_day={d}" in there for path in self._merge(d, batch_id, plain)]:
            hours = F.col("seen_hour").between(min(t[1] for t in touched), max(t[2] for t in touched))
            old = self._keys(held, plain).where(hours)
            old = old.select(*[F.col(k).alias(f"old_{k}") for k in keys])
            same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys])
            placed = placed.join(old, same, "left_anti")
        attempt = uuid.uuid4().hex
        spread = F.pmod(F.xxhash64(*self.identity), F.lit(self.files_per_day))
        new = placed.repartition("seen_day", spread).sortWithinPartitions("seen_day", "seen_hour")
        new = new.withColumns({"seen_batch": F.lit(batch_id).cast("long"), "seen_attempt": F.lit(attempt)})
        new.write.mode("append").partitionBy("seen_day", "seen_batch", "seen_attempt").parquet(self.root)
        own = [f"{self.root}/seen_day={d}/seen_batch={batch_id}" for d in days if fs.exists(self.spark, f"{self.root}/seen_day={d}/seen_batch={batch_id}/seen_attempt={attempt}")]
        if not own:
            return rows.where("false")
        return self.spark.read.schema(stored).option("basePath", self.root).parquet(*own).where(F.col("seen_attempt") == attempt).select(*columns)
