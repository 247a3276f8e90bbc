"""Replay of the access log under another quota.

Each client has a bucket that gains requests evenly and gives one per request. What a
bucket holds depends on every earlier request, yet one client may send a large share
of them all. So its requests are cut into stretches of time that are worked on apart:

1. For each stretch, how the level at its end follows from the level at its start. That
   takes only a few pieces: a fuller bucket never serves fewer requests, and at most
   as many more as it holds.
2. For each client, the level at the start of each stretch, one stretch after the other.
3. The requests of each stretch, replayed from that level.

Levels are whole numbers: a microsecond adds 1, and a request takes as many as there
are microseconds in the refill time. Tasks read sorted rows as a stream and keep
one stretch's pieces in memory.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apilens.functions.columns import count_rows
from apilens.operators.traffic import metered, unique_requests
from apilens.operators.visits import MICROSECOND, micros, stretch_of

# A piece: from which starting level it holds, whether the level follows the starting
# level (1) or not (0), and what is added to that, apart from the time elapsed.
Piece = tuple[int, int, int]


def _change(pieces: list[Piece], elapsed: int, limit: int, full: int, taken: int | None) -> list[Piece]:
    """Where the level has reached ``limit``, take ``taken`` away, or set it to ``limit`` if None."""
    changed: list[Piece] = []
    ends = [start for start, _, _ in pieces[1:]] + [full + 1]
    for (start, follows, added), end in zip(pieces, ends):
        if follows:
            border = min(max(limit - added - elapsed, start), end)
        else:
            border = start if added + elapsed >= limit else end
        above = (follows, added - taken) if taken is not None else (0, limit - elapsed)
        for begin, stop, rule in ((start, border, (follows, added)), (border, end, above)):
            if begin < stop and (not changed or changed[-1][1:] != rule):
                changed.append((begin, *rule))
    return changed


def level_pieces(requests: Iterable[tuple[int, int]], capacity: int, refill: int) -> list[Piece]:
    """How the level after some requests follows from the level before them.

    ``requests`` are (microseconds since the start, number), in order of time.
    """
    full, pieces = capacity * refill, [(0, 1, 0)]
    for elapsed, number in requests:
        pieces = _change(pieces, elapsed, full, full, None)
        for _ in range(min(number, capacity)):
            pieces = _change(pieces, elapsed, refill, full, refill)
    return pieces


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].tolist() for name in batch.columns))


def _frames(rows: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    while part := list(islice(rows, 10_000)):
        yield pd.DataFrame(part, columns=names)


def quota_replay(
    logs: DataFrame, capacity: int, refill: dt.timedelta, stretch: dt.timedelta = dt.timedelta(hours=1), deduplicated: bool = False
) -> DataFrame:
    """What each client would have had refused with a bucket of ``capacity`` requests that gains one per ``refill``.

    Replays the metered requests with a client and a time. The bucket is full at the
    client's first request; a refused request takes nothing. One row per client: requests,
    refused, and first_refused_at, NULL if none was. ``stretch`` only decides how the work is cut.
    """
    cost, width = refill // MICROSECOND, stretch // MICROSECOND
    full = capacity * cost
    known = logs.where(F.col("hashed_ip").isNotNull() & F.col("created_at").isNotNull())
    req = metered(unique_requests(known, "ratelimit_limit", "hashed_ip", "created_at", deduplicated=deduplicated))
    req = req.groupBy("hashed_ip", stretch_of("created_at", stretch).alias("stretch"), micros("created_at").alias("at")).agg(
        count_rows().alias("requests")
    ).checkpoint()

    def pieces(batches):
        def found():
            for (client, number), rows in groupby(_rows(batches), itemgetter(0, 1)):
                result = level_pieces(((at - number * width, n) for _, _, at, n in rows), capacity, cost)
                yield client, number, *map(list, zip(*result))
        return _frames(found(), ["hashed_ip", "stretch", "start", "follows", "added"])

    def levels(batches):
        def found():
            for client, rows in groupby(_rows(batches), itemgetter(0)):
                level, until = full, None
                for _, number, start, follows, added in rows:
                    begin = number * width
                    level = min(full, level + begin - until) if until is not None else full
                    yield client, number, begin, 0, level
                    which = bisect_right(start, level) - 1
                    level = min(full, int(follows[which] * level + added[which]) + width)
                    until = begin + width
        return _frames(found(), ["hashed_ip", "stretch", "at", "requests", "level"])

    def replayed(batches):
        def found():
            for (client, _), rows in groupby(_rows(batches), itemgetter(0, 1)):
                _, _, since, _, level = next(rows)
                total = refused = first = 0
                for _, _, at, number, _ in rows:
                    level, since = min(full, level + at - since), at
                    served = min(number, level // cost)
                    level -= served * cost
                    first = at if served < number and not refused else first
                    total, refused = total + number, refused + number - served
                yield client, total, refused, first
        return _frames(found(), ["hashed_ip", "requests", "refused", "first"])

    by_stretch = ["hashed_ip", "stretch"]
    changes = req.repartition(*by_stretch).sortWithinPartitions(*by_stretch, "at").mapInPandas(
        pieces, "hashed_ip string, stretch long, start array<long>, follows array<long>, added array<long>"
    )
    starts = changes.repartition("hashed_ip").sortWithinPartitions(*by_stretch).mapInPandas(
        levels, "hashed_ip string, stretch long, at long, requests long, level long"
    )
    # The level comes before the requests of its stretch, as it has 0 requests.
    replay = starts.unionByName(req.withColumn("level", F.lit(0).cast("long")))
    results = replay.repartition(*by_stretch).sortWithinPartitions(*by_stretch, "at", "requests").mapInPandas(
        replayed, "hashed_ip string, requests long, refused long, first long"
    )
    first = F.min(F.when(F.col("refused") > 0, F.col("first")))
    clients = results.groupBy("hashed_ip").agg(F.sum("requests").alias("requests"), F.sum("refused").alias("refused"), first.alias("first"))
    at = F.timestamp_add("MICROSECOND", F.col("first"), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))
    return clients.select("hashed_ip", "requests", "refused", at.alias("first_refused_at"))
