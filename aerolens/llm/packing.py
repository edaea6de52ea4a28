"""Pack documents into training sequences, best fit first, without conflicts.

Longer texts are cut into pieces of a sequence's length.  Within a group of
pieces, taken from the longest to the shortest, each goes to the sequence with
the least room that still holds it, has no document of the same source and
none of the same duplicate cluster.  Every sequence carries its sources and
clusters as bits; while they overlap with the piece's own, the search goes on
to the next larger room.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces packed together; only their lengths and marks are in memory.
GROUP = 4096


def pack(pieces: pd.DataFrame, capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of every piece.

    ``pieces`` has ``length`` (at most ``capacity``), ``source`` and
    ``cluster``, sorted from the longest; nulls conflict with nothing.
    """
    marks = lambda column: [0 if code < 0 else 1 << int(code) for code in pd.factorize(column)[0]]
    rooms: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    sequence, offset = [], []
    for length, source, cluster in zip(pieces["length"].tolist(), marks(pieces["source"]),
                                       marks(pieces["cluster"]), strict=True):
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and (sources[rooms[at][1]] & source or clusters[rooms[at][1]] & cluster):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[number] |= source
        clusters[number] |= cluster
        sequence.append(number)
        offset.append(capacity - room)
        if room > length:
            insort(rooms, (room - length, number))
    return sequence, offset


def pack_documents(docs: DataFrame, capacity: int, group: int = GROUP) -> DataFrame:
    """Assign every part of every document to a place in a sequence.

    ``docs`` has ``doc_id``, ``length``, ``source`` and ``cluster``; lengths
    are in any unit, such as characters or tokens, and ``capacity`` is in the
    same.  Returns one row per piece: ``doc_id``, ``start`` and ``length`` of
    the piece in its document, ``sequence_id`` and ``offset`` in the sequence.
    A null or zero length gives one empty piece; repeated rows are packed
    apart if they have a cluster.  Groups hold about ``group`` pieces each and
    are dealt by a hash of the piece, so their size does not depend on any
    source, cluster or very long document.
    """
    n_pieces = docs.agg(F.sum(F.greatest(F.lit(1), F.ceil(F.coalesce("length", F.lit(0)) / capacity)))).first()[0]
    groups = max(1, -(-(n_pieces or 0) // group))
    columns = ["doc_id", "start", "length", "source", "cluster"]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("length"),
                       F.col("source").cast("string"), F.col("cluster").cast("string"))
    pieces = rows.withColumn("start", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity).cast("long")))).withColumn(
        "length", F.least(F.col("length") - F.col("start"), F.lit(capacity))).withColumn(
        "pack_group", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", *columns[:2], "source", "cluster"],
                                ascending=[False, True, True, True, True])
        part["number"], part["offset"] = pack(part, capacity)
        part["sequence_id"] = part["pack_group"].astype(str) + "-" + part["number"].astype(str)
        return part[["doc_id", "start", "length", "sequence_id", "offset"]]

    return pieces.groupBy("pack_group").applyInPandas(
        run, "doc_id long, start long, length long, sequence_id string, offset long")
