"""Pack documents into training sequences of several permitted lengths.

Best-fit decreasing with variable capacities: the longest pieces are placed
first, each into the open sequence that it fills best.  When none has room, a
sequence of the length with the least cost per expected character is opened.
In the end every sequence shrinks to the shortest permitted length that holds
its contents.

Lengths are code points.  A text longer than the longest sequence is cut; no
character is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo.llm.common import documents, saved, text_or_empty

#: Permitted lengths of a training sequence, in code points.
LENGTHS = (2048, 4096, 8192, 16384)
#: Fixed cost of a sequence, in code points.
SEQUENCE_COST = 256
#: At this length attention, which grows with the square, costs as much as the rest.
ATTENTION_LENGTH = 32768
#: Pieces packed by one task.  More would hardly fill the sequences better.
SHARD_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Cost of training on one sequence, whether it is full or not."""
    return SEQUENCE_COST + length * (1 + length / ATTENTION_LENGTH)


def best_fit(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, given longest first: the sequence of each piece, the length of each sequence."""
    lengths = sorted(lengths)
    later = np.r_[np.cumsum(sizes[::-1])[::-1][1:], 0]
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when an open sequence has room r
    capacity: list[int] = []
    used: list[int] = []
    place = np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            # Longer sequences pay only as far as later pieces can fill them.
            room = min(
                (c for c in lengths if c >= size),
                key=lambda c: (sequence_cost(c) / min(c, size + later[i]), c),
            )
            sequence = len(capacity)
            capacity.append(room)
            used.append(0)
        place[i] = sequence
        used[sequence] += size
        room -= size
        by_room.setdefault(room, []).append(sequence)
        rooms |= 1 << room
    permitted = np.array(lengths)
    return place, permitted[np.searchsorted(permitted, used)]


def _numbered(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The columns with a unique ``row``, which stays the same only once it is saved."""
    return docs.select(F.monotonically_increasing_id().alias("row"), *columns)


def place_pieces(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Assign every document, in pieces if it is long, to a sequence.

    Returns one row per piece: doc_id, row (tells apart documents that share an
    id or have none), start and size (code points of the text), sequence_id, capacity and
    position (order within the sequence).  Null and empty texts have no piece.
    Only ids and lengths are shuffled.
    """
    return _place(_numbered(docs, "doc_id", "text"), lengths)


def _place(rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``place_pieces`` for documents that have their ``row`` already."""
    longest = max(lengths)
    row = rows.schema["row"].dataType.simpleString()
    n_chars = F.length(text_or_empty())
    pieces = saved(
        rows.select("doc_id", "row", n_chars.alias("n_chars"))
        .where("n_chars > 0")
        .select("doc_id", "row", "n_chars", F.explode(F.sequence(F.lit(0), F.col("n_chars") - 1, F.lit(longest))).alias("start"))
        .select("doc_id", "row", "start", F.least(F.col("n_chars") - F.col("start"), F.lit(longest)).alias("size")),
        "pieces",
    )
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    key = rows.schema["doc_id"].dataType.simpleString()

    def pack(shard: pa.Table) -> pa.Table:
        # Arrow, as pandas would turn ids into floats where one is null.
        shard = shard.sort_by([("size", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("row", "ascending")])
        place, capacity = best_fit(shard.column("size").to_numpy(), lengths)
        placed = {
            "sequence_id": pa.array(place * shards + shard.column("shard")[0].as_py(), pa.int64()),
            "capacity": pa.array(capacity[place], pa.int32()),
            "position": pa.array(pd.Series(place).groupby(place).cumcount().to_numpy(), pa.int32()),
        }
        return pa.table({c: shard.column(c) for c in ("doc_id", "row", "start", "size")} | placed)

    # The hash of id and offset spreads documents that share an id, too; without an id, the row does.
    spread = F.xxhash64("doc_id", "start", "size", F.when(F.col("doc_id").isNull(), F.col("row")))
    return (
        pieces.withColumn("shard", F.pmod(spread, F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(pack, f"doc_id {key}, row {row}, start int, size int, sequence_id long, capacity int, position int")
    )


def stored_row() -> Column:
    """Names a row of a table that is read straight from files, by its file and its place there."""
    return F.concat_ws(":", F.hex(F.xxhash64("_metadata.file_name")), "_metadata.row_index")


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, row: Column | None = None) -> DataFrame:
    """Training sequences: sequence_id, capacity, n_chars, doc_ids, sizes and text.

    ``text`` joins the pieces in order; ``doc_ids`` and ``sizes`` (code points) tell
    where each document's piece lies in it.  Each document of the input belongs to
    one sequence or, if it is longer than any, to several.  Ids may be null or
    repeated.  ``row`` names each row of ``docs`` and must not change when ``docs`` is
    read again (see :func:`stored_row`); without it, all texts are saved once more.
    """
    if row is None:
        rows = saved(_numbered(docs, "doc_id", "text"), "rows")
    else:
        rows = docs.select(row.alias("row"), "doc_id", "text")
    piece = F.struct("position", "doc_id", "size", F.expr("substring(text, start + 1, size)").alias("text"))
    return (
        _place(rows, lengths)
        .join(rows.select("row", "text"), "row")
        .groupBy("sequence_id", "capacity")
        .agg(F.sum("size").alias("n_chars"), F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id", "capacity", "n_chars", F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.size").alias("sizes"),
            F.array_join("pieces.text", "").alias("text"),
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pieces of which documents each training sequence holds.

    Columns: sequence_id, capacity, n_chars, and per piece doc_ids, starts, sizes.
    """
    piece = F.struct("position", "doc_id", "start", "size")
    return (
        place_pieces(documents(spark, data_dir))
        .groupBy("sequence_id", "capacity")
        .agg(F.sum("size").alias("n_chars"), F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id", "capacity", "n_chars", F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.start").alias("starts"), F.col("pieces.size").alias("sizes"),
        )
    )
