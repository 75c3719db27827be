"""Pack documents into training sequences using best-two-fit bin packing.

The heuristic is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
It needs only the piece lengths, which are integers bounded by the capacity, so it runs once on the
length histogram of the whole corpus. The result is a plan of length patterns and repeat counts.
Spark then ranks the pieces of each length and joins them to their slots in that plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from haulcast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from haulcast.llm.tasks import Batches, Columns, map_batches, sliced, text_or_empty
from haulcast.llm.tokens import BATCH_BYTES, Vocabulary
from haulcast.sources.scratch import materialize

ID_BYTES = 4

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "slot_length",
            "first_rank",
            "end_rank",
            "first_sequence",
            "first_offset",
            "copies",
        ),
        pa.int64(),
    )
)
_PIECE_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 * 2**20)}


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    repeats: int


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenize the full `text` of every row and pack it into sequences of up to `capacity` tokens.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the
    rest are full. A null or empty text encodes to just the end token. Duplicate rows and rows with
    a null `doc_id` are packed like any other, and empty input produces no sequences. Pieces of
    equal length are interchangeable; their placement depends on their ids and the partitioning.

    Returns:
        One row per sequence with a unique `sequence_id`, `n_tokens`, `ids` (little-endian uint32),
        `doc_ids` and `pieces`. Each piece has its `doc_id`, index (`piece`), `start` in the
        document, `length` and `offset` in the sequence.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least one token")
    indexed_pieces = split_documents(docs, vocabulary, capacity).withColumn(
        "serial", monotonically_increasing_id()
    )
    pieces = materialize(indexed_pieces, _PIECE_WRITE_OPTIONS)
    partial_pieces = pieces.filter(col("length") < capacity)
    plan = best_two_fit(
        dict(partial_pieces.groupBy("length").count().collect()), capacity
    )

    # Full-length pieces are already complete sequences, so they skip the shuffle.
    full_sequences = pieces.filter(col("length") == capacity).select(
        (col("serial") + sum(pattern.repeats for pattern in plan)).alias("sequence_id"),
        array(_part_struct(lit(0).cast("long"))).alias("parts"),
    )
    return (
        _collect_sequence_parts(_rank_pieces(partial_pieces), plan)
        .unionByName(full_sequences)
        .select(
            "sequence_id",
            expr("aggregate(parts.length, 0L, (sum, length) -> sum + length)").alias(
                "n_tokens"
            ),
            expr(
                "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))"
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and token `ids`."""
    piece_ids = expr(
        f"substring(ids, int(offset) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_ids
    )


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize documents into pieces with `doc_id`, `piece`, `start`, `length` and `ids`."""
    get_encoder = vocabulary.encoder(docs.sparkSession)

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches, BATCH_BYTES):
            token_ids, offsets = get_encoder().encode(batch["text"])
            doc_lengths = np.diff(offsets)
            n_pieces = -(-doc_lengths // capacity)
            doc_index = offsets_to_row_indices(sizes_to_offsets(n_pieces))
            piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            end = (
                doc_lengths[doc_index]
                - (n_pieces[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(
                    token_ids.astype("<u4"), sizes_to_offsets(end - start)
                ),
            }

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return map_batches(texts, tokenize_and_split, _PIECE_SCHEMA)


def best_two_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan for `counts[length]` pieces of each length, one sequence at a time.

    Each sequence is filled greedily with the longest piece that fits. If it then holds several
    pieces, the shortest is swapped for the best-fitting pair of unpacked pieces, for as long as
    that reduces the free space. The pattern is repeated while enough pieces remain, so the running
    time depends on the capacity rather than the number of pieces.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    plan = []
    while remaining.any():
        lengths = _fill_sequence(remaining.copy(), capacity)
        required = np.bincount(lengths, minlength=capacity + 1)
        repeats = int((remaining[lengths] // required[lengths]).min())
        remaining -= repeats * required
        plan.append(PackingPattern(tuple(lengths), repeats))
    return plan


def _fill_sequence(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return one sequence's piece lengths in descending order, updating `remaining` in place."""
    lengths = []
    while len(fitting_lengths := np.flatnonzero(remaining[: free_space + 1])):
        longest = int(fitting_lengths[-1])
        copies = min(int(remaining[longest]), free_space // longest)
        lengths += [longest] * copies
        remaining[longest] -= copies
        free_space -= longest * copies

    while free_space and len(lengths) > 1:
        shortest = lengths[-1]
        pair = _find_best_pair(remaining, free_space + shortest)
        if sum(pair) <= shortest:
            break
        remaining[shortest] += 1
        np.subtract.at(remaining, pair, 1)
        free_space -= sum(pair) - shortest
        lengths = sorted([*lengths[:-1], *pair], reverse=True)
    return lengths


def _find_best_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two unpacked lengths with the largest sum up to `free_space`, or an empty list.

    Ties go to the most balanced pair, which saves the shortest pieces for small gaps.
    """
    lengths = np.repeat(np.arange(free_space), np.minimum(remaining[:free_space], 2))
    partner_indices = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    shorter_indices = np.flatnonzero(partner_indices > np.arange(len(lengths)))[::-1]
    if not len(shorter_indices):
        return []
    best_index = shorter_indices[
        np.argmax(lengths[shorter_indices] + lengths[partner_indices[shorter_indices]])
    ]
    return [int(lengths[partner_indices[best_index]]), int(lengths[best_index])]


def _rank_pieces(pieces: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, salting to avoid skew from frequent lengths."""
    n_buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", pmod(xxhash64("serial"), lit(n_buckets)))
    length_window = Window.partitionBy("length").orderBy("bucket")
    bucket_offsets = (
        pieces.groupBy("length", "bucket")
        .count()
        .select(
            "length",
            "bucket",
            (F.sum("count").over(length_window) - col("count")).alias("base"),
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("serial")
    )
    rank = col("base") + rank_in_bucket - 1
    return pieces.join(bucket_offsets, ["length", "bucket"]).withColumn("rank", rank)


def _collect_sequence_parts(
    ranked_pieces: DataFrame, plan: list[PackingPattern]
) -> DataFrame:
    """Collect the `parts` of each planned sequence; the list size is bounded by its token count."""
    slots = ranked_pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(_iter_slots(plan)), _SLOT_SCHEMA)
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) div copies")
    offset = expr("first_offset + (rank - first_rank) % copies * length")
    return (
        ranked_pieces.join(broadcast(slots), join_condition)
        .select(sequence_id.alias("sequence_id"), _part_struct(offset).alias("part"))
        # A sequence's parts come from different tasks, so map-side aggregation would not help.
        .repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sort_array(collect_list("part")).alias("parts"))
    )


def _iter_slots(plan: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield the rank range and starting position of the pieces for each pattern and length."""
    next_rank, sequence_id = Counter(), 0
    for pattern in plan:
        offset = 0
        for length, copies in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.repeats
            values = (
                length,
                first_rank,
                next_rank[length],
                sequence_id,
                offset,
                copies,
            )
            yield dict(zip(_SLOT_SCHEMA.names, values, strict=True))
            offset += copies * length
        sequence_id += pattern.repeats


def _part_struct(offset: Column) -> Column:
    """Build a struct of a piece and its token ids, with `offset` first as the sort key."""
    return struct(offset.alias("offset"), *_PIECE_SCHEMA.names)
