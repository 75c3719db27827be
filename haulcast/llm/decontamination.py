"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for the longest match of every benchmark item suffix. The scan does not shuffle
the corpus. The benchmark is broadcast in size-limited blocks, with one corpus scan per block.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    col,
    collect_set,
    expr,
    flatten,
    octet_length,
    zeroifnull,
)

from haulcast.llm.arrays import to_list_array, offsets_to_row_indices
from haulcast.llm.selection import (
    wrap_rows_with_key,
    document_key_columns,
    split_join_candidates,
)
from haulcast.llm.suffix_array import SuffixArray
from haulcast.llm.tasks import Columns, apply_text_udf, text_or_empty
from haulcast.llm.words import LOWER_ALPHANUMERIC, Words, split_words
from haulcast.operators.joins import union_all
from haulcast.sources.scratch import materialize

SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 8 * 2**20

# Maximum number of words compared per lookahead step, across all active matches.
_MATCH_EXTENSION_WORDS = 2**12
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)
_CONTAMINATION_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "matches": pa.list_(_MATCH_TYPE),
    }
)
_COVERED_WORDS_SQL = """
    aggregate(
        matches,
        named_struct('covered', 0L, 'reach', 0L),
        (seen, next) -> named_struct(
            'covered',
            seen.covered + greatest(next.start + next.length - greatest(next.start, seen.reach), 0),
            'reach',
            greatest(seen.reach, next.start + next.length)
        )
    ).covered
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all benchmark n-grams of `window` words in `docs`. Shorter items must match in full.

    `benchmark` must have `item_id` and `text` columns. Null text is treated as empty, and items
    without words never match. Items with the same ID count as one, and a null ID is reported as
    an empty string. Results are deduplicated on `doc_id` (null-safe) and `text`. Ties between
    equally long matches go to the item whose ID sorts first.

    Returns:
        One row per document with `doc_id`, `text_hash`, `n_words`, `n_hit` (words covered by any
        match), `item_ids` (sorted strings), `contaminated`, `longest_match` (in words) and
        `matches`. `matches` lists the exact matches not contained in a longer one from the same
        benchmark block, each with its `start` and `length` in words, its `item_id` and its word
        offset in that item, `item_start`.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    block_results = union_all(
        _scan_corpus(docs, block, window, shard_bytes)
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    merged_arrays = (
        array_sort(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in ("item_ids", "matches")
    )
    return (
        block_results.groupBy("doc_id", "text_hash")
        .agg(F.max("n_words").alias("n_words"), *merged_arrays)
        .withColumns(
            {
                "n_hit": expr(_COVERED_WORDS_SQL),
                "contaminated": F.size("matches") > 0,
                "longest_match": zeroifnull(array_max("matches.length")),
            }
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows flagged by `find_contamination`. Other rows are unchanged, including duplicates."""
    join_keys = ["doc_id", "text_hash"]
    report = find_contamination(docs, benchmark, window)
    contaminated = materialize(report.where("contaminated").select(*join_keys))
    candidates, clean = split_join_candidates(
        wrap_rows_with_key(docs), contaminated, join_keys
    )
    condition = expr("doc_id <=> affected_id AND text_hash = affected_hash")
    unmatched = candidates.join(
        contaminated.toDF("affected_id", "affected_hash"), condition, "left_anti"
    )
    return clean.unionByName(unmatched).select("row.*")


@dataclass(frozen=True)
class BenchmarkBlock:
    """A block of tokenized benchmark items."""

    ids: pa.Array
    words: Words

    @classmethod
    def of(cls, items: list[tuple[str, str]]) -> Self:
        items = sorted(items)
        ids, texts = (
            pa.array([item[i] for item in items], pa.string()) for i in (0, 1)
        )
        return cls(ids, split_words(texts, LOWER_ALPHANUMERIC))

    def search(self, texts: pa.Array, window: int) -> Columns:
        """Build a suffix array for one shard of texts and search it for every item suffix."""
        shard = split_words(texts, LOWER_ALPHANUMERIC)
        # End each text with a unique sentinel so that matches cannot cross document boundaries.
        sentinels = len(shard.vocabulary) + np.arange(len(texts))
        sequence = np.insert(shard.codes, shard.offsets[1:], sentinels)
        offsets = shard.offsets + np.arange(len(texts) + 1)
        index = SuffixArray(sequence)
        text_indices = offsets_to_row_indices(offsets)
        lengths, item_positions, windows = self._match(index, shard.vocabulary, window)

        starts = np.flatnonzero(lengths)
        running_max_end = np.maximum.accumulate(starts + lengths[starts])
        starts = starts[np.diff(running_max_end, prepend=0) > 0]
        item_indices = offsets_to_row_indices(self.words.offsets)[
            item_positions[starts]
        ]
        matches = [
            starts - offsets[text_indices[starts]],
            lengths[starts],
            self.ids.take(item_indices),
            item_positions[starts] - self.words.offsets[item_indices],
        ]
        hits = _get_text_item_pairs(windows, index, text_indices)
        hit_ids = self.ids.take(hits["item"].to_numpy())
        row_bounds = np.arange(len(texts) + 1)
        return {
            "n_words": shard.counts,
            "item_ids": to_list_array(hit_ids, hits["text"].searchsorted(row_bounds)),
            "matches": to_list_array(
                pa.StructArray.from_arrays(matches, type=_MATCH_TYPE),
                text_indices[starts].searchsorted(row_bounds),
            ),
        }

    def _match(
        self, index: SuffixArray, vocabulary: pa.Array, window: int
    ) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
        """Narrow each item suffix's suffix array range one word at a time until it is empty.

        A suffix is pruned if all its occurrences follow the item's previous word, because the
        preceding suffix covers the same spans. Each span is therefore extended only once, from its
        first word, skipping ahead while no range changes. The cost is quadratic in the number of
        repeats only for a phrase repeated consecutively in both the item and the text.

        Returns:
            A tuple of match lengths, item positions and window ranges. For each shard position,
            the first two give the length of the longest match of at least one window starting
            there and the item suffix it came from. The length may be underestimated if the match
            is contained in another. The third gives the suffix array range of each matched window.
        """
        shard_codes = (
            pc.index_in(self.words.vocabulary, vocabulary).fill_null(-1).to_numpy()
        )
        pattern = shard_codes[self.words.codes]
        item_indices = offsets_to_row_indices(self.words.offsets)
        prev_codes = np.where(
            np.diff(item_indices, prepend=-1) == 0, np.roll(pattern, 1), -1
        )
        min_lengths = np.minimum(self.words.counts, window)[item_indices]
        item_ends = self.words.offsets[1:][item_indices]
        lengths, item_positions = np.zeros((2, len(index)), np.int64)
        windows = [np.zeros((0, 3), np.int64)]

        suffixes, depth = np.flatnonzero(pattern >= 0), 0
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(index))
        while len(suffixes):
            if depth >= window:
                lookahead = min(
                    _MATCH_EXTENSION_WORDS // len(suffixes),
                    (item_ends[suffixes] - suffixes).min() - depth,
                )
                next_codes = pattern[suffixes[:, None] + depth + np.arange(lookahead)]
                depth += max(index.agreement(low, high, depth, next_codes) - 1, 0)
            low, high = index.narrow(low, high, depth, pattern[suffixes + depth])
            depth += 1
            has_match = low < high
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            windows.append(
                np.column_stack([low, high, item_indices[suffixes]])[
                    min_lengths[suffixes] == depth
                ]
            )
            # Ranges at the same depth are identical or disjoint, so each position is written once.
            long_enough = np.flatnonzero(min_lengths[suffixes] <= depth)
            distinct = long_enough[np.unique(low[long_enough], return_index=True)[1]]
            positions = index.starts(low[distinct], high[distinct])
            sizes = (high - low)[distinct]
            lengths[positions], item_positions[positions] = depth, np.repeat(
                suffixes[distinct], sizes
            )
            is_contained = index.all_follow(low, high, prev_codes[suffixes])
            is_active = (suffixes + depth < item_ends[suffixes]) & ~is_contained
            suffixes = suffixes[is_active]
            low = low[is_active]
            high = high[is_active]
        window_ranges = pd.DataFrame(
            np.concatenate(windows), columns=["low", "high", "item"]
        )
        return lengths, item_positions, window_ranges


def _get_text_item_pairs(
    windows: pd.DataFrame, index: SuffixArray, text_indices: np.ndarray
) -> pd.DataFrame:
    """Return the sorted, distinct (`text`, `item`) pairs that have a matching window."""
    ranges = windows[["low", "high"]].drop_duplicates()
    low, high = ranges.to_numpy().T
    positions = index.starts(low, high)
    text_ranges = ranges.loc[ranges.index.repeat(high - low)].assign(
        text=text_indices[positions]
    )
    pairs = text_ranges.drop_duplicates().merge(windows.drop_duplicates())[
        ["text", "item"]
    ]
    return pairs.drop_duplicates().sort_values(["text", "item"])


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    """Yield one or more blocks, each with at most `block_bytes` of IDs and text or a single item.

    Items are fetched one roughly block-sized partition at a time to limit driver memory usage.
    """
    items = benchmark.select(
        text_or_empty(col("item_id").cast("string")).alias("item_id"),
        text_or_empty().alias("text"),
    ).withColumn("size", octet_length("item_id") + octet_length("text"))
    n_partitions = (items.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
    block, remaining_bytes = [], block_bytes
    for item_id, text, size in items.repartition(n_partitions).toLocalIterator():
        if block and size > remaining_bytes:
            yield BenchmarkBlock.of(block)
            block, remaining_bytes = [], block_bytes
        block.append((item_id, text))
        remaining_bytes -= size
    yield BenchmarkBlock.of(block)


def _scan_corpus(
    docs: DataFrame, block: BenchmarkBlock, window: int, shard_bytes: int
) -> DataFrame:
    """Scan the corpus for one block, materializing the result so the broadcast can be destroyed."""
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
    search_result = apply_text_udf(
        lambda texts: broadcast_block.value.search(texts, window),
        _CONTAMINATION_SCHEMA,
        "text",
        shard_bytes,
    )
    results = docs.select(*document_key_columns(), search_result.alias("found"))
    materialized = materialize(results.select("doc_id", "text_hash", "found.*"))
    broadcast_block.destroy()
    return materialized
