"""Word shingling, MinHash signatures, and exact Jaccard comparison of shingle sets."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from haulcast.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from haulcast.llm.words import LOWER_CASE, split_words


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, and the per-text offsets.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    `shingle_size` words produces one shingle, and a text without words produces none.
    """
    words = split_words(texts, LOWER_CASE)
    # Zero-pad after each text so that a short text's shingle does not extend into the next one.
    padded = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    positions = np.arange(len(words.codes)) + shingle_size * offsets_to_row_indices(
        words.offsets
    )
    padded[positions] = words.vocabulary_hashes()[words.codes]
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(
        words.offsets[:-1] + shingle_size * np.arange(len(texts)), counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + padded[starts + shift])

    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(hashes, offsets[1:-1]):
        text_shingles.sort()
    is_duplicate = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_duplicate[offsets] = False
    duplicate_indices = np.flatnonzero(is_duplicate)
    return np.delete(hashes, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def min_hash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute each set's MinHash signature, hashing the minimum under each permutation to one byte."""
    non_empty = np.flatnonzero(np.diff(offsets))
    multipliers = mix64(np.arange(1, n_permutations + 1)).astype(np.uint32) | np.uint32(
        1
    )
    elements = hashes.astype(np.uint32)
    starts = offsets[non_empty]
    min_hashes = np.zeros((n_permutations, len(offsets) - 1), np.uint32)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(min_hashes, multipliers, strict=True):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(mix64(min_hashes).astype(np.uint8).T)


def find_spanning_edges(
    hashes: np.ndarray, offsets: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield a (member, root) edge from each non-root set to the first set in its connected component.

    Two sets are adjacent if their Jaccard similarity is at least `threshold_pct` percent. The
    traversal compares each visited set only with unvisited ones, so a cluster of near-duplicates
    costs about one comparison per member. All sets must be non-empty.
    """
    codes, unique_hashes = pd.factorize(hashes)
    sizes = np.diff(offsets)
    is_member = np.zeros(len(unique_hashes), bool)
    unvisited, unvisited_codes = np.arange(len(sizes)), codes
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        unvisited_codes = unvisited_codes[sizes[root] :]
        while stack and len(unvisited):
            current = stack.pop()
            current_codes = codes[offsets[current] : offsets[current + 1]]
            unvisited_sizes = sizes[unvisited]
            is_member[current_codes] = True
            overlap = np.add.reduceat(
                is_member[unvisited_codes],
                sizes_to_offsets(unvisited_sizes)[:-1],
                dtype=int,
            )
            is_member[current_codes] = False
            is_similar = 100 * overlap >= threshold_pct * (
                len(current_codes) + unvisited_sizes - overlap
            )
            if is_similar.any():
                yield from ((member, root) for member in unvisited[is_similar])
                stack.extend(unvisited[is_similar])
                unvisited, unvisited_codes = (
                    unvisited[~is_similar],
                    unvisited_codes[np.repeat(~is_similar, unvisited_sizes)],
                )
