"""Text quality signals shared by the quality rules and the quality classifier."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from haulcast.llm.arrays import get_bytes_and_offsets, offsets_to_row_indices, row_sums
from haulcast.llm.words import Words

SYMBOLS = b"#*$%&|<>"


def count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that appear in `target_bytes`."""
    data, offsets = get_bytes_and_offsets(texts)
    flags = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    return row_sums(np.frombuffer(flags, np.uint8), offsets)


def count_word_characters(words: Words) -> np.ndarray:
    """Count the Unicode code points in each text's words."""
    return row_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
    )


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    text_indices = offsets_to_row_indices(lines.offsets.to_numpy())[has_word]
    line_codes = lines.values.dictionary_encode().indices.to_numpy()[has_word]
    is_duplicate = pd.Index(text_indices * len(lines.values) + line_codes).duplicated()
    return tuple(
        np.bincount(indices, minlength=len(texts))
        for indices in (text_indices, text_indices[is_duplicate])
    )


def in_repeated_phrase(words: Words) -> np.ndarray:
    """Flag each word that belongs to a trigram occurring more than once in its text."""
    text_indices = offsets_to_row_indices(words.offsets)
    codes = words.codes
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Factorize the bigrams first so that trigram keys fit in 64 bits without collisions.
    bigram_ids, _ = pd.factorize(
        (text_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    starts = starts[is_repeated := np.bincount(bigram_ids)[bigram_ids] > 1]
    starts = starts[
        pd.Index(bigram_ids[is_repeated] * vocab_size + codes[starts + 2]).duplicated(
            keep=False
        )
    ]
    in_repeated_trigram = np.zeros(len(codes), bool)
    for shift in range(3):
        in_repeated_trigram[starts + shift] = True
    return in_repeated_trigram
