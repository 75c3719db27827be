"""Vectorized tokenization of text batches into words or code points."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from haulcast.llm.arrays import to_binary_array, get_bytes_and_offsets, sizes_to_offsets

# Byte translation tables applied before splitting on ASCII whitespace. Multi-byte UTF-8 sequences
# never contain ASCII bytes, so non-ASCII characters are unaffected.
LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        codes: Index into `vocabulary` for each word, concatenated across texts.
        offsets: Start offset of each text in `codes`.
        vocabulary: The distinct words.
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches and processes."""
        words = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array, translation_table: bytes | None = None) -> Words:
    """Split texts on ASCII whitespace after applying an optional byte translation table."""
    data, offsets = get_bytes_and_offsets(texts)
    if translation_table:
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    tokens = pc.ascii_split_whitespace(to_binary_array(data, offsets).view(pa.string()))
    encoded = tokens.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(
        np.diff(get_bytes_and_offsets(tokens.values)[1]) == 0
    )
    codes = np.delete(codes, empty_indices).astype(np.intp)
    return Words(
        codes, offsets - np.searchsorted(empty_indices, offsets), encoded.dictionary
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, using replacement characters for invalid UTF-8."""
    raw_texts = to_binary_array(*get_bytes_and_offsets(texts)).to_numpy(
        zero_copy_only=False
    )
    return [text.decode(errors="replace") for text in raw_texts]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offset of each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, sizes_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))
