"""Encode full texts as token ids with the `tokenizers` library.

Byte-level BPE never merges across word boundaries, and words repeat throughout a corpus. Texts
are therefore split at those boundaries and each distinct chunk is encoded once per worker and
cached. This produces the same ids as encoding each full text, at a fraction of the cost.
"""

import os
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from haulcast.llm.arrays import to_binary_array, get_bytes_and_offsets, to_list_array
from haulcast.llm.tasks import slice_by_size
from haulcast.llm.words import decode_strings

# Bytes of text to pass per `Encoder.encode` call; every call scans the chunk cache.
BATCH_BYTES = 4 * 2**20
# Per-worker memory budget for cached chunks and their token ids.
CACHE_BYTES = 16 * 2**20

_TOKENIZER_CALL_BYTES = 2**13

_SPACE, _LINE_BREAK, _MAYBE_SPACE, _OTHER, _ALPHANUMERIC, _PUNCTUATION = range(6)
_BYTE_CLASS_MEMBERS = {
    _SPACE: b" ",
    _LINE_BREAK: b"\n",
    # Control characters and the UTF-8 lead bytes of non-ASCII whitespace.
    _MAYBE_SPACE: bytes(range(0x20)) + b"\xc2\xe1\xe2\xe3",
    _ALPHANUMERIC: (string.ascii_letters + string.digits).encode(),
    _PUNCTUATION: string.punctuation.encode(),
}
_BYTE_CLASSES = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTE_CLASS_MEMBERS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id.

    Special token strings are encoded as plain text, so input cannot inject a document boundary.
    """

    path: str
    end_id: int

    def encoder(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return an encoder factory for tasks. The file only needs to exist on the driver."""
        definition = spark.sparkContext.broadcast(
            Path(self.path).read_text(encoding="utf-8")
        )
        return lambda: _get_worker_encoder(definition.value, self.end_id)


class Encoder:
    """A tokenizer that caches token ids by text chunk."""

    def __init__(
        self, definition: str, end_id: int, cache_bytes: int = CACHE_BYTES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _preserves_word_boundaries(self._tokenizer)
        self._end_id = end_id
        self._cache_bytes = cache_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and text offsets."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        splits = np.flatnonzero(
            _find_word_boundaries(data, is_boundary)
            if self._splits_words
            else is_boundary
        )
        chunks = to_binary_array(data, splits).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(splits, offsets)].astype(
            np.int64
        )
        terminated_ids = np.insert(
            ids.values.to_numpy(), token_offsets[1:], self._end_id
        )
        return terminated_ids, token_offsets + np.arange(len(token_offsets))

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))

        self._uses[hits] += 1
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        self._chunks = pa.concat_arrays(
            [self._chunks, new_chunks := chunks.take(misses)]
        )
        self._ids = pa.concat_arrays([self._ids, self._tokenize(new_chunks)])
        ids = self._ids.take(cache_indices)
        while self._chunks.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget_rarer_half()
        return ids

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        ids, offsets = array("i"), [0]
        for rows in slice_by_size(
            np.diff(get_bytes_and_offsets(chunks)[1]), _TOKENIZER_CALL_BYTES
        ):
            texts = decode_strings(chunks[rows])
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return to_list_array(np.frombuffer(ids, np.int32), np.array(offsets))

    def _forget_rarer_half(self) -> None:
        top_indices = np.sort(
            np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        )
        self._chunks, self._ids = self._chunks.take(top_indices), self._ids.take(
            top_indices
        )
        self._uses = self._uses[top_indices] // 2


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray, is_text_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, 0 to `len(data)`, where the tokenizer always splits.

    It splits before the last whitespace character preceding a word in the same text, after that
    character too unless it is a space, and where punctuation follows a letter or digit.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    precedes_word = (
        (prev_class <= _LINE_BREAK) & (next_class >= _OTHER) & ~is_text_boundary[1:-1]
    )
    is_boundary = is_text_boundary.copy()
    is_boundary[:-2] |= precedes_word
    is_boundary[1:-1] |= precedes_word & (prev_class == _LINE_BREAK)
    is_boundary[1:-1] |= (prev_class == _ALPHANUMERIC) & (next_class == _PUNCTUATION)
    return is_boundary


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, end_id: int) -> Encoder:
    # Spark allocates one core per task; `tokenizers` would otherwise start one thread per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, end_id)
