"""Detect and redact PII using deterministic rules combined with a character-level BiLSTM-CRF.

The tagger processes each text in full, using overlapping windows that are decoded in batches. Each
character takes its tag from the window where it has the most context. Spans are extracted from the
tags of the whole text, so a span may cross any number of windows.
"""

import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from haulcast.llm import sequence_tagger
from haulcast.llm.arrays import sizes_to_offsets
from haulcast.llm.learning import Weights
from haulcast.llm.pii_examples import EXCERPT_LENGTH, Example
from haulcast.llm.pii_rules import KINDS, RULES, Span, rule_spans
from haulcast.llm.tasks import Columns, apply_text_udf
from haulcast.llm.words import decode_strings

# Tagger input is lowercased ASCII with every digit normalized to 0. Non-ASCII characters become
# question marks, and zero bytes pad the text on both sides.
_SYMBOL_TRANSLATION = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(),
    string.ascii_lowercase.encode() + b"0" * 10,
)
# BIO tagging: 0 is outside any span, 2k + 1 begins a span of kind k and 2k + 2 continues it.
_NUM_TAGS = 2 * len(KINDS) + 1
# Scores for this many windows use about 30 MB if every window contains PII.
_BATCH_WINDOWS = 4 * sequence_tagger.STEP_WINDOWS
_TEXT_SLICE_BYTES = 4 * 2**20

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_DETECTION_SCHEMA = pa.schema({"rule_spans": _SPANS_TYPE, "spans": _SPANS_TYPE})


@dataclass(frozen=True)
class PiiTagger:
    """A trained tagger. Each window tags `stride` characters, with `margin` of context per side."""

    weights: Weights
    stride: int = 320
    margin: int = 32

    def find(self, texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """Yield the rule-based spans and the combined rule and model spans for each text.

        A predicted span is included if it is plausible for its kind and overlaps no rule match.
        """
        for text, tags in zip(texts, self.tag(texts), strict=True):
            rule_matches = rule_spans(text)
            predicted_spans = [
                span for span in _decode_spans(tags) if _is_plausible(text, span)
            ]
            spans = rule_matches + _drop_overlapping_spans(
                predicted_spans, rule_matches
            )
            yield rule_matches, sorted(
                spans, key=lambda span: (KINDS.index(span.kind), span.start)
            )

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Predict a tag for every character of each text, independently of the rest of the batch."""
        windows_per_text = [self._windows(text) for text in texts]
        all_windows = np.concatenate(windows_per_text)
        batches = np.split(
            all_windows, range(_BATCH_WINDOWS, len(all_windows), _BATCH_WINDOWS)
        )
        output_slice = slice(self.margin, self.margin + self.stride)
        tags = np.concatenate(
            [
                sequence_tagger.decode(self.weights, batch.T)[output_slice].T
                for batch in batches
            ]
        ).ravel()
        starts = (
            self.stride
            * sizes_to_offsets([len(windows) for windows in windows_per_text])[:-1]
        )
        return [
            tags[start : start + len(text)]
            for start, text in zip(starts, texts, strict=True)
        ]

    def _windows(self, text: str) -> np.ndarray:
        n_windows = max(-(-len(text) // self.stride), 1)
        symbols = _encode_symbols(
            text, self.margin, n_windows * self.stride + 2 * self.margin
        )
        return sliding_window_view(symbols, self.stride + 2 * self.margin)[
            :: self.stride
        ]


def train_pii_tagger(
    examples: Sequence[Example], *, hidden: int = 16, steps: int = 500, seed: int = 0
) -> PiiTagger:
    """Train a tagger on a bounded sample of labelled excerpts from `pii_examples`."""
    if not examples:
        raise ValueError("there are no examples to train on")
    padding = 8
    symbols, tags = np.zeros((2, EXCERPT_LENGTH + padding, len(examples)), np.uint8)
    for index, (text, spans) in enumerate(examples):
        left_pad = index % padding
        symbols[:, index] = _encode_symbols(text, left_pad, len(symbols))
        for kind, start, end in spans:
            span_tags = tags[left_pad + start : left_pad + min(end, len(text)), index]
            span_tags[:] = 2 * KINDS.index(kind) + 2
            span_tags[:1] -= 1
    weights = sequence_tagger.initial_weights(128, _NUM_TAGS, hidden // 2, hidden, seed)
    sequence_tagger.fit(weights, symbols, tags, steps, batch=32, seed=seed)
    return PiiTagger(weights)


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Scan the full `text` and add `rule_spans` (rules only) and `spans` (rules plus tagger).

    Both list `kind`, `start` and `end` (in code points), sorted by kind in `KINDS` order and then
    by start. Rule-based spans of different kinds may overlap. A null or empty text has no spans.
    All rows are preserved, including duplicates and rows with nulls in other columns.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        columns = zip(*tagger.find(decode_strings(texts)), strict=True)
        return dict(zip(_DETECTION_SCHEMA.names, map(list, columns), strict=True))

    detections = apply_text_udf(
        detect_batch, _DETECTION_SCHEMA, "text", _TEXT_SLICE_BYTES
    )
    return docs.withColumns(
        {name: detections[name] for name in _DETECTION_SCHEMA.names}
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder such as `[EMAIL]`.

    A null text stays null. All rows and all other columns are preserved.
    """

    def redact_batch(batch: pa.Array) -> Columns:
        texts = decode_strings(batch)
        detections = zip(texts, tagger.find(texts), strict=True)
        return {
            "text": [
                mask_spans(text, spans) if spans else None
                for text, (_, spans) in detections
            ]
        }

    redacted = apply_text_udf(
        redact_batch, pa.schema({"text": pa.string()}), "text", _TEXT_SLICE_BYTES
    )
    return docs.withColumn("text", coalesce(redacted["text"], "text"))


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace spans with placeholders, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _encode_symbols(text: str, left_pad: int, padded_length: int) -> np.ndarray:
    encoded = bytes(left_pad) + text.encode("ascii", errors="replace").translate(
        _SYMBOL_TRANSLATION
    )
    return np.frombuffer(encoded.ljust(padded_length, b"\0"), np.uint8)


def _decode_spans(tags: np.ndarray) -> list[Span]:
    """Convert BIO tags to contiguous spans of one kind; a begin tag always starts a new span."""
    positions = np.flatnonzero(tags)
    if not len(positions):
        return []
    kinds, is_inside = np.divmod(tags[positions].astype(np.int64) - 1, 2)
    extends_span = (
        (is_inside[1:] == 1) & (np.diff(positions) == 1) & (np.diff(kinds) == 0)
    )
    first = np.flatnonzero(~np.append(False, extends_span))
    last = np.flatnonzero(~np.append(extends_span, False))
    runs = zip(
        kinds[first], positions[first].tolist(), positions[last].tolist(), strict=True
    )
    return [Span(KINDS[kind], start, end + 1) for kind, start, end in runs]


def _is_plausible(text: str, span: Span) -> bool:
    """Check that a span is plausible for its kind and is not part of a longer word or number."""
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    has_word_boundaries = not any(
        char.isascii() and char.isalnum() for char in adjacent_chars
    )
    return has_word_boundaries and RULES[span.kind].is_plausible(
        text[span.start : span.end]
    )


def _drop_overlapping_spans(
    spans: list[Span], existing_spans: list[Span]
) -> list[Span]:
    existing_spans = sorted(existing_spans, key=lambda span: span.start)
    starts = [span.start for span in existing_spans]
    max_ends = list(accumulate((span.end for span in existing_spans), max, initial=0))
    return [
        span for span in spans if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
