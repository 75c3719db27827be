"""Build labelled training excerpts for the PII tagger from annotated or unlabelled documents."""

import random
import re
import string
from collections.abc import Mapping
from itertools import cycle, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    nullifzero,
    pmod,
    regexp_instr,
    substring,
    transform,
    xxhash64,
)

from haulcast.llm.pii_rules import RULES, Span
from haulcast.llm.selection import prefilter_by_hash

EXCERPT_LENGTH = 96

# Templates for each PII kind; the None key holds non-PII numbers (negative examples). Placeholders:
# `#` is a digit, `N` a number up to 255, `X` up to four hexadecimal digits and `W` a word.
VALUE_TEMPLATES: Mapping[str | None, tuple[str, ...]] = {
    "email": (
        "W@W.W",
        "W.W##@W#.W.com",
        "W at W dot com",
        "W [at] W [dot] W",
        "W(at)W.org",
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N", "X:X:X:X:X:X:X:X"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
    ),
    None: (
        "N",
        "####",
        "######",
        "#.#",
        "#.##.#",
        "####-##-##",
        "##:##:##",
        "$#,###.##",
        "X" * 10,
    ),
}


class Example(NamedTuple):
    text: str
    spans: list[Span]


def sample_annotated_examples(
    annotated_docs: DataFrame, max_examples: int = 8000
) -> list[Example]:
    """Sample excerpts from rows with `text` and `spans` (a list of `kind`, `start` and `end`).

    Each hash-sampled row yields one excerpt around each span and one at a pseudorandom offset. The
    `max_examples` excerpts with the smallest hashes are kept. Null `spans` are treated as empty.
    """
    spans = coalesce("spans", array())
    centred_starts = transform(
        spans, lambda span: (span["start"] + span["end"] - EXCERPT_LENGTH) / 2
    )
    starts = concat(centred_starts.cast("array<int>"), array(_hashed_offset()))
    sampled_docs = prefilter_by_hash(annotated_docs, xxhash64("text"), max_examples)
    candidates = sampled_docs.select(
        "text", spans.alias("spans"), explode(starts).alias("at")
    )
    candidates = candidates.withColumn("at", greatest("at", lit(0)))
    overlapping_spans = expr(
        f"filter(spans, span -> span.end > at AND span.start < at + {EXCERPT_LENGTH})"
    )
    rows = _sample_by_hash(
        candidates.select(_excerpt(col("at")), "at", overlapping_spans), max_examples
    )
    return [
        Example(
            text,
            [Span(s.kind, max(s.start - offset, 0), s.end - offset) for s in row_spans],
        )
        for text, offset, row_spans in rows
    ]


def bootstrap_examples(
    docs: DataFrame, max_examples: int = 8000, seed: int = 0
) -> list[Example]:
    """Generate `max_examples` examples from an unlabelled corpus, which may be empty.

    Excerpts are taken from a hash sample of the texts, around a digit or `@` if there is one, and
    labelled by the rule patterns. Mistyped card numbers are still sensitive, so they are labelled
    too. Most excerpts without a match get synthetic values from `VALUE_TEMPLATES`, so the tagger
    learns formats that no pattern covers in the context of real corpus text.
    """
    trigger_pos = regexp_instr("text", lit("[0-9@]"))
    offset = greatest(
        coalesce(nullifzero(trigger_pos) - EXCERPT_LENGTH // 3, _hashed_offset()),
        lit(0),
    )
    sampled_docs = prefilter_by_hash(docs, xxhash64("text"), max_examples)
    excerpts = [
        text
        for (text,) in _sample_by_hash(
            sampled_docs.select(_excerpt(offset)), max_examples
        )
    ]
    rng = random.Random(seed)
    examples = []
    for text in islice(cycle(excerpts or [""]), max_examples):
        spans = [
            Span(kind, *match.span())
            for kind, rule in RULES.items()
            for match in rule.pattern.finditer(text)
            if rule.is_valid(match[0]) or rule.is_plausible(match[0])
        ]
        skip_injection = bool(spans) or rng.random() < 0.1
        examples.append(
            Example(text, spans) if skip_injection else _inject_synthetic_pii(text, rng)
        )
    return examples


def generate_value(template: str, rng: random.Random) -> str:
    """Generate a random value by filling in the template's placeholders."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "X": lambda: f"{rng.randrange(2**16):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    }
    return re.sub("[#NXW]", lambda match: generators[match[0]](), template)


def _inject_synthetic_pii(text: str, rng: random.Random) -> Example:
    """Insert one synthetic value, or occasionally two adjacent ones, at a word boundary."""
    kinds = rng.choices(list(VALUE_TEMPLATES), k=rng.choice((1, 1, 2)))
    values = [generate_value(rng.choice(VALUE_TEMPLATES[kind]), rng) for kind in kinds]
    max_offset = EXCERPT_LENGTH - sum(len(value) + 2 for value in values)
    insert_pos = text.rfind(" ", 0, rng.randint(0, max_offset)) + 1
    augmented, spans, end = text[:insert_pos], [], 0
    for kind, value in zip(kinds, values, strict=True):
        end = len(augmented) + len(value)
        spans += [Span(kind, len(augmented), end)] if kind else []
        augmented += value + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
    # Truncate some examples right after the value, since real documents can end with one.
    return Example(
        (augmented + text[insert_pos:])[
            : end if rng.random() < 0.1 else EXCERPT_LENGTH
        ],
        spans,
    )


def _hashed_offset() -> Column:
    n_offsets = greatest(length("text") - EXCERPT_LENGTH, lit(1))
    return pmod(xxhash64("text"), n_offsets).cast("int")


def _excerpt(offset: Column) -> Column:
    return substring("text", offset + 1, lit(EXCERPT_LENGTH)).alias("text")


def _sample_by_hash(excerpts: DataFrame, sample_size: int) -> list:
    """Sample excerpts by hash, deduplicating first so that repeated texts do not dominate."""
    rows = excerpts.distinct().orderBy(xxhash64("text")).head(sample_size)
    return [row for row in rows if row.text]
