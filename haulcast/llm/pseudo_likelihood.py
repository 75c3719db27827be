"""Masked pseudo-likelihood scoring for documents (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context; a document's score is
the sum of these log-probabilities. The model is trained on the full corpus with exact word counts.
The most frequent words get dedicated tokens. Rare words are bucketed into classes by suffix and
split their class token's probability according to their counts. The word counts grow with the
corpus, so they stay in a DataFrame that is joined at scoring time. Training is data-parallel: each
task runs Adam on its own partition, and Spark averages the weights several times per pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    expr,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from haulcast.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    mix64,
    offsets_to_row_indices,
    row_sums,
)
from haulcast.llm.learning import Adam, Weights
from haulcast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    sliced,
    sum_over_tasks,
    apply_text_udf,
    text_or_empty,
)
from haulcast.llm.window_network import WindowNetwork
from haulcast.llm.words import LOWER_CASE, Words, split_words
from haulcast.operators.joins import join_skewed
from haulcast.sources.scratch import Scratch, materialize

# Token id layout: rare-word classes, then the padding (document boundary) token, then frequent words.
RARE_CLASSES = 512
PAD_TOKEN_ID = RARE_CLASSES

_RUN_TOKENS, _BATCH_RUNS = 32, 128
_TEXT_SLICE_BYTES = 4 * 2**20
_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.int64(), "uses": pa.int64()})
_TOKENS_SCHEMA = pa.schema({"ids": pa.binary()})
_RARE_WORDS_SCHEMA = pa.schema({"words": pa.list_(pa.int64())})
_SCORES_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_rare": pa.int32(),
        "log_pseudo_likelihood": pa.float64(),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Frequent-word hashes, token frequencies, and the number of distinct words per rare class."""

    frequent: np.ndarray
    uses: np.ndarray
    class_sizes: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id of every word and the per-text offsets."""
        words = split_words(texts, LOWER_CASE)
        word_hashes = hash_words(words)
        rank = pd.Index(self.frequent).get_indexer(word_hashes)
        tokens = np.where(
            rank >= 0, PAD_TOKEN_ID + 1 + rank, word_hashes % RARE_CLASSES
        )
        return tokens.astype("<u2")[words.codes], words.offsets

    def rare_words(self, texts: pa.Array) -> Columns:
        """Return, for each text, the hashes of the words that have no dedicated token."""
        words = split_words(texts, LOWER_CASE)
        word_hashes = hash_words(words)
        positions = np.flatnonzero(
            (pd.Index(self.frequent).get_indexer(word_hashes) < 0)[words.codes]
        )
        offsets = np.searchsorted(positions, words.offsets)
        return {"words": to_list_array(word_hashes[words.codes[positions]], offsets)}

    def log_shares(self) -> np.ndarray:
        """Return the log of the fraction of each token's probability assigned to an unseen word.

        With add-one smoothing, a rare word gets `uses + 1` times this fraction. A frequent word
        gets its token's full probability.
        """
        log_probs = np.zeros(len(self.uses))
        log_probs[:RARE_CLASSES] = -np.log1p(
            self.uses[:RARE_CLASSES] + self.class_sizes
        )
        return log_probs


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model and its corpus word counts; `word_counts` is None on executors."""

    lexicon: Lexicon
    network: WindowNetwork
    weights: Weights
    word_counts: DataFrame | None

    def score(self, texts: pa.Array) -> Columns:
        """Compute partial scores without `word_counts`, treating all `n_rare` rare words as unseen."""
        tokens, offsets = self.lexicon.encode(texts)
        sequences, positions = _build_padded_sequences(
            tokens, offsets, self.network.reach
        )
        log_probs = [
            self.network.log_probabilities(self.weights, batch)
            for batch in _iter_batches(sequences)
        ]
        word_log_probs = (
            np.concatenate(log_probs)[positions] + self.lexicon.log_shares()[tokens]
        )
        return {
            "n_tokens": np.diff(offsets),
            "n_rare": row_sums(tokens < RARE_CLASSES, offsets),
            "log_pseudo_likelihood": row_sums(word_log_probs, offsets),
        }


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    *,
    passes: int = 1,
    averages_per_pass: int = 3,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> MaskedModel:
    """Train a masked language model on every word in the `text` column for `passes` epochs.

    Null and empty texts are ignored, and rows are not deduplicated. Ties in word frequency are
    broken by hash. A corpus with no words yields a uniform distribution over tokens. The weights
    depend slightly on the input partitioning. The word count table is stored under
    `spark.checkpoint.dir` until the application ends.
    """
    if not PAD_TOKEN_ID < network.tokens <= 2**16:
        raise ValueError(
            f"the network must have more than {PAD_TOKEN_ID} tokens and at most 65,536"
        )
    texts = docs.select(text_or_empty().alias("text"))
    word_counts = materialize(count_words(texts))
    with Scratch(docs.sparkSession) as scratch:
        lexicon = _build_lexicon(word_counts, network.tokens)
        encoded = apply_text_udf(
            lambda batch: {"ids": to_binary_array(*lexicon.encode(batch))},
            _TOKENS_SCHEMA,
            "text",
            _TEXT_SLICE_BYTES,
        )
        shard_id = pmod(xxhash64("text"), lit(averages_per_pass))
        tokens_df = scratch.keep(
            texts.select(shard_id.alias("share"), encoded["ids"].alias("ids"))
        )

        weights = network.initial_weights(lexicon.uses + 0.5, seed)
        model = MaskedModel(lexicon, network, weights, word_counts)
        steps = passes * averages_per_pass
        for step in range(steps):
            shard_df = tokens_df.where(col("share") == step % averages_per_pass).select(
                "ids"
            )
            model = _train_and_average(
                model, shard_df, learning_rate * (1 - step / steps), seed + step
            )
    return model


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `n_tokens`, `log_pseudo_likelihood` and `pseudo_perplexity`, computed on the full `text`.

    Words are split on ASCII whitespace and only A-Z is lowercased. A null text or one without
    words has 0 tokens, a log-likelihood of 0 and a null perplexity. All input rows are preserved,
    including duplicates and rows with nulls in other columns.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, word_counts=None)
    )
    scores = apply_text_udf(
        lambda texts: broadcast_model.value.score(texts),
        _SCORES_SCHEMA,
        "text",
        _TEXT_SLICE_BYTES,
    )
    # Score before the join so that `text` is shuffled only if the caller selects it.
    join_keys = {
        "_text_hash": xxhash64(text_or_empty()),
        "_n_rare": col("_scores.n_rare"),
    }
    scored = docs.withColumn("_scores", scores).withColumns(join_keys)
    joined = join_skewed(
        scored, _compute_rare_word_gains(docs, model), list(join_keys), "left"
    )
    log_likelihood = expr("_scores.log_pseudo_likelihood + coalesce(_gain, 0)")
    columns = {
        "n_tokens": col("_scores.n_tokens"),
        "log_pseudo_likelihood": log_likelihood,
        "pseudo_perplexity": exp(try_divide(-log_likelihood, "_scores.n_tokens")),
    }
    return joined.withColumns(columns).drop("_scores", "_gain", *join_keys)


def count_words(texts: DataFrame) -> DataFrame:
    """Return the occurrence count (`uses`) of each distinct word hash (`word`)."""

    def count_per_batch(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches, _TEXT_SLICE_BYTES):
            words = split_words(batch["text"], LOWER_CASE)
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield {"word": hash_words(words)[counts > 0], "uses": counts[counts > 0]}

    return (
        map_batches(texts, count_per_batch, _WORD_COUNTS_SCHEMA)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def hash_words(words: Words) -> np.ndarray:
    """Hash each distinct word so that `hash % RARE_CLASSES` depends only on its last 2 bytes."""
    data, offsets = get_bytes_and_offsets(words.vocabulary)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    second_last_byte = padded[offsets[1:]].astype(np.int64) * (np.diff(offsets) > 1)
    suffix_class = (
        mix64(256 * second_last_byte + padded[offsets[1:] + 1]) % RARE_CLASSES
    )
    return (
        words.vocabulary_hashes() // RARE_CLASSES * RARE_CLASSES + suffix_class
    ).view(np.int64)


def _compute_rare_word_gains(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute, per distinct text, the log-probability gain of its rare words over unseen words."""
    rare_words = apply_text_udf(
        model.lexicon.rare_words, _RARE_WORDS_SCHEMA, "text", _TEXT_SLICE_BYTES
    )
    texts = docs.select(
        xxhash64(text_or_empty()).alias("_text_hash"),
        rare_words["words"].alias("words"),
    )
    words = texts.selectExpr("*", "size(words) AS _n_rare").selectExpr(
        "_text_hash", "_n_rare", "explode(words) AS word"
    )
    words_with_counts = join_skewed(
        words, model.word_counts.hint("shuffle_hash"), "word", "left"
    )
    # Use the mean rather than the sum so that duplicate texts do not inflate the gain.
    gain = expr("_n_rare * avg(ln(coalesce(uses, 0) + 1)) AS _gain")
    return words_with_counts.groupBy("_text_hash", "_n_rare").agg(gain)


def _build_lexicon(word_counts: DataFrame, vocab_size: int) -> Lexicon:
    top_words = (
        word_counts.orderBy(desc("uses"), "word")
        .limit(vocab_size - PAD_TOKEN_ID - 1)
        .toArrow()
    )
    frequent_hashes = top_words["word"].to_numpy()
    frequent_counts = top_words["uses"].to_numpy()
    class_stats = word_counts.groupBy(pmod("word", lit(RARE_CLASSES))).agg(
        F.sum("uses"), count("*")
    )
    token_counts = np.zeros(vocab_size, np.int64)
    class_sizes = np.zeros(RARE_CLASSES, np.int64)
    for suffix_class, n_occurrences, n_distinct in class_stats.collect():
        token_counts[suffix_class], class_sizes[suffix_class] = (
            n_occurrences,
            n_distinct,
        )
    np.subtract.at(token_counts, frequent_hashes % RARE_CLASSES, frequent_counts)
    np.subtract.at(class_sizes, frequent_hashes % RARE_CLASSES, 1)
    token_counts[PAD_TOKEN_ID + 1 :][: len(frequent_hashes)] = frequent_counts
    return Lexicon(frequent_hashes, token_counts, class_sizes)


def _train_and_average(
    model: MaskedModel, tokens_df: DataFrame, learning_rate: float, seed: int
) -> MaskedModel:
    """Train a copy of the weights in each task, then average the copies weighted by token count."""
    network = model.network
    shapes = model.weights.shapes
    broadcast_weights = tokens_df.sparkSession.sparkContext.broadcast(
        model.weights.vector
    )

    def train_partition(batches: Batches) -> np.ndarray:
        weights = Weights(shapes, broadcast_weights.value)
        n_tokens = 0
        optimizer = Adam(weights.vector)
        rng = np.random.default_rng(seed)
        for batch in sliced(batches, _TEXT_SLICE_BYTES, by="ids"):
            data, offsets = get_bytes_and_offsets(batch["ids"])
            sequences, positions = _build_padded_sequences(
                data.view("<u2"), offsets // 2, network.reach
            )
            for minibatch in _iter_batches(sequences[rng.permutation(len(sequences))]):
                optimizer.descend(
                    network.gradient(weights, minibatch, PAD_TOKEN_ID).vector,
                    learning_rate,
                )
            n_tokens += len(positions)
        return n_tokens * np.append(weights.vector.astype(np.float64), 1)

    totals = sum_over_tasks(tokens_df, train_partition, len(model.weights.vector) + 1)
    broadcast_weights.destroy()
    return (
        replace(model, weights=Weights(shapes, totals[:-1] / totals[-1]))
        if totals[-1]
        else model
    )


def _build_padded_sequences(
    tokens: np.ndarray, offsets: np.ndarray, context_radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into fixed-length sequences, padded so that no context window spans two texts.

    Returns the sequences and each token's position in their flattened prediction targets.
    """
    positions = np.arange(len(tokens)) + context_radius * offsets_to_row_indices(
        offsets
    )
    n_sequences = (len(tokens) + context_radius * len(offsets)) // _RUN_TOKENS + 1
    padded = np.full(
        n_sequences * _RUN_TOKENS + 2 * context_radius, PAD_TOKEN_ID, np.uint16
    )
    padded[positions + context_radius] = tokens
    return (
        sliding_window_view(padded, _RUN_TOKENS + 2 * context_radius)[::_RUN_TOKENS],
        positions,
    )


def _iter_batches(sequences: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(sequences), _BATCH_RUNS):
        yield sequences[start : start + _BATCH_RUNS].astype(np.intp)
