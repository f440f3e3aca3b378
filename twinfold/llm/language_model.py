"""Train a hidden Markov language model on a corpus with Baum-Welch, and score texts with it.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
Every training token has its own emission probability in every state, and some probability mass is
reserved for out-of-vocabulary words. The model is thus a distribution over the same tokens as the
add-one unigram baseline reported alongside it.

No machine holds the whole vocabulary. Texts are stored in blocks, which are partitioned once and
never reshuffled, and tokens are hash-partitioned into buckets. In each pass a block receives the
emission probabilities of its distinct tokens from their buckets, and returns its expected counts in
the same order, so the tokens themselves are shuffled only once. During training, a token's values
are quantized to their maximum plus a 16-bit fraction of it per state, which preserves five digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import (
    lengths_to_offsets,
    flatten_list_column,
    to_list_array,
    mix64,
    run_offsets,
    run_start_mask,
    segment_sums,
)
from twinfold.llm.blocks import (
    PACKED_SCHEMA,
    Blocks,
    serialize_block,
    cogroup_blocks,
    deserialize_block,
)
from twinfold.llm.hidden_markov import SEGMENT_TOKENS, HiddenMarkovModel
from twinfold.llm.parcels import (
    hash_to_bucket,
    from_binary_chunks,
    map_groups,
    map_rows,
    map_slices,
    store_large_rows,
    checkpoint_partitioned,
    to_binary_chunks,
)
from twinfold.llm.texts import (
    Columns,
    add_columns,
    hashes_of,
    slice_batches,
    split_words,
    texts_to_bytes,
)
from twinfold.session import IntermediateTables, shuffles_released

END_TOKEN = b" "

BLOCK_BYTES = 32_000_000
ENTRIES_PER_BUCKET = 100_000
_SEED_TOKENS = 200
_SEED_NOISE = 0.2
_SELF_TRANSITION_PROB = 0.9
_UNIGRAM_WEIGHT = 0.02
_QUANTIZATION_SCALE = 65_535

# The training counts of a bucket's tokens and, per listed block, the indices of the tokens it uses.
_BUCKET_SCHEMA = (
    "bucket bigint, counts binary, blocks array<bigint>, places array<binary>"
)
_BUCKET_COLUMNS = ["bucket", "counts", "blocks", "places"]
# Adds a weight per token and state. ``totals`` holds each state's initial count, transition counts
# and total weight.
_WEIGHTED_BUCKET_SCHEMA = f"{_BUCKET_SCHEMA}, weights binary, totals array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Every iteration uses every training text in full; ``segment_tokens`` only affects performance.
    Each state's emissions are smoothed with ``prior_tokens`` pseudo-counts from the unigram model.
    """

    n_states: int = 12
    n_iterations: int = 5
    segment_tokens: int = SEGMENT_TOKENS
    prior_tokens: float = 2000.0


class Corpus(NamedTuple):
    """Encoded texts in ``blocks``, the vocabulary in ``buckets``, and training set token counts."""

    blocks: Blocks
    buckets: DataFrame
    n_buckets: int
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_total(self) -> int:
        return self.n_tokens + self.n_distinct + 1


class Model(NamedTuple):
    """HMM parameters. Emissions mix a token's weight in ``buckets`` and its unigram probability."""

    initial: np.ndarray
    transition: np.ndarray
    buckets: DataFrame
    weight_factors: np.ndarray
    unigram_factors: np.ndarray


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and the log10 probability of the text under the add-one unigram
    model (``unigram_score``) and under the hidden Markov model (``score``).

    A null text is treated as empty and has only the end token. A null condition is treated as
    false. Duplicate rows are each counted and scored, other columns are ignored, and empty input
    gives empty output. Without any training text, every probability is 1. A task holds
    ``block_bytes`` of text at a time, or a single longer text, using tens of bytes of memory per
    input byte. The block size affects the result only through rounding.
    """
    docs = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    with shuffles_released(docs.sparkSession):
        corpus = encode(docs, block_bytes)
        model = train(corpus, _seed_weights(docs, config.n_states), config)
    return _score_blocks(
        corpus, model, config.segment_tokens, docs.drop("text").schema.toDDL()
    )


def encode(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Corpus:
    """Encode each ``text`` as ``symbols``: indices into its block's hash-sorted vocabulary."""
    blocks = map_slices(
        docs, _encode_block, f"{PACKED_SCHEMA}, terms binary", block_bytes
    )
    with IntermediateTables(docs.sparkSession) as unpartitioned:
        blocks, block_metrics = store_large_rows(
            blocks.withColumn("block", F.monotonically_increasing_id()),
            n_entries=F.expr("coalesce(sum(weight), 0)"),
        )
    n_buckets = block_metrics["n_entries"] // ENTRIES_PER_BUCKET + 1

    def partition_terms(block: pa.RecordBatch) -> Columns:
        terms = deserialize_block(block["terms"][0])
        buckets = hash_to_bucket(hashes_of(terms["term"]), n_buckets)
        offsets = run_offsets(run_start_mask(buckets))
        return {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "bucket": buckets[offsets[:-1]],
            "terms": pc.binary_join(to_list_array(offsets, terms["term"]), b"\n"),
            "counts": to_binary_chunks(terms["count"].to_numpy(), offsets),
        }

    chunk_schema = "block bigint, bucket bigint, terms binary, counts binary"
    buckets, token_metrics = store_large_rows(
        map_rows(blocks.select("block", "terms"), partition_terms, chunk_schema)
        .groupBy("bucket")
        .applyInArrow(
            _build_bucket,
            f"{_BUCKET_SCHEMA}, terms binary, n_tokens bigint, n_distinct bigint",
        ),
        n_tokens=F.expr("coalesce(sum(n_tokens), 0)"),
        n_distinct=F.expr("coalesce(sum(n_distinct), 0)"),
    )
    texts = checkpoint_partitioned(blocks.select("block", "payload"), "block")
    unpartitioned.release()
    return Corpus(
        Blocks(texts, block_metrics["n_entries"]), buckets, n_buckets, **token_metrics
    )


def train(corpus: Corpus, seed_weights: DataFrame, config: TrainingConfig) -> Model:
    """Run Baum-Welch, starting from sticky states and the given ``seed_weights``.

    See ``init_token_weights`` for the seed format. Each iteration's count table is released once
    the next one is materialized.
    """
    spark = seed_weights.sparkSession
    n_states = config.n_states
    with IntermediateTables(spark) as previous_tables:
        buckets, _ = store_large_rows(
            init_token_weights(corpus, seed_weights, n_states, _SEED_NOISE)
        )
    factors = 1 / (state_totals(buckets, n_states).emission + 1 - _SEED_NOISE)
    initial = np.full(n_states, 1 / n_states)
    transition = (
        _SELF_TRANSITION_PROB * np.eye(n_states)
        + (1 - _SELF_TRANSITION_PROB) / n_states
    )
    model = Model(initial, transition, buckets, factors, (1 - _SEED_NOISE) * factors)
    for _ in range(config.n_iterations):
        with IntermediateTables(spark) as current_tables:
            counts = compute_block_counts(corpus, model, config.segment_tokens)
            buckets, _ = store_large_rows(aggregate_counts(corpus, counts, n_states))
        previous_tables.release()
        previous_tables = current_tables
        totals = state_totals(buckets, n_states)
        factors = (1 - _UNIGRAM_WEIGHT) / (totals.emission + config.prior_tokens)
        model = Model(
            _normalize_counts(totals.initial + 1),
            _normalize_counts(totals.transition + 1),
            buckets,
            factors,
            config.prior_tokens * factors + _UNIGRAM_WEIGHT,
        )
    return model


def compute_block_counts(
    corpus: Corpus, model: Model, segment_tokens: int
) -> DataFrame:
    """Compute each block's expected counts (the Baum-Welch E-step), split by bucket.

    A block's initial and transition counts are sent to just one of its buckets.
    """
    chain_params = model.initial.astype(np.float32), model.transition.astype(np.float32)

    def count_block(block_id: int, rows: pa.RecordBatch, messages: pa.Table) -> Columns:
        messages = messages.sort_by("bucket")
        block_model = HiddenMarkovModel(
            *chain_params, _dequantize(messages["entries"], len(chain_params[0])).T
        )
        symbols, offsets = flatten_list_column(
            rows["symbols"].filter(pc.invert(rows["held_out"]))
        )
        counts = block_model.expected_counts(symbols, offsets, segment_tokens)
        chain_counts = [[] for _ in range(len(messages))]
        chain_counts[block_id % len(messages)] = (
            np.column_stack(counts[:2]).ravel().tolist()
        )
        weights = to_binary_chunks(
            _quantize(counts.emission.T),
            lengths_to_offsets(messages["n_entries"].to_numpy()),
        )
        key_columns = {name: messages[name] for name in ("block", "bucket")}
        return {**key_columns, "weights": weights, "moves": chain_counts}

    messages = _build_emission_messages(
        corpus, model, lambda _, emissions: _quantize(emissions)
    )
    schema = "block bigint, bucket bigint, weights binary, moves array<double>"
    return cogroup_blocks(corpus.blocks, messages, count_block, schema)


def aggregate_counts(corpus: Corpus, counts: DataFrame, n_states: int) -> DataFrame:
    """Sum the output of ``compute_block_counts`` per token and state into weighted buckets."""

    def sum_counts(bucket: pa.Table, parcels: pa.Table) -> Columns:
        token_indices = from_binary_chunks(bucket["places"][0].values, np.int32).astype(
            np.intp
        )
        partial_counts = _dequantize(parcels.sort_by("block")["weights"], n_states)
        weights = np.column_stack(
            [
                np.bincount(token_indices, state_counts)
                for state_counts in partial_counts.T
            ]
        )
        chain_counts = (
            flatten_list_column(parcels["moves"])[0]
            .reshape(-1, n_states, 1 + n_states)
            .sum(axis=0)
        )
        return _with_weights(bucket, weights, chain_counts)

    buckets = corpus.buckets.select(*_BUCKET_COLUMNS)
    return map_groups(buckets, counts, ["bucket"], sum_counts, _WEIGHTED_BUCKET_SCHEMA)


def state_totals(buckets: DataFrame, n_states: int) -> HiddenMarkovModel:
    """Sum each state's initial counts, transition counts and weights over weighted ``buckets``."""
    summed = buckets.select(F.posexplode("totals")).groupBy("pos").sum("col").toArrow()
    totals = np.zeros((n_states, n_states + 2))
    totals.flat[summed[0].to_numpy()] = summed[1].to_numpy()
    return HiddenMarkovModel(totals[:, 0], totals[:, 1:-1], totals[:, -1])


def init_token_weights(
    corpus: Corpus, seed_weights: DataFrame, n_states: int, noise: float = 0
) -> DataFrame:
    """Initialize weighted buckets from ``seed_weights`` rows of ``term``, ``state`` and ``weight``.

    Every training token also gets a random fraction of its unigram probability, ``noise`` on
    average.
    """
    n_buckets = corpus.n_buckets
    total = corpus.smoothed_total
    salts = np.random.default_rng(0).integers(2**64, size=n_states, dtype=np.uint64)

    def assign_bucket(rows: pa.RecordBatch) -> Columns:
        return {"bucket": hash_to_bucket(hashes_of(rows["term"]), n_buckets)}

    def init_bucket(bucket: pa.Table, seeds: pa.Table) -> Columns:
        terms = deserialize_block(bucket["terms"][0])["term"]
        counts = from_binary_chunks(bucket["counts"], np.int64)
        weights = mix64(mix64(hashes_of(terms)[:, None] ^ salts)) * (2 * noise / 2**64)
        weights *= np.where(counts > 0, counts + 1, 0)[:, None] / total
        seed_indices = (
            pc.index_in(seeds["term"], terms).to_numpy(),
            seeds["state"].to_numpy(),
        )
        weights[seed_indices] += seeds["weight"].to_numpy()
        return _with_weights(bucket, weights, np.zeros((n_states, 1 + n_states)))

    bucketed_seeds = add_columns(seed_weights, assign_bucket, "bucket bigint", "term")
    return map_groups(
        corpus.buckets, bucketed_seeds, ["bucket"], init_bucket, _WEIGHTED_BUCKET_SCHEMA
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the token ids, the offsets of each text, and the vocabulary that the ids index."""
    chunks, lengths = [], []
    for rows in slice_batches([pa.record_batch({"text": texts})]):
        words = split_words(rows["text"], lower=True)
        chunks.append(words.values.cast(pa.binary()).dictionary_encode())
        lengths.append(np.diff(words.bounds))
    encoded = pa.chunked_array(chunks).combine_chunks()
    offsets = lengths_to_offsets(np.concatenate(lengths))
    return (
        np.insert(encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary)),
        offsets + np.arange(len(offsets)),
        pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])]),
    )


def _encode_block(rows: pa.RecordBatch) -> Columns:
    token_ids, offsets, vocabulary = _tokenize(rows["text"])
    order = np.argsort(hashes_of(vocabulary))
    symbols = np.argsort(order).astype(np.int32)[token_ids]
    held_out = np.repeat(
        rows["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    counts = np.bincount(symbols[~held_out], minlength=len(order))
    encoded = rows.drop_columns("text").append_column(
        "symbols", to_list_array(offsets, symbols)
    )
    return {
        **serialize_block(encoded, len(order)),
        "terms": _serialize_columns(term=vocabulary.take(order), count=counts),
    }


def _build_bucket(parcels: pa.Table) -> pa.Table:
    parcels = parcels.sort_by("block")
    terms_by_block = pc.split_pattern(parcels["terms"].combine_chunks(), b"\n")
    terms = terms_by_block.flatten().dictionary_encode()
    token_indices = terms.indices.to_numpy()
    counts = np.bincount(
        token_indices, from_binary_chunks(parcels["counts"], np.int64)
    ).astype(np.int64)
    token_indices = to_binary_chunks(
        token_indices, lengths_to_offsets(terms_by_block.value_lengths().to_numpy())
    )
    return pa.table(
        {
            "bucket": parcels["bucket"][:1],
            "counts": [counts.tobytes()],
            "blocks": [parcels["block"].to_pylist()],
            "places": [token_indices.to_pylist()],
            "terms": _serialize_columns(term=terms.dictionary),
            "n_tokens": [int(counts.sum())],
            "n_distinct": [int(np.count_nonzero(counts))],
        }
    )


def _with_weights(
    bucket: pa.Table, weights: np.ndarray, chain_counts: np.ndarray
) -> Columns:
    return {
        **{name: bucket[name] for name in _BUCKET_COLUMNS},
        "weights": [weights.astype(np.float32).tobytes()],
        "totals": [np.column_stack([chain_counts, weights.sum(axis=0)]).ravel()],
    }


def _serialize_columns(**columns: pa.Array | np.ndarray) -> list[bytes]:
    return serialize_block(pa.record_batch(columns), 0)["payload"]


def _quantized_dtype(n_states: int) -> np.dtype:
    return np.dtype([("largest", "f4"), ("roots", "u2", (n_states,))])


def _quantize(values: np.ndarray) -> np.ndarray:
    """Quantize rows to 16 bits per value. The square root gives small values finer resolution."""
    by_state = np.ascontiguousarray(values.T, np.float32)
    quantized = np.empty(len(values), _quantized_dtype(len(by_state)))
    quantized["largest"] = max_values = by_state.max(
        axis=0, initial=np.finfo(np.float32).tiny
    )
    for state, row in enumerate(by_state):
        quantized["roots"][:, state] = np.maximum(
            np.rint(_QUANTIZATION_SCALE * np.sqrt(row / max_values)), row > 0
        )
    return quantized


def _dequantize(parcels: pa.ChunkedArray, n_states: int) -> np.ndarray:
    quantized = from_binary_chunks(parcels, _quantized_dtype(n_states))
    values = quantized["roots"] / np.float32(_QUANTIZATION_SCALE)
    values *= values
    values *= quantized["largest"][:, None]
    return values


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _seed_weights(docs: DataFrame, n_states: int) -> DataFrame:
    """Seed each state with the relative token frequencies of one training text, sampled by hash."""
    is_long = F.col("text").rlike(rf"\A\s*+(?:\S++\s++){{{_SEED_TOKENS - 2}}}\S")
    keyed = docs.filter("NOT held_out").select(
        "text", F.xxhash64("text", "doc_id").alias("key")
    )
    ordered = keyed.select("key", is_long.alias("is_long")).orderBy(
        F.desc("is_long"), "key"
    )
    keys = F.lit([row.key for row in ordered.limit(n_states).collect()]).cast(
        "array<bigint>"
    )
    seeds = keyed.withColumn("state", F.array_position(keys, F.col("key")) - 1).filter(
        "state >= 0"
    )

    def compute_term_frequencies(seed: pa.RecordBatch) -> Columns:
        token_ids, _, vocabulary = _tokenize(seed["text"])
        state = pa.repeat(seed["state"][0], len(vocabulary))
        return {
            "term": vocabulary,
            "state": state,
            "weight": np.bincount(token_ids) / len(token_ids),
        }

    return map_rows(
        seeds.dropDuplicates(["state"]),
        compute_term_frequencies,
        "term binary, state int, weight double",
    )


def _build_emission_messages(
    corpus: Corpus,
    model: Model,
    encode_entries: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Build one message per block and bucket, with ``entries`` for the block's tokens.

    ``encode_entries`` computes the entries from the tokens' counts and emission probabilities.
    """
    total, weight_factors, unigram_factors = corpus.smoothed_total, *model[-2:]

    def build_messages(bucket: pa.RecordBatch) -> Columns:
        counts = from_binary_chunks(bucket["counts"], np.int64)
        weights = from_binary_chunks(bucket["weights"], np.float32).reshape(
            len(counts), -1
        )
        emissions = weights * weight_factors + np.outer(
            (counts + 1) / total, unigram_factors
        )
        data, offsets = texts_to_bytes(bucket["places"][0].values)
        token_indices = data.view(np.int32)
        offsets = offsets // 4
        return {
            "block": bucket["blocks"][0].values,
            "bucket": pa.repeat(bucket["bucket"][0], len(offsets) - 1),
            "n_entries": np.diff(offsets),
            "entries": to_binary_chunks(
                encode_entries(counts, emissions).take(token_indices), offsets
            ),
        }

    message_schema = "block bigint, bucket bigint, n_entries bigint, entries binary"
    return map_rows(model.buckets.drop("totals"), build_messages, message_schema)


def _score_blocks(
    corpus: Corpus, model: Model, segment_tokens: int, passthrough_schema: str
) -> DataFrame:
    total = corpus.smoothed_total
    train_tokens = corpus.n_tokens
    chain_params = model[:2]
    entry_dtype = np.dtype([("count", "i8"), ("emissions", "f4", model.initial.shape)])

    def score_block(_: int, rows: pa.RecordBatch, messages: pa.Table) -> Columns:
        entries = from_binary_chunks(messages.sort_by("bucket")["entries"], entry_dtype)
        block_model = HiddenMarkovModel(
            *chain_params, entries["emissions"].astype(np.float64).T
        )
        (symbols, offsets), counts = (
            flatten_list_column(rows["symbols"]),
            entries["count"],
        )
        return {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums((counts > 0)[symbols], offsets),
            "train_tokens": np.full(len(rows), train_tokens),
            "unigram_score": segment_sums(
                np.log10((counts + 1) / total)[symbols], offsets
            ),
            "score": block_model.log10_likelihoods(symbols, offsets, segment_tokens),
        }

    messages = _build_emission_messages(
        corpus, model, lambda *columns: np.rec.fromarrays(columns, entry_dtype)
    )
    count_schema = "n_tokens bigint, n_known bigint, train_tokens bigint"
    schema = f"{passthrough_schema}, {count_schema}, unigram_score double, score double"
    return cogroup_blocks(corpus.blocks, messages, score_block, schema)
