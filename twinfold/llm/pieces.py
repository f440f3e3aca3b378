"""SentencePiece encoding and decoding with the unigram model.

Text is segmented into the pieces with the highest total log score (Kudo, "Subword regularization",
ACL 2018). Pieces are stored with the whitespace marker replaced by a space. A literal marker in the
input therefore matches no piece and is encoded with byte fallback, so any text round-trips exactly.
No Unicode normalization is applied.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from twinfold.llm.arrays import (
    lengths_to_offsets,
    flatten_list_column,
    to_list_array,
    batch_slices,
    concat_ranges,
    segment_sums,
)
from twinfold.llm.double_array import DoubleArrayTrie
from twinfold.llm.texts import (
    Columns,
    add_columns,
    bytes_to_binary_array,
    texts_to_bytes,
)

# SentencePiece conventions: the whitespace marker, the decoded text of the unknown piece, and the
# penalty for an out-of-vocabulary character relative to the lowest-scoring piece.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

_SPACE = ord(" ")
_LATTICE_BYTES = 50_000


@dataclass(frozen=True)
class PieceModel:
    """A tokenizer model: bytes and log score per piece ID, a piece trie, and byte fallback IDs."""

    surfaces: pa.Array
    scores: np.ndarray
    trie: DoubleArrayTrie
    byte_ids: np.ndarray
    unknown_score: float
    adds_space: bool
    spans_words: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a SentencePiece ``.model`` file, which must have byte fallback enabled.

        BPE models list pieces by merge rank and their scores are not probabilities, so their log
        probabilities are derived from the ranks using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        surfaces, normal_ids, byte_ids = [], [], {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(
                    bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                )
                byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces.append(UNKNOWN_TEXT.encode())
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                normal_ids.append(piece_id)
        if len(byte_ids) < 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text."
            )
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(processor))]
        )
        if not _is_unigram_model(processor):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(weights / weights.sum())
        return cls(
            pa.array(surfaces, pa.large_binary()),
            scores,
            DoubleArrayTrie.build(
                {surfaces[piece_id]: piece_id for piece_id in normal_ids}
            ),
            np.array([byte_ids[byte] for byte in range(256)], np.int32),
            scores[normal_ids].min() - UNKNOWN_PENALTY,
            adds_space=processor.normalize("a").startswith(SPACE_MARKER),
            spans_words=any(
                b" " in surfaces[piece_id].lstrip(b" ") for piece_id in normal_ids
            ),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened piece IDs and per-text offsets, segmenting each distinct word once."""
        data, offsets = texts_to_bytes(texts)
        if self.adds_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], _SPACE)
            offsets = offsets + lengths_to_offsets(non_empty)
        splits = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            splits[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        words = bytes_to_binary_array(data, splits).dictionary_encode()
        word_indices = words.indices.to_numpy()
        piece_ids, piece_offsets = self._segment(words.dictionary)
        counts = np.diff(piece_offsets)[word_indices]
        ids = piece_ids[concat_ranges(piece_offsets[word_indices], counts)]
        return ids, lengths_to_offsets(counts)[np.searchsorted(splits, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each ID sequence to bytes, stripping the leading space added by encoding."""
        data, piece_offsets = texts_to_bytes(self.surfaces.take(ids))
        offsets = piece_offsets[offsets]
        has_prefix = (np.diff(offsets) > 0) & self.adds_space
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == _SPACE
        return bytes_to_binary_array(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )

    def _segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return piece IDs and per-word offsets, batching so each lattice fits in the CPU cache."""
        slices = batch_slices(texts_to_bytes(words)[1], _LATTICE_BYTES)
        paths = [
            self._viterbi(*texts_to_bytes(words[word_slice])) for word_slice in slices
        ]
        return flatten_list_column(pa.chunked_array(paths, pa.list_(pa.int32())))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the start, end, ID and score of every piece match and byte fallback edge.

        Fallback edges are added for characters that have no single-character piece.
        """
        starts, ends, piece_ids = self.trie.matches(data, offsets)
        is_char_start = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_char_start)
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[
            char_indices[starts[char_indices[starts] == char_indices[ends - 1]]]
        ] = True
        oov_positions = np.flatnonzero(~has_piece[char_indices])
        fallback_edges = (
            oov_positions,
            oov_positions + 1,
            self.byte_ids[data[oov_positions]],
            self.unknown_score * is_char_start[oov_positions],
        )
        piece_edges = starts, ends, piece_ids, self.scores[piece_ids]
        return [
            np.concatenate(pair)
            for pair in zip(piece_edges, fallback_edges, strict=True)
        ]

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the piece IDs on the highest-scoring path for each word.

        Positions that no piece crosses split the lattice into independent segments, which are
        processed together in vectorized steps.
        """
        starts, ends, piece_ids, scores = self._lattice(data, offsets)
        positions = np.arange(len(data) + 1)
        max_ends = np.zeros(len(positions), np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) <= positions
        depths = (positions - np.maximum.accumulate(positions * is_boundary))[starts]

        best_score = np.full(len(positions), -np.inf)
        best_edge = np.zeros(len(positions), np.int64)
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), stable=True
        )
        for depth, edges in enumerate(
            np.split(depth_order, np.cumsum(np.bincount(depths))[:-1])
        ):
            path_scores = (
                scores[edges] + best_score[starts[edges]] if depth else scores[edges]
            )
            improved = np.flatnonzero(path_scores > best_score[ends[edges]])
            edges = edges[improved]
            best_score[ends[edges]], best_edge[ends[edges]] = (
                path_scores[improved],
                edges,
            )

        path_ids = np.full(len(data), -1, np.int32)
        backtrack_positions = np.flatnonzero(is_boundary)[1:]
        while len(backtrack_positions):
            edges = best_edge[backtrack_positions]
            path_ids[starts[edges]] = piece_ids[edges]
            backtrack_positions = starts[edges[depths[edges] > 0]]
        piece_starts = np.flatnonzero(path_ids >= 0)
        return to_list_array(
            np.searchsorted(piece_starts, offsets), path_ids[piece_starts]
        )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip``.

    ``n_byte_tokens`` counts byte fallback tokens, and ``round_trip`` is true if the IDs decode to
    the original text. Null or empty text has no tokens. Ties between paths are broken in favor of
    the longer last piece. Rows are encoded independently, and a very long row needs tens of bytes
    of memory per input byte. Other columns are preserved unless they share a name with an added
    column. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_serialize_model(model))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokenizer = _deserialize_model(broadcast_model.value)
        ids, offsets = tokenizer.encode(batch["text"])
        return {
            "token_ids": to_list_array(offsets, ids),
            "n_tokens": np.diff(offsets),
            "n_byte_tokens": segment_sums(
                np.isin(ids, tokenizer.byte_ids, kind="table"), offsets
            ),
            "round_trip": pc.equal(
                tokenizer.decode(ids, offsets),
                bytes_to_binary_array(*texts_to_bytes(batch["text"])),
            ),
        }

    schema = "token_ids array<int>, n_tokens bigint, n_byte_tokens bigint, round_trip boolean"
    return add_columns(docs, encode_batch, schema, "text")


def decode_tokens(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null list is treated as empty. Null and out-of-range IDs are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(_serialize_model(model))

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        tokenizer = _deserialize_model(broadcast_model.value)
        ids, offsets = flatten_list_column(batch["token_ids"], null=-1)
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(tokenizer.surfaces)))
        texts = tokenizer.decode(
            ids[valid_indices], np.searchsorted(valid_indices, offsets)
        )
        return {"text": [text.decode(errors="replace") for text in texts.to_pylist()]}

    return add_columns(df, decode_batch, "text string", "token_ids")


def _is_unigram_model(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library does not expose the type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False


def _serialize_model(model: PieceModel) -> dict[str, Any]:
    """Convert the model to a dict that workers can unpickle without this package installed."""
    return {**vars(model), "trie": list(model.trie)}


def _deserialize_model(state: dict[str, Any]) -> PieceModel:
    return PieceModel(**{**state, "trie": DoubleArrayTrie(*state["trie"])})
