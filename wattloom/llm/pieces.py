"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo, ACL 2018).

A text's lattice has an edge for every occurrence of a piece. Forward filtering sums the weight of all paths up to
each byte; backward sampling then draws one path with its exact probability. The lattice splits into independent chunks
wherever no piece spans two adjacent bytes, so it is filtered once per distinct chunk and sampled once per occurrence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from wattloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    mix64,
    unpack_binary,
)
from wattloom.llm.batches import Columns, with_arrow_columns
from wattloom.llm.words import sliding_int_view

_SPACE_MARK = "▁"
_NONE = -1


@dataclass(frozen=True)
class _SuffixTrie:
    """A double-array trie of reversed pieces. Node ``base[n] + byte`` is a child of ``n`` if its ``parent`` is ``n``."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def build(cls, vocab: dict[bytes, int]) -> "_SuffixTrie":
        transitions: dict[bytes, set[int]] = {}
        for piece in vocab:
            for i, byte in enumerate(piece):
                transitions.setdefault(piece[i + 1 :], set()).add(byte)
        size = 2 * 256 + sum(
            max(child_bytes) - min(child_bytes) + 1
            for child_bytes in transitions.values()
        )
        trie = cls(
            np.zeros(size, np.int32),
            np.full(size, _NONE, np.int32),
            np.full(size, _NONE, np.int32),
        )
        nodes, next_free = {b"": 0}, 256
        for suffix in sorted(transitions, key=len):
            node, child_bytes = nodes[suffix], transitions[suffix]
            trie.base[node] = base = next_free - min(child_bytes)
            next_free = base + max(child_bytes) + 1
            for byte in child_bytes:
                child_suffix = bytes([byte]) + suffix
                nodes[child_suffix] = base + byte
                trie.parent[base + byte], trie.piece[base + byte] = node, vocab.get(
                    child_suffix, _NONE
                )
        return trie


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary as arrays indexed by piece id.

    ``shorter`` links the pieces that end at the same position, from longest to shortest. ``joined`` flags each
    byte pair that a piece or multi-byte character can span.
    """

    spellings: pa.Array
    lengths: np.ndarray
    log_probs: np.ndarray
    shorter: np.ndarray
    byte_pieces: np.ndarray
    joined: np.ndarray
    trie: _SuffixTrie
    leading_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. Byte fallback is required so that any text can be encoded.

        A unigram model's scores are log probabilities. A BPE model has only merge ranks, so its pieces get Zipf
        probabilities by rank.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(processor.is_byte(byte_pieces.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so decoding could lose text"
            )
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }

        pieces = [b""] * len(processor)
        shorter = np.full(len(processor), _NONE)
        can_span = np.zeros((256, 256), bool)
        can_span[0x80:0xC0] = True
        for byte, piece_id in enumerate(byte_pieces):
            pieces[piece_id] = bytes([byte])
        for piece, piece_id in vocab.items():
            pieces[piece_id] = piece
            can_span[list(piece[1:]), list(piece[:-1])] = True
            fallback = _NONE if len(piece.decode()) == 1 else byte_pieces[piece[-1]]
            suffixes = (piece[i:] for i in range(1, len(piece)))
            shorter[piece_id] = next(
                (vocab[suffix] for suffix in suffixes if suffix in vocab), fallback
            )

        normal_ids = list(vocab.values())
        scores = _log_probabilities(np.array(processor.get_score(normal_ids)))
        log_probs = np.full(len(processor), scores.min())
        log_probs[normal_ids] = scores
        return cls(
            spellings=pa.array(pieces, pa.binary()),
            lengths=np.array([len(piece) for piece in pieces]),
            log_probs=log_probs,
            shorter=shorter,
            byte_pieces=byte_pieces,
            joined=can_span.ravel(),
            trie=_SuffixTrie.build(vocab),
            leading_space=processor.normalize("a").startswith(_SPACE_MARK),
        )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    key_col: Column | str = "doc_id",
    alpha: float = 0.5,
    seed: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Add sampled ``piece_ids`` for each full text, ``n_pieces``, and ``lossless`` (whether the text round-trips).

    A segmentation is sampled in proportion to its probability to the power ``alpha``. Sampling depends only on the
    text, ``key_col`` and ``seed``, so it is deterministic across reruns, task retries and duplicate rows. Null keys are
    valid. Texts are not normalised, and out-of-vocabulary characters use byte fallback. Null text gives null ids, empty
    text no ids, and empty input an empty result. Other columns are preserved unless they share a name with a new one.
    """

    def encode(texts: pa.Array, keys: pa.Array) -> Columns:
        piece_ids, offsets = _sample_segmentations(
            model, texts, keys.to_numpy().view(np.uint64), alpha
        )
        encoded = to_list_array(piece_ids, offsets, texts.is_null())
        is_lossless = pc.equal(
            _decode_texts(model, encoded), texts.cast(pa.binary())
        ).fill_null(True)
        return {
            "piece_ids": encoded,
            "n_pieces": np.diff(offsets),
            "lossless": is_lossless,
        }

    schema = "piece_ids ARRAY<INT>, n_pieces BIGINT, lossless BOOLEAN"
    return with_arrow_columns(
        docs, encode, schema, text_col, xxhash64(key_col, lit(seed))
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into the ``text`` column. A null list gives null; null, control and unknown ids are skipped."""
    decoded = with_arrow_columns(
        df,
        lambda encoded: {"text": _decode_texts(model, encoded)},
        "text BINARY",
        ids_col,
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if not np.array_equal(scores, scores.round()):
        return scores
    zipf = 1 / (1.0 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(zipf / zipf.sum())


def _decode_texts(model: PieceModel, encoded: pa.Array) -> pa.Array:
    ids = encoded.flatten().fill_null(_NONE).to_numpy()
    data, piece_offsets = unpack_binary(
        model.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(model.lengths)))
        )
    )
    texts = to_binary_array(
        data,
        piece_offsets[
            lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ],
    )
    if model.leading_space:
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
    return pc.if_else(encoded.is_valid(), texts, None)


def _sample_segmentations(
    model: PieceModel, texts: pa.Array, keys: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    if model.leading_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    data, offsets = unpack_binary(texts)
    is_boundary = np.append(True, ~model.joined[sliding_int_view(data, np.uint16)])
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    lattice = _Lattice(model, *unpack_binary(chunks.dictionary), alpha)

    # Each random number is a hash of the row's key and the sampled piece's end offset within the text.
    seeds = np.repeat(
        keys - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA,
        np.diff(np.searchsorted(chunk_offsets, offsets)),
    )
    ends = chunk_offsets[1:]
    nodes = lattice.finals[chunks.indices.to_numpy()]
    piece_id_by_end = np.full(len(data) + 1, _NONE, np.int32)
    while len(nodes):
        uniform = (mix64(seeds + ends.view(np.uint64) * GOLDEN_GAMMA) >> 11).view(
            np.int64
        ) * 2.0**-53
        piece_id_by_end[ends] = piece_ids = lattice.draw(nodes, uniform)
        lengths = model.lengths[piece_ids]
        nodes = nodes - lengths
        active = np.flatnonzero(lattice.inner[nodes])
        ends = (ends - lengths)[active]
        nodes = nodes[active]
        seeds = seeds[active]
    ends = np.flatnonzero(piece_id_by_end != _NONE)
    return piece_id_by_end[ends], np.searchsorted(ends, offsets, side="right")


class _Lattice:
    """Forward-filtered lattices for a batch of text chunks. Each has a start node followed by one node per byte."""

    def __init__(
        self, model: PieceModel, data: np.ndarray, offsets: np.ndarray, alpha: float
    ):
        self.model = model
        self.weights = alpha * model.log_probs
        starts = offsets[:-1] + np.arange(len(offsets) - 1)
        self.finals = starts + np.diff(offsets)
        self.inner = np.ones(len(data) + len(offsets), bool)
        self.inner[starts] = self.inner[-1] = False
        self.longest = self._longest_pieces(data)
        self.forward = np.zeros(len(self.inner))
        nodes = starts + 1
        while len(nodes):
            self.forward[nodes] = self._log_total(nodes)
            nodes = nodes[self.inner[nodes + 1]] + 1

    def draw(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample one incoming edge per node, in proportion to the total weight of the paths ending in that edge."""
        piece_ids = sampled_ids = self.longest[nodes]
        rows = np.arange(len(nodes))
        while len(rows):
            uniform = uniform - np.exp(
                self._log_weight(nodes, piece_ids) - self.forward[nodes]
            )
            piece_ids = self.model.shorter[piece_ids]
            active = np.flatnonzero((uniform >= 0) & (piece_ids != _NONE))
            rows = rows[active]
            nodes = nodes[active]
            piece_ids = piece_ids[active]
            uniform = uniform[active]
            sampled_ids[rows] = piece_ids
        return sampled_ids

    def _longest_pieces(self, data: np.ndarray) -> np.ndarray:
        trie = self.model.trie
        ends = positions = np.flatnonzero(self.inner)
        node_bytes = np.zeros(len(self.inner), np.int64)
        node_bytes[ends] = data
        longest = self.model.byte_pieces[node_bytes]
        states = np.zeros(len(ends), np.int64)
        while len(ends):
            children = trie.base[states] + node_bytes[positions]
            active = np.flatnonzero(
                (trie.parent[children] == states) & self.inner[positions]
            )
            ends = ends[active]
            positions = positions[active] - 1
            states = children[active]
            piece_ids = trie.piece[states]
            longest[ends] = np.where(piece_ids == _NONE, longest[ends], piece_ids)
        return longest

    def _log_weight(self, nodes: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return (
            self.forward[nodes - self.model.lengths[piece_ids]]
            + self.weights[piece_ids]
        )

    def _log_total(self, nodes: np.ndarray) -> np.ndarray:
        piece_ids = self.longest[nodes]
        rows = np.arange(len(nodes))
        total = self._log_weight(nodes, piece_ids)
        while len(active := np.flatnonzero(self.model.shorter[piece_ids] != _NONE)):
            rows = rows[active]
            nodes = nodes[active]
            piece_ids = self.model.shorter[piece_ids[active]]
            total[rows] = np.logaddexp(total[rows], self._log_weight(nodes, piece_ids))
        return total
