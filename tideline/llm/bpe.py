"""Byte-pair encoding (BPE) and decoding, using a segment tree to find the next merge.

Each leaf represents a symbol and its right neighbour, and stores ``rank * width + position``.
Each internal node stores the minimum of its children, so the root is the leftmost lowest-rank pair.
A merge updates three leaves in O(log n) each, so encoding a piece of n bytes takes O(n log n).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm import tokenizer
from tideline.llm.batches import (
    binary_array,
    bytes_of,
    list_array,
    segment_ids,
    ranges,
    clean_text,
    with_arrow_columns,
)
from tideline.llm.words import sum_per_text

# Sentinel that pads both ends of a piece and marks symbols merged into their left neighbour.
_GAP = -1
# With fewer pieces than this in a size bucket, a plain loop is faster than vectorized operations.
_MIN_VECTORIZED_PIECES = 24


def encode(docs_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize ``text`` into ``ids``, matching the tokenizers library without adding special tokens or truncating.

    Null or empty text produces an empty array. All rows and columns are preserved, except that an existing
    ``ids`` column is replaced. Empty input gives empty output. No shuffle is needed. Each text is processed
    whole, using about 20x its size in memory.
    """
    encoder, _ = _load_codec(tokenizer_file)
    return with_arrow_columns(
        docs_df,
        clean_text("text"),
        lambda ids: {"ids": ids},
        "ids array<int>",
        cut=encoder,
    )


def decode(encoded_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``ids``, including special tokens, and add or replace the ``decoded`` column.

    A null array is treated as empty, and null or unknown ids are skipped.
    """
    _, decoder = _load_codec(tokenizer_file)
    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array().cast("array<int>"))
    return with_arrow_columns(
        encoded_df,
        ids,
        lambda id_lists: {"decoded": decoder(id_lists)},
        "decoded string",
    )


def round_trip(docs_df: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode in one pass, adding ``packed_ids`` (little-endian uint32 bytes) and ``decoded``.

    Both are empty for null or empty text. All rows are preserved, and existing columns with those names are replaced.
    """
    encoder, decoder = _load_codec(tokenizer_file)

    def pack_and_decode(ids: pa.ListArray) -> dict:
        packed = binary_array(
            ids.values.to_numpy().astype("<u4"),
            4 * ids.offsets.to_numpy().astype(np.int64),
        )
        return {"packed_ids": packed, "decoded": decoder(ids)}

    return with_arrow_columns(
        docs_df,
        clean_text("text"),
        pack_and_decode,
        "packed_ids binary, decoded string",
        cut=encoder,
    )


def with_checksums(round_trip_df: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` to the result of ``round_trip``."""
    checksums = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return round_trip_df.withColumns(
        {"n_tokens": F.expr("length(packed_ids) div 4"), **checksums}
    )


class BpeMerger:
    """Callable that applies a vocabulary's ranked merges to convert pre-tokenized pieces to token ids."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._byte_ids = np.array(
            [vocab[char] for char in tokenizer.get_byte_level_alphabet()]
        )
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in tokenizer.get_byte_level_alphabet()]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        self._rank_of = {
            (vocab[left] << 32) + vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._no_rank = len(pairs)
        self._pair_index = pd.Index(list(self._rank_of), np.int64)
        self._ranks = np.array([*self._rank_of.values(), self._no_rank])

    def __call__(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = bytes_of(pieces)
        lengths = np.diff(offsets)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        heights = np.ceil(np.log2(lengths + 2)).astype(int)
        for height in np.unique(heights).tolist():
            bucket = np.flatnonzero(heights == height)
            flat_indices = ranges(offsets[bucket], lengths[bucket])
            padded_indices = segment_ids(lengths[bucket]), ranges(
                np.ones_like(bucket), lengths[bucket]
            )
            rows = np.full((len(bucket), 1 << height), _GAP)
            rows[padded_indices] = symbols[flat_indices]
            trees = self._build_trees(rows)
            if len(rows) >= _MIN_VECTORIZED_PIECES:
                self._merge_in_step(rows, trees)
            else:
                rows = np.array(
                    list(map(self._merge_one, rows.tolist(), trees.tolist()))
                )
            symbols[flat_indices] = rows[padded_indices]
        return symbols[symbols != _GAP], sum_per_text(symbols != _GAP, lengths)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pair_index.get_indexer((left << 32) + right)]

    def _build_trees(self, rows: np.ndarray) -> np.ndarray:
        """Build a segment tree per row of symbols. The root is node 1, and node n has children 2n and 2n + 1."""
        n_rows, width = rows.shape
        trees = np.zeros((n_rows, 2 * width), np.int64)
        ranks = self._rank(rows.ravel(), np.roll(rows.ravel(), -1)).reshape(rows.shape)
        trees[:, width:] = ranks * width + np.arange(width)
        while width := width // 2:
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )
        return trees

    def _merge_one(self, symbols: list[int], tree: list[int]) -> list[int]:
        width = len(symbols)
        prev_idx = list(range(-1, width - 1))
        next_idx = list(range(1, width + 1))
        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), _GAP
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for position in (prev_idx[left], left, right):
                rank = self._rank_of.get(
                    (symbols[position] << 32) + symbols[next_idx[position]],
                    self._no_rank,
                )
                node = width + position
                tree[node] = min_key = rank * width + position
                while node > 1:
                    min_key = min(min_key, tree[node ^ 1])
                    node >>= 1
                    tree[node] = min_key
        return symbols

    def _merge_in_step(self, rows: np.ndarray, trees: np.ndarray) -> None:
        """Vectorized, in-place version of ``_merge_one``. Each iteration applies one merge per unfinished piece."""
        width = rows.shape[1]
        symbols = rows.ravel()
        tree = trees.ravel()
        prev_idx = np.arange(-1, rows.size - 1)
        next_idx = np.arange(1, rows.size + 1)
        row_offsets = np.arange(0, rows.size, width)
        while len(
            row_offsets := row_offsets[
                tree[2 * row_offsets + 1] < self._no_rank * width
            ]
        ):
            tree_offsets = 2 * row_offsets
            rank, left = np.divmod(tree[tree_offsets + 1], width)
            left += row_offsets
            right = next_idx[left]
            symbols[left], symbols[right] = self._merged[rank], _GAP
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for idx in (prev_idx[left], left, right):
                position = idx - row_offsets
                node = width + position
                tree[tree_offsets + node] = min_key = (
                    self._rank(symbols[idx], symbols[next_idx[idx]]) * width + position
                )
                for _ in range(width.bit_length() - 1):
                    min_key = np.minimum(min_key, tree[tree_offsets + (node ^ 1)])
                    node >>= 1
                    tree[tree_offsets + node] = min_key


class Decoder:
    """Decodes lists of token ids to strings. If the tokenizer has no decoder, tokens are joined with spaces."""

    def __init__(self, config: dict):
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        char_to_byte = (
            {c: byte for byte, c in enumerate(tokenizer.get_byte_level_alphabet())}
            if decoder_type
            else {}
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        self._tokens = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        self._is_known = np.append(
            self._tokens.is_valid().to_numpy(zero_copy_only=False), False
        )
        self._byte_level = decoder_type is not None

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = self._is_known[np.clip(ids, -1, len(self._tokens))]
        counts = sum_per_text(is_known, pc.list_value_length(id_lists).to_numpy())
        separator = pa.scalar(b"" if self._byte_level else b" ", pa.large_binary())
        joined = pc.binary_join(
            list_array(self._tokens.take(ids[is_known]), counts), separator
        )
        if self._byte_level:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.large_string())


def _load_codec(tokenizer_file: str | None) -> tuple[tokenizer.Encoder, Decoder]:
    hf_tokenizer, config = tokenizer.load(tokenizer_file)
    return tokenizer.Encoder(hf_tokenizer, config, BpeMerger(config["model"])), Decoder(
        config
    )
