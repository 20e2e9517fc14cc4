"""Tokenizer loading and pre-tokenization: split texts into the distinct pieces (pre-tokens) that BPE merges."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tideline.llm.batches import (
    binary_array,
    bytes_of,
    list_array,
    counts_to_offsets,
    slices,
)
from tideline.llm.words import WordSpans

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
# Bytes of text encoded per chunk. Larger chunks deduplicate more words, but use about 4x their size in memory.
POOL_BYTES = 20 << 20
# Size limit of the piece-to-token-ID cache. Frequent pieces appear early, so entries are never evicted.
MEMORY_BYTES = 24 << 20

# Maps an array of pieces to their flattened token IDs and the token count of each piece.
MergeFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Pipeline config of a tokenizer that drops whitespace, so a word's encoding is independent of its context.
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin and Cyrillic letters that are unchanged by NFC and lowercase to a single letter in every Unicode version.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x460)]))
).replace("İ", "")


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    """Return the path of a tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass the path of a tokenizer file, or set TOKENIZER_DIR to the folder that holds it"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_byte_level_alphabet() -> str:
    """Return the byte-level BPE character for each byte: itself if printable, otherwise an unused code point."""
    unused_codes = iter(range(256, 512))
    return "".join(
        chr(
            byte if chr(byte).isprintable() and byte != ord(" ") else next(unused_codes)
        )
        for byte in range(256)
    )


def load(path: str | None = None) -> tuple[Tokenizer, dict]:
    """Load a byte-level BPE tokenizer and its config from a ``tokenizers`` file. Only the driver needs the file."""
    content = Path(path or get_tokenizer_path()).read_text(encoding="utf-8")
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    last_step_type = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
    if (
        model["type"] != "BPE"
        or last_step_type != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return Tokenizer.from_str(content), config


class Encoder:
    """Encodes texts in chunks, applying ``merge_fn`` once to each distinct piece that is not already cached.

    Internally, the token IDs of a piece, word or text are packed into a single binary value so that Arrow can
    gather and concatenate them.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict, merge_fn: MergeFunction):
        self._merge = merge_fn
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")
        self._plain_marks = "".join(
            sorted(set(string.punctuation).difference(*self._special_ids))
        )
        self._byte_of_letter = {
            ord(char): byte for byte, char in enumerate(get_byte_level_alphabet())
        }
        self._wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORDWISE_PRE_TOKENIZERS
            and all(
                token.split() == [token] and not token.isalpha()
                for token in self._special_ids
            )
        )
        # Seed the cache with the empty piece, which has no token IDs.
        self._known_pieces = self._known_ids = pa.array([b""], pa.large_binary())

    def __call__(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text in batches, preserving input order."""
        for chunk in slices(texts, POOL_BYTES):
            for packed_ids in (
                self._by_words(chunk)
                if self._wordwise
                else map(self._by_library_steps, slices(chunk))
            ):
                data, offsets = bytes_of(packed_ids)
                yield list_array(data.view(np.int32), np.diff(offsets) // 4)
            _release_memory()

    def _by_words(self, chunk: pa.Array) -> Iterator[pa.Array]:
        # Dictionary-encode each slice separately first, so its hash table fits in the CPU cache.
        counts, dict_arrays = zip(
            *[
                (w.counts, w.as_array().dictionary_encode())
                for w in map(WordSpans.of, slices(chunk))
            ]
        )
        vocab = pa.concat_arrays(
            [dict_array.dictionary for dict_array in dict_arrays]
        ).dictionary_encode()
        _release_memory()
        encoded_words = self._encode_words(vocab.dictionary.cast(pa.string())).take(
            vocab.indices
        )
        for n_words, dict_array in zip(counts, dict_arrays):
            yield _concat_ranges(
                encoded_words.take(dict_array.indices), counts_to_offsets(n_words)
            )
            encoded_words = encoded_words[len(dict_array.dictionary) :]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, with a vectorized fast path for the common case: plain letters, then optional punctuation."""
        letters = pc.ascii_rtrim(words, self._plain_marks)
        punct = pc.utf8_ltrim(words, _PLAIN_LETTERS)
        is_plain = pc.equal(pc.binary_join_element_wise(letters, punct, ""), words)
        n_plain = is_plain.true_count
        ids = self._encode_pieces(
            pa.concat_arrays(
                [pc.utf8_lower(letters.filter(is_plain)), punct.filter(is_plain)]
            )
        )
        plain_ids = pc.binary_join_element_wise(
            ids[:n_plain], ids[n_plain:], pa.scalar(b"", pa.large_binary())
        )
        return _interleave_by_mask(
            is_plain,
            plain_ids,
            self._by_library_steps(words.filter(pc.invert(is_plain))),
        )

    def _by_library_steps(self, texts: pa.Array) -> pa.Array:
        """Encode arbitrary texts using the ``tokenizers`` library's normalizer and pre-tokenizer."""
        encoded = [pa.array([], pa.large_binary())]
        for batch in slices(texts, POOL_BYTES // 2):
            pieces_per_text = list(map(self._pieces, batch.to_pylist()))
            pieces = list(chain.from_iterable(pieces_per_text))
            is_special = pa.array(
                [isinstance(piece, bytes) for piece in pieces], pa.bool_()
            )
            pieces = pa.array(pieces, pa.large_binary())
            regular_ids = self._encode_pieces(pieces.filter(pc.invert(is_special)))
            packed_ids = _interleave_by_mask(
                is_special, pieces.filter(is_special), regular_ids
            )
            encoded.append(
                _concat_ranges(
                    packed_ids,
                    counts_to_offsets(np.array(list(map(len, pieces_per_text)))),
                )
            )
        return pa.concat_arrays(encoded)

    def _pieces(self, text: str) -> list[str | bytes]:
        """Normalize and pre-tokenize a text, replacing each special token with its packed token ID."""
        pieces = []
        for i, segment in enumerate(self._specials.split(text)):
            if i % 2:
                pieces.append(np.int32(self._special_ids[segment]).tobytes())
            elif segment:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                for pretoken, _ in self._splitter.pre_tokenize_str(normalized):
                    pieces.append(
                        pretoken.translate(self._byte_of_letter)
                        .encode("latin-1")
                        .decode()
                    )
        return pieces

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        dict_array = pieces.cast(pa.large_binary()).dictionary_encode()
        # Build the hash table on the input pieces and probe it with the cache; the reverse needs a far larger table.
        hits = pc.index_in(self._known_pieces, value_set=dict_array.dictionary)
        _release_memory()
        indices = np.full(len(dict_array.dictionary), -1)
        indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = dict_array.dictionary.filter(indices < 0)
        indices[indices < 0] = len(self._known_ids) + np.arange(len(misses))
        new_ids = [
            binary_array(ids.astype(np.int32), 4 * counts_to_offsets(n))
            for ids, n in map(self._merge, slices(misses))
        ]
        packed_ids = pa.concat_arrays([self._known_ids, *new_ids])
        if (
            self._known_pieces.nbytes + misses.nbytes + packed_ids.nbytes
            <= MEMORY_BYTES
        ):
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, misses]),
                packed_ids,
            )
        return packed_ids.take(indices).take(dict_array.indices)


def _release_memory() -> None:
    """Release unused Arrow memory. The allocator would otherwise hold large hash tables' pages until the worker exits."""
    pa.default_memory_pool().release_unused()


def _concat_ranges(values: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive ``boundaries``."""
    data, offsets = bytes_of(values)
    return binary_array(data, offsets[boundaries])


def _interleave_by_mask(
    mask: pa.Array, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by ``mask``, restoring the original order."""
    partially_filled = pc.replace_with_mask(
        pa.nulls(len(mask), true_values.type), mask, true_values
    )
    return pc.replace_with_mask(partially_filled, pc.invert(mask), false_values)
