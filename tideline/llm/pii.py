"""PII detection and redaction: validated regexes for four base kinds, and a CRF on token shape and context for the rest."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm import crf
from tideline.llm.batches import (
    counts_to_offsets,
    segment_ids,
    clean_text,
    temp_column_name,
    with_arrow_columns,
)
from tideline.llm.optimize import bounded_sample
from tideline.llm.words import (
    WordSpans,
    between,
    hash_spans,
    is_letter,
    is_code_point_start,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
BASE_KINDS = ("email", "ip", "card", "phone")
MAX_LABELLED_ROWS = 5_000

# Gazetteer of common given names from many countries. A match is only a feature, which the tagger weighs against context.
GIVEN_NAMES = (
    "James John Robert Michael William David Richard Thomas Daniel Peter Mary Patricia Jennifer Linda Elizabeth Susan"
    " Sarah Emily Laura Julia Hans Klaus Wolfgang Ursula Jacques Philippe Nathalie Sophie José Javier Carmen María"
    " Kevin Brian Jason Andrew Paul George Charles Joseph Matthew Anthony Steven Eric Henry Oliver Jack Anna Emma"
    " Olivia Karen Lisa Jessica Barbara Margaret Alice Helen Rachel Stefan Andreas Jürgen Sabine Katrin Pierre Jean"
    " François Marie Camille Carlos Juan Luis Miguel Ana Lucía João Marco Giuseppe Giulia Francesca Ivan Sergei Dmitri"
    " Olga Natalia Elena Piotr Agnieszka Lars Ingrid Mohammed Ahmed Ali Omar Hassan Fatima Aisha Leila Mehmet Ayşe Raj"
    " Amit Rahul Sanjay Priya Anjali Deepa Wei Jing Ming Xin Yan Hiroshi Takashi Yuki Keiko Minh Linh Kwame Chinedu"
    " Amara Ngozi Thabo"
).split()

Span = tuple[str, int, int]

# A match counts only if its capture group matched. Consuming failed candidates instead of rescanning them keeps the search linear.
_BASE_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_OPENING, _CLOSING = "\"'`<[{*", "\"'`>]}).,;:!?*"
# Context window for each token attribute, as offsets relative to the token being tagged.
_FEATURE_WINDOWS = {
    "word": (-3, -2, -1, 0, 1, 2),
    "start": (0,),
    "shape": (0,),
    "outline": (-2, -1, 0, 1, 2),
    "make": (-1, 0, 1),
}
_MIN_FEATURE_COUNT = 3
_GIVEN_NAME_HASHES = pa.array(WordSpans.of(pa.array(GIVEN_NAMES)).lowered().hashes())


@dataclass(frozen=True)
class Tagger:
    """A trained PII tagger, holding the learned kinds, a vocabulary per token attribute, and the CRF model."""

    kinds: Sequence[str]
    vocabularies: dict[str, pd.Index]
    model: crf.ChainModel

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of each PII match, in code points.

        Validated regex matches for ``BASE_KINDS`` come first, followed by the CRF spans that do not overlap
        them, sorted alphabetically by kind. Within a kind, spans are ordered by position. Texts are scanned
        in full, without a shuffle, and null or empty texts have no spans. All rows and other columns are
        preserved; an existing ``spans`` column is overwritten. Empty input produces empty output. Processing
        a text uses roughly 20 times its size in memory.
        """
        return with_arrow_columns(
            docs,
            clean_text("text"),
            lambda texts: {"spans": self.spans(texts)},
            f"spans {SPANS_TYPE}",
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder such as "[EMAIL]". Overlapping spans are merged.

        Texts without spans, including nulls, are unchanged. All rows and other columns are preserved.
        """
        temp_col = temp_column_name()

        def redact_batch(texts: pa.Array) -> dict:
            texts_with_spans = zip(texts, self.spans(texts))
            return {
                temp_col: [
                    _redact_spans(text.as_py(), spans) if spans else None
                    for text, spans in texts_with_spans
                ]
            }

        redacted_df = with_arrow_columns(
            docs, clean_text("text"), redact_batch, f"{temp_col} string"
        )
        return redacted_df.withColumn("text", F.coalesce(temp_col, "text")).drop(
            temp_col
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans for each text in a batch."""
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        crf_spans = self._learnt_spans(texts)
        regex_candidates = pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist()
        for text_index in {*regex_candidates, *crf_spans}:
            text = texts[text_index].as_py()
            base_spans, base_mask = list(_find_base_spans(text)), bytearray(len(text))
            for _, start, end in base_spans:
                base_mask[start:end] = b"\1" * (end - start)
            trimmed_spans = (
                _trim_span(text, span) for span in crf_spans.get(text_index, ())
            )
            spans_by_text[text_index] = base_spans + sorted(
                (kind, start, end)
                for kind, start, end in trimmed_spans
                if start < end
                and 1 not in base_mask[start:end]
                and passes_check(kind, text[start:end])
            )
        return spans_by_text

    def _learnt_spans(self, texts: pa.Array) -> dict[int, list[Span]]:
        tokens, lengths = _tokens(texts)
        states = self.model.decode(
            _encode_features(_token_attributes(tokens), self.vocabularies, lengths),
            lengths,
        )
        tagged = np.flatnonzero(states)
        if not len(tagged):
            return {}
        is_span_start = (
            np.diff(tagged + segment_ids(lengths)[tagged], prepend=-2) != 1
        ) | (states[tagged] != states[tagged - 1])
        first_tokens = tagged[is_span_start]
        last_tokens = tagged[np.roll(is_span_start, -1)]
        text_indices, starts, ends = _to_code_point_spans(
            tokens, tokens.starts[first_tokens], tokens.ends[last_tokens]
        )
        spans: dict[int, list[Span]] = {}
        for text_index, state, start, end in np.column_stack(
            [text_indices, states[first_tokens], starts, ends]
        ).tolist():
            spans.setdefault(text_index, []).append((self.kinds[state - 1], start, end))
        return spans


def fit(labelled_df: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> Tagger:
    """Train a tagger on up to ``max_rows`` rows of short ``text`` values with ``spans`` in the format of ``find``.

    The kinds are inferred from the training data. Spans of ``BASE_KINDS`` and spans containing nulls are ignored.
    If no usable spans remain, the tagger detects only the base kinds.
    """
    usable_spans = F.filter(
        "spans",
        lambda span: ~span["kind"].isin(*BASE_KINDS) & (span["start"] < span["end"]),
    )
    sample = bounded_sample(
        labelled_df.select(
            clean_text("text").alias("text"), usable_spans.alias("spans")
        ),
        max_rows,
    ).collect()
    kinds = sorted({span["kind"] for row in sample for span in row["spans"] or ()})
    tokens, lengths = _tokens(pa.array([row["text"] for row in sample], pa.string()))
    _, starts, ends = _to_code_point_spans(tokens, tokens.starts, tokens.ends)
    states = np.zeros(len(starts), np.int64)
    token_offsets = counts_to_offsets(tokens.counts)
    for row, row_slice in zip(sample, map(slice, token_offsets, token_offsets[1:])):
        for span in row["spans"] or ():
            states[row_slice][
                (starts[row_slice] < span["end"]) & (ends[row_slice] > span["start"])
            ] = (kinds.index(span["kind"]) + 1)

    attributes = _token_attributes(tokens)
    vocabularies = {}
    for name, values in attributes.items():
        unique_values, counts = np.unique(values, return_counts=True)
        vocabularies[name] = pd.Index(unique_values[counts >= _MIN_FEATURE_COUNT])
    n_features = 2 + sum(
        (len(vocabularies[name]) + 1) * len(window)
        for name, window in _FEATURE_WINDOWS.items()
    )
    model = crf.fit(
        _encode_features(attributes, vocabularies, lengths),
        states,
        lengths,
        n_features,
        len(kinds) + 1,
    )
    return Tagger(kinds, vocabularies, model)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of "kind:start:end" entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def passes_check(kind: str, match: str) -> bool:
    """Validate a match against the rule for its kind. Kinds without a rule always pass.

    ``card_number`` is the CRF's kind for card numbers that the regex misses because of adjacent digits.
    """
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match.split(".")
        )
    digits = [int(character) for character in match if "0" <= character <= "9"]
    if kind in ("card", "card_number"):
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return kind != "address" or (bool(digits) and any(map(str.isalpha, match)))


def _tokens(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Tokenize texts and return the tokens and the token count of each non-empty line.

    Words are also split after "=" and ":" to separate keys from their values.
    """
    words = WordSpans.of(texts)
    data = words.data
    splits = np.flatnonzero((data == ord("=")) | (data == ord(":"))) + 1
    splits = splits[
        is_letter(data[splits])
        | between(data[splits], "0", "9")
        | np.isin(data[splits], list(b"\"'"))
    ]
    starts, ends = (
        np.insert(bounds, np.searchsorted(bounds, splits), splits)
        for bounds in (words.starts, words.ends)
    )
    lengths = np.diff(
        np.searchsorted(starts, np.flatnonzero(data == ord("\n"))), prepend=0
    )
    return WordSpans(data, words.text_offsets, starts, ends), lengths[lengths > 0]


def _token_attributes(tokens: WordSpans) -> dict[str, np.ndarray]:
    """Compute the attributes of each token from which the CRF features are built.

    For "Ab-12", ``word`` is the lowercased token "ab-12", ``start`` its four-byte prefix, ``shape`` the word
    shape "Aa-00", and ``outline`` the collapsed shape "Aa-0", all hashed. ``make`` packs the character classes
    present, the bucketed length and the bucketed number of class changes, or is -1 for a given name.
    """
    data = tokens.data
    starts = tokens.starts
    ends = tokens.ends
    byte_values = np.arange(256, dtype=np.uint8)
    class_masks = [
        between(byte_values, "A", "Z"),
        is_letter(byte_values),
        between(byte_values, "0", "9"),
    ]
    char_classes = np.select(
        class_masks, np.frombuffer(b"Aa0", np.uint8), byte_values
    ).take(data)
    # Treat accented capitals in the Latin-1 range as uppercase.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] < 0x9F))
    char_classes[accented] = char_classes[accented + 1] = ord("A")

    is_class_change = np.diff(char_classes, prepend=np.uint8(ord("\n"))) != 0
    outlines = char_classes[is_class_change]
    outline_positions = np.cumsum(is_class_change, dtype=np.int32)
    outline_starts = outline_positions[starts].astype(np.int64) - 1
    outline_ends = outline_positions[ends - 1].astype(np.int64)
    class_flags = np.bitwise_or.reduceat(
        np.select(class_masks, [1, 2, 4], 0).take(outlines), outline_starts
    )
    buckets = np.searchsorted([1, 2, 3, 4, 6, 9, 13, 19, 27], np.arange(29))
    length_bucket = buckets.take(ends - starts, mode="clip")
    change_bucket = buckets.take(outline_ends - outline_starts, mode="clip")
    word_hashes = tokens.lowered().hashes()
    is_given_name = pc.is_in(word_hashes, value_set=_GIVEN_NAME_HASHES).to_numpy(
        zero_copy_only=False
    ) & (class_flags == 3)
    return {
        "word": word_hashes,
        "start": hash_spans(data, starts, np.minimum(ends, starts + 4)),
        "shape": hash_spans(char_classes, starts, ends),
        "outline": hash_spans(outlines, outline_starts, outline_ends),
        "make": np.where(
            is_given_name,
            -1,
            class_flags << 8 | length_bucket << 4 | change_bucket // 2,
        ),
    }


def _encode_features(
    attributes: dict[str, np.ndarray],
    vocabularies: dict[str, pd.Index],
    lengths: np.ndarray,
) -> np.ndarray:
    """Return a matrix of feature IDs with one column per token.

    ID 0 is out-of-vocabulary and ID 1 is the bias feature. Padding beyond a line boundary has its own IDs.
    """
    padding = max(
        abs(offset) for window in _FEATURE_WINDOWS.values() for offset in window
    )
    positions = np.arange(lengths.sum()) + padding * segment_ids(lengths)
    rows = [np.ones(len(positions), np.int32)]
    base_id = 2
    for name, window in _FEATURE_WINDOWS.items():
        pad_id = len(vocabularies[name])
        padded_ids = np.full(
            len(positions) + padding * (len(lengths) + 1), pad_id, np.int32
        )
        padded_ids[padding:][positions] = vocabularies[name].get_indexer(
            attributes[name]
        )
        for offset in window:
            context_ids = padded_ids[padding + offset :].take(positions)
            rows.append((context_ids + base_id) * (context_ids >= 0))
            base_id += pad_id + 1
    return np.stack(rows)


def _to_code_point_spans(
    tokens: WordSpans, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert byte spans in a batch to text indices and start and end code point offsets within each text."""
    text_indices = np.searchsorted(tokens.text_offsets, starts, "right") - 1
    continuation_bytes = np.flatnonzero(~is_code_point_start(tokens.data))
    byte_offsets = np.stack([tokens.text_offsets[text_indices], starts, ends])
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    return text_indices, starts - text_starts, ends - text_starts


def _trim_span(text: str, span: Span) -> Span:
    kind, start, end = span
    stripped = text[start:end].lstrip(_OPENING)
    return (
        kind,
        end - len(stripped),
        end - len(stripped) + len(stripped.rstrip(_CLOSING)),
    )


def _find_base_spans(text: str) -> Iterator[Span]:
    for kind, pattern in _BASE_PATTERNS.items():
        for match in pattern.finditer(text) if kind != "email" or "@" in text else ():
            if match[1] and passes_check(kind, match[0]):
                yield kind, *match.span()


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
