import hashlib
import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_text,
)
from tests.support.frames import create_df
from tideline.llm import bpe, queries, tokenizer
from tideline.llm.batches import read_table

TRICKY = [
    "It's THEY'LL 'tis !'s",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
    "J̌ ́ ǅ ﬁ",
    "12.5½ x\x1cy\x85z",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request):
    reference, config = tokenizer.load(tokenizer.get_tokenizer_path(request.param))
    return (
        reference,
        tokenizer.Encoder(reference, config, bpe.BpeMerger(config["model"])),
        bpe.Decoder(config),
    )


def assert_matches_reference_tokenizer(codec, texts):
    reference, encoder, decoder = codec
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = pa.concat_arrays(encoder(pa.array(texts)))
    assert ids.to_pylist() == expected
    assert decoder(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_match_reference(codec):
    long_words = random_text(Random(1), 999).replace(" ", "")
    assert_matches_reference_tokenizer(
        codec, [*EDGE_CASE_TEXTS[1:], *TRICKY, random_text(Random(0), 3000), long_words]
    )


def test_european_characters_in_context_match_reference(codec):
    assert_matches_reference_tokenizer(
        codec,
        [
            f"{chr(code)} a{chr(code)}B 1{chr(code)}'s B{chr(code)}."
            for code in range(0x500)
        ],
    )


def test_equal_ranks_merge_left_to_right_for_single_and_batched_texts(codec):
    assert_matches_reference_tokenizer(codec, ["o" * 7])
    assert_matches_reference_tokenizer(
        codec, [letter * length for letter in "aehlo!." for length in range(1, 70)]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text("ab's <|>Σ", max_size=30), min_size=1, max_size=5
    )
)
def test_arbitrary_texts_match_reference(codec, texts):
    assert_matches_reference_tokenizer(codec, texts)


def test_pool_and_memory_limits_do_not_affect_output(codec, monkeypatch):
    monkeypatch.setattr(tokenizer, "POOL_BYTES", 3000)
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 0)
    assert_matches_reference_tokenizer(
        codec, [random_text(Random(seed), 200) for seed in range(9)] + [""] * 30
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    reference, _ = tokenizer.load()
    docs = create_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"ids": F.lit("old"), "decoded": F.lit(1)}
    )
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS * 2
    ]
    rows = collect_sorted(bpe.decode(bpe.encode(docs)))
    assert [(row.ids, row.decoded) for row in rows] == [
        (ids, reference.decode(ids, False)) for ids in expected
    ]
    assert bpe.round_trip(docs.limit(0)).collect() == []
    invalid_ids_df = create_df(
        spark,
        "doc_id long, ids array<long>",
        [(0, None), (1, [320, None, -4, 10**12, 99_999, 49407])],
    )
    assert [row.decoded for row in collect_sorted(bpe.decode(invalid_ids_df))] == [
        "",
        "a</w> <|endoftext|>",
    ]


def test_round_trip_query_matches_reference(spark, data_dir):
    reference, expected = tokenizer.load()[0], []
    for doc in collect_sorted(read_table(spark, data_dir, "documents")):
        ids = reference.encode(doc.text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert (
        list(map(tuple, collect_sorted(queries.bpe_round_trip(spark, data_dir))))
        == expected
    )
