from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENTS, EDGE_CASE_TEXTS, random_text
from tests.support.frames import create_df
from tideline.llm import tokenizer


def run(spark, base_dir, rows):
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "kept": F.lit("mine"),
        "n_tokens": F.lit("mine"),
    }
    create_df(spark, DOCUMENTS, rows).withColumns(extra_columns).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/stages")
    return [
        spark.read.parquet(f"{base_dir}/stages/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(0)
    texts = [random_text(rng, 150) for _ in range(60)]
    # The email address is synthetic, and the last text is deliberately corrupted.
    texts[1] += " Write to nobody@example.org today."
    texts += [
        texts[0],
        f"{texts[2]} And more.",
        *EDGE_CASE_TEXTS,
        texts[3].replace(" ", " | "),
    ]
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    filtered, deduplicated, redacted, mixed, encoded = run(
        spark, tmp_path, [*rows, rows[5], (None, random_text(rng, 150), "a")]
    )

    assert Counter(row.doc_id for row in filtered) == Counter([*range(62), 5, None])
    assert Counter(row.doc_id for row in deduplicated) == Counter([*range(60), None])
    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text.endswith(
        "Write to [EMAIL] today."
    ) and changed_row.n_chars == len(changed_row.text)
    assert set(mixed) <= set(redacted) and {
        (row.kept, row.n_tokens) for row in mixed
    } == {("mine", "mine")}
    source_counts = Counter(row.source for row in mixed)
    assert (
        source_counts["a"] == 42
        and source_counts["b"] in (16, 17)
        and source_counts[None] in (33, 34)
    )
    reference, _ = tokenizer.load()
    expected = Counter((row.doc_id, *reference.encode(row.text).ids) for row in mixed)
    assert (
        Counter((row.doc_id, *np.frombuffer(row.packed_ids, "<u4")) for row in encoded)
        == expected
    )


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert run(spark, tmp_path, []) == [[]] * 5


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_cases_in_isolation(spark, name, stage):
    texts = [*EDGE_CASE_TEXTS, random_text(Random(1), 100_000)]
    rows = [(i or None, text, None) for i, text in enumerate(texts)] * 2
    docs = create_df(spark, f"{DOCUMENTS}, unit int, spans int, n_tokens int", rows)
    result_df = stage(spark, docs, "")
    expected_copies = {"near_duplicates": 1, "source_mix": 3}.get(name, 2)
    assert Counter(row.doc_id for row in result_df.collect()) == {
        doc_id: expected_copies for doc_id, *_ in rows
    }
    assert name == "bpe_encoding" or set(result_df.collect()) == set(docs.collect())
