"""Test data and helpers for the corpus operators. All texts are synthetic."""

import re
from random import Random

import duckdb

from tests.support.frames import create_df

DOCUMENTS = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "naïve Straße İstanbul ΟΔΟΣ 漢字 \U0001f600 é no break",
    "line\n\nline\n line\nline\r\nline",
    "nul\x00inside",
    "x" * 30_000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]


def random_text(rng: Random, n_words: int) -> str:
    """Generate multi-line text made of sentences of random nonsense words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def create_documents_df(spark, texts, source="web"):
    return create_df(
        spark, DOCUMENTS, [(doc_id, text, source) for doc_id, text in enumerate(texts)]
    )


def collect_sorted(df, key="doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def run_sql(statement: str, data_dir: str, *tables: str):
    connection = duckdb.connect()
    for name in tables:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement).to_arrow_table()
