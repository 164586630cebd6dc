"""Synthetic text and table helpers for the tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "words lines hashes start key band shard row_key digest first root doc number blob_id findings "
    "found overlap text_digest score kept n_words host path token tokens wrapper length ids "
    "identity stays repeats cost _salt _parts"
).split()

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
}


def generate_text(seed, n_words, alphabet="etaoinshrd"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents():
    """Return rows with nulls, empty and long texts, special characters, and duplicates."""
    long_text = generate_text("long", 30_000)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (900, "one"),
        (901, "ONE"),
        (
            902,
            "É é\u00a0no-break\u2028line \x00 😀 İ \x1c\x85 "
            + generate_text("odd", 30),
        ),
        (903, long_text),
        (904, apply_random_edits(long_text, 1, 20)),
        (905, "x" * 100_000),
        (906, "ha " * 3000),
        (907, "ha " * 20),
        (908, generate_text("twice", 40)),
        (908, generate_text("twice", 40)),
        (908, generate_text("same id", 40)),
        (None, generate_text("twice", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
        (2**62, generate_text("twice", 40).replace(" ", "\n")),
    ]


def table(name, rows):
    """Build an Arrow table with CONFLICTING_COLUMNS appended. Rows may omit trailing columns."""
    schema = pa.schema(
        {**SCHEMAS[name], **dict.fromkeys(CONFLICTING_COLUMNS, pa.string())}
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "mine")
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) | extra_columns for row in rows], schema
    )


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, name, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def assert_rows(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)
