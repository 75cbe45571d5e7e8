"""Small test corpora. All texts, addresses and labels are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    " leading and trailing ",
    "École ÉCOLE straße İstanbul ǅ",
    "no break wide     next\u0085 line",
    "日本語のテキスト 😀 𝔘 ́",
    "nul\x00inside \x1f\x7f",
    "it's they're   12,345.67 x_y\n\n\nend.\n",
    "a▁b ▁▁ <s> <unk> <0x41> x<|endoftext|> y",
    " " * 70 + "indented" + "\n" * 9 + "=" * 300,
]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(arrow(rows, schema))


def arrow(rows, schema):
    schema = pa.schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder, name, rows, schema):
    pq.write_table(arrow(rows, schema), f"{folder}/{name}.parquet")


def get_vocabulary_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rng: random.Random, count, syllables="ka lo mi nu re sta tor ven wi al"):
    parts = syllables.split()
    return [
        "".join(rng.choices(parts, k=rng.choice([1, 1, 2, 3, 4]))) for _ in range(count)
    ]


def generate_text(rng: random.Random, count, **word_options):
    """Generate ``count`` synthetic words, grouped into sentences of eight."""
    tokens = words(rng, count, **word_options)
    return " ".join(
        " ".join(tokens[n : n + 8]).capitalize() + "." for n in range(0, count, 8)
    )


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
