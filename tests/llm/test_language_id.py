import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from gridtide.llm.language_id import fit_language_model, identify_language
from tests.llm.corpus import generate_text, table

LABELLED_SCHEMA = {"lang": pa.string(), "text": pa.string()}
SYLLABLES = {
    "aa": "ka lo mi nu re",
    "bb": "sch ung keit ö ver",
    "cc": "eau ment é que oi",
}


def generate_samples(rng, counts):
    langs = [lang for lang, count in counts.items() for _ in range(count)]
    return [(lang, generate_text(rng, 40, syllables=SYLLABLES[lang])) for lang in langs]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_samples(random.Random(0), {"aa": 20, "bb": 30, "cc": 20})
    invalid_rows = [(None, "no language"), ("dd", None), ("dd", "123")]
    return fit_language_model(table(spark, rows * 2 + invalid_rows, LABELLED_SCHEMA))


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(1)
    rows = generate_samples(rng, dict.fromkeys(SYLLABLES, 20))
    rows.append(("bb", rows[25][1].upper()))
    rows.append(
        ("cc", rows[0][1] * 9 + generate_text(rng, 3000, syllables=SYLLABLES["cc"]))
    )
    predictions = identify_language(
        table(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert all(row.language == row.closest == row.lang for row in predictions)
    assert all(0.9 < row.confidence <= 1 for row in predictions)


def test_low_margin_and_non_alphabetic_texts_are_undetermined(spark, model):
    texts = [None, "", "12 34 !?", "ж", "ж", "ж" * 1_000_000]
    docs = table(spark, enumerate(texts)).withColumn("closest", lit(0))
    predictions = identify_language(docs, model).orderBy("doc_id").collect()
    assert [(row.closest, row.confidence) for row in predictions[:3]] == [
        ("und", 0)
    ] * 3
    assert [(row.closest, row.margin) for row in predictions[3:]] == [("bb", 0)] * 3
    assert {row.language for row in predictions} == {"und"}


def test_handles_empty_input_and_enforces_max_languages(spark, model):
    assert identify_language(table(spark, []), model).collect() == []
    untrained = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_language(table(spark, [(1, "text")]), untrained).first().closest
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            table(spark, [("aa", "a"), ("bb", "b")], LABELLED_SCHEMA), max_languages=1
        )
