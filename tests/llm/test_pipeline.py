"""The pipeline's stages on odd documents whose own columns are called like those that operators add."""

import random

import pytest

from corpus_pipeline import anonymize, drop_contaminated, keep_good, keep_one_of_each

CLASHING = "n_words long, kept string, items string, n_replaced string, m0 string, l00 string, _row string, class_id string"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(150)]
    texts += [None, "", " ".join(rng.choice(words) for _ in range(150_000)), texts[0], texts[0] + " more"]
    rows = [(i, t, "en", None if i % 2 else "web", -i, "k", "i", "r", "m", "l", "o", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {CLASHING}")


def test_stages_keep_the_users_columns(spark, documents, tmp_path):
    spark.createDataFrame([(1, "no such passage anywhere in the documents")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = {r.doc_id: r for r in documents.collect()}
    gone = {keep_good: {150, 151}, keep_one_of_each: {153, 154}, drop_contaminated: set(), anonymize: set()}
    for stage, missing in gone.items():
        out = stage(spark, documents, str(tmp_path))
        assert out.columns == documents.columns
        kept = out.collect()
        assert {r.doc_id for r in kept} == set(given) - missing
        assert all(r == given[r.doc_id] for r in kept)
        assert stage(spark, documents.limit(0), str(tmp_path)).isEmpty()
