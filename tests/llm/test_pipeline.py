"""The stages of the corpus pipeline, one by one and together."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logaudit.llm.mixing import mixed_documents, word_count
from logaudit.sources.tables import read_table
from tests.conftest import tables


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_other_columns(spark, name, stage):
    docs = read_table(spark, tables("odd"), "documents").limit(0)
    for column in ("size", "taken", "copy", "digest", "codes"):
        docs = docs.withColumn(column, F.lit(1))
    found = stage(spark, docs, tables("odd"))
    assert found.count() == 0 and set(found.columns) == set(docs.columns)


def test_mix_keeps_columns_of_the_documents(spark):
    docs = spark.createDataFrame([(i, "s", "a b c d", 7, "x") for i in range(20)], "doc_id long, source string, text string, size int, copy string")
    mixed = mixed_documents(docs)
    assert mixed.columns == ["doc_id", "source", "text", "size", "copy"]
    assert {row.size for row in mixed.collect()} == {7} and dict(mixed.dtypes)["copy"] == "int"
    assert mixed.select(F.sum(word_count(F.col("text")))).first()[0] == 120


def test_pipeline(spark):
    docs = read_table(spark, tables("odd"), "documents")
    texts = {row.doc_id: row.text for row in docs.collect()}
    mixed = corpus_pipeline.run(spark, tables("odd")).collect()
    kept = {row.doc_id for row in mixed}
    contents = ["".join(texts[i].split()) for i in kept]
    assert kept <= set(texts) and len(set(contents)) == len(contents) > 0
    assert all(any(letter.isalpha() for letter in text) for text in contents)
    assert all(texts[row.doc_id] == row.text or " ".join(texts[row.doc_id].split()).startswith(row.text) for row in mixed)
