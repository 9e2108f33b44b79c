"""The corpus pipeline's stages on odd documents (texts and labels are made up)."""

import os
import random

import pytest

import corpus_pipeline
from compare import diff, spark_rows

draw = random.Random(9)
WORDS = ["".join(draw.choice("abcdefghij") for _ in range(6)) for _ in range(400)]


def prose(*extra):
    return " ".join([*(draw.choice(WORDS) for _ in range(40)), *extra])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels of 200 documents: every fifth is toxic and every fourth is poor."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, int(k % 4 != 0), int(k % 5 == 0)) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


@pytest.fixture(scope="module")
def documents(spark):
    """Documents whose own columns are called like those that the stages add."""
    rows = [(k, prose(*["zzorky"] * 3 * (k % 5 == 0), *["##! ##?"] * 20 * (k % 4 == 0)), "own", 0.1, "a") for k in range(200)]
    copy = prose()
    rows += [(None, prose(), "own", None, None), (None, prose(), "own", 0.9, "b"), (900, copy, "own", 0.5, "c"), (900, copy, "own", 0.5, "c"), (None, copy, "own", 0.5, "c")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double, _text string")


def clean(documents):
    return documents.where("doc_id is null or doc_id >= 200")


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_toxic, corpus_pipeline.drop_low_quality])
def test_classifiers_keep_rows_as_they_are(spark, documents, folder, stage):
    kept = stage(spark, documents, folder)
    assert kept.columns == documents.columns
    found = spark_rows(kept)
    assert all(row in spark_rows(documents) for row in found)
    assert len([row for row in found if row[0] is None or row[0] >= 200]) == 5
    assert 100 < len(found) < documents.count()


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_of_each_group_of_copies_stays(spark, documents, folder, stage):
    some = clean(documents)
    kept = stage(spark, some, folder)
    assert kept.columns == documents.columns
    without_ids = lambda df: spark_rows(df.drop("doc_id"))
    assert not diff(without_ids(kept), without_ids(some.dropDuplicates(["text"])))


def test_empty_tables_give_empty_results(spark, documents, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0, name
