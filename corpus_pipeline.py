"""Prepare a text corpus for language-model training, stage by stage.

Toxic and low-quality documents go, then exact and near copies, and what
remains is packed into training sequences.  Each stage reads what the one
before it wrote.

Documents keep all of their columns, whatever those are called.  Ids may be null
or repeat: copies are told apart by their place in the table, so one row of each
group stays.  A null text counts as an empty one, and an empty table gives an
empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import exact, labels, nearby, packing, quality, tokens, toxicity
from starmill.llm.tables import written
from starmill.sources.scratch import new_scratch_dir

SEQUENCE_TOKENS = 4096
# The id that stands between documents in a sequence.
SEPARATOR_ID = 1


def _sample(spark: SparkSession, docs: DataFrame, sf_dir: str, label: str) -> DataFrame:
    known = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return labels.labelled_sample(docs, known, "doc_id", F.col(label), F.col("text"))


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row``, so that no column that a classifier adds replaces one of its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row`` beside a ``number`` of its own; written, as numbers differ if they are given again."""
    return written(_whole(docs).withColumn("number", F.monotonically_increasing_id()), "numbered-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject; a text without words stays."""
    model = toxicity.train(_sample(spark, docs, sf_dir, "toxic"))
    return toxicity.toxicity_scores(_whole(docs), F.col("row.text"), model).where("score < 0.5").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; one that it is undecided about stays."""
    weights = quality.train(_sample(spark, docs, sf_dir, "quality"))
    return quality.quality_scores(_whole(docs), F.col("row.text"), weights).where("score >= 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The last document of each group with identical texts; null and empty texts are one group."""
    return exact.duplicates(_numbered(docs), "number", F.col("row.text")).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that near copies link; a text without words has no copies."""
    numbered = _numbered(docs)
    found = nearby.near_duplicates(numbered, "number", F.col("row.text"))
    kept = found.where("id = component").select(F.col("id").alias("number"))
    return numbered.join(kept, "number", "left_semi").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents' token ids, each piece with its place in a training sequence; an empty text is an end alone."""
    path = tokens.tokenizer_file("word_bpe_49k.json")
    pieces = tokens.pieces(docs, "doc_id", F.col("text"), path, SEPARATOR_ID, SEQUENCE_TOKENS)
    sized = pieces.withColumn("length", (F.octet_length("ids") / tokens.ID_BYTES).cast("long"))
    return packing.pack(sized, "length", "doc_id", SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a written table."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = new_scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
