"""Whole-table jobs on top of the package's operators.

Each takes a session and a folder of tables, and returns one row per record
with digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import align, bpe, covertree, exact, labels, language, licences, nearby, packing, quality, sharding, tokens, toxicity, warc
from starmill.sources.scratch import new_scratch_dir

SHARDS = 8
SEQUENCE_TOKENS = 4096
# The id that stands between documents in a sequence.
SEPARATOR_ID = 1


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal documents into eight shards of near-equal bytes, equal texts together."""
    rows = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(_text()) + 1).cast("long").alias("size"),
        F.crc32(_text()).alias("text_crc32"),
        F.sha2(_text(), 256).alias("text_sha256"),
    )
    sharded = sharding.shard_rows(rows, F.col("text_sha256"), F.col("size"), F.col("doc_id"), SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical texts; the newest of a group stays."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text", F.sha2(_text(), 256).alias("text_sha256"))
    found = exact.duplicates(documents, "doc_id", F.col("text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality; a third of the labels is held out for evaluation."""
    held_out = _held_out(3, 1)
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    known = _table(spark, sf_dir, "labels").where(~held_out)
    weights = quality.train(labels.labelled_sample(documents, known, "doc_id", F.col("quality"), F.col("text")))
    return _scored(quality.quality_scores(documents, F.col("text"), weights), held_out)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out for evaluation."""
    held_out = _held_out(5, 0)
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    known = _table(spark, sf_dir, "labels").where(~held_out)
    model = toxicity.train(labels.labelled_sample(documents, known, "doc_id", F.col("toxic"), F.col("text")))
    return _scored(toxicity.toxicity_scores(documents, F.col("text"), model), held_out)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences of at most 4096 tokens."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = tokens.pieces(documents, "doc_id", F.col("text"), tokens.tokenizer_file("word_bpe_49k.json"), SEPARATOR_ID, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", (F.octet_length("ids") / tokens.ID_BYTES).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, "length", "doc_id", SEQUENCE_TOKENS)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode it again."""
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode(_table(spark, sf_dir, "documents").select("doc_id", "text"), F.col("text"), path)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    decoded = bpe.decode(digests, F.col("ids"), path)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and read the archives back."""
    pages = _table(spark, sf_dir, "pages")
    folder = new_scratch_dir(spark, "archives")
    archives = warc.write_archives(pages, "page_id", F.col("url"), F.encode("html", "UTF-8"), folder)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, archives, folder).select(
        F.col("record_id").cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles; the first of a group stays."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = nearby.near_duplicates(documents, "doc_id", F.col("text"), shingle_words=2)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link embeddings of one label with a cosine of at least 0.98; the first of a component stays."""
    embeddings = _table(spark, sf_dir, "embeddings")
    found = covertree.similar_vectors(embeddings, "vec_id", F.col("embedding"), F.col("label"), 0.98)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def licence_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line of a document where a licence notice begins, with the licence it names."""
    found = licences.licence_notices(_table(spark, sf_dir, "documents"), "doc_id", F.col("text"))
    return found.select(F.col("id").alias("doc_id"), "line", "licence", "dice")


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align a byte-level and a piece vocabulary over all documents, and say how usual each document's links are."""
    paths = tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("piece_bpe_32k.model")
    found = align.align_tokenizers(_table(spark, sf_dir, "documents"), "doc_id", F.col("text"), *paths, hash_groups=True)
    return found.documents.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of four fifths of them, beside that of its words alone."""
    held_out = _held_out(5, 1)
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = language.score_texts(documents, "doc_id", F.col("text"), ~held_out)
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
