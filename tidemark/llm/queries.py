"""Ready-made jobs over the corpus tables, each ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, near_dups, ngram_lm, packing, pii, quality, token_files, toxicity, vectors, warc
from tidemark.llm.encoding import token_ids
from tidemark.llm.storage import shared_folder, stored
from tidemark.llm.token_counts import token_count
from tidemark.sources.tables import read_table


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality features of every document and whether the adaptive rules keep it."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "lang", "source", "text"])
    features = stored(quality.text_features(docs).drop("text"), "quality-features")
    return quality.judge(features).drop("lang", "source", "n_lines")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    ids = F.concat(token_ids(F.col("text"), _tokenizer("byte_bpe_50k.json")), F.lit(b"\x02\0\0\0"))
    pieces = docs.select("doc_id", ids.alias("ids")).select("doc_id", F.explode(packing.cut(F.col("ids"))).alias("p"))
    pieces = pieces.select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    return packing.place(pieces)


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of every document to binary files and report what they hold when read back."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    folder = shared_folder(spark, "token-files")
    token_files.write_token_files(docs, folder, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and locate personal data in every document."""
    docs = pii.find_personal_data(read_table(spark, base_dir, "documents", ["doc_id", "text"])).drop("text")
    base = pii.KINDS[:4]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256)
    return docs.select("doc_id", *map(count, base), digest.alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def word_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with word-end byte pairs, decode it again, and give digests of both."""
    path = _tokenizer("word_bpe_49k.json")
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"]).select("doc_id", bpe.encode(F.coalesce("text", F.lit("")), path).alias("ids"))
    decoded = docs.select("doc_id", "ids", bpe.decode(F.col("ids"), path).alias("decoded"))
    listed = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), listed.alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


TOKEN_LIMIT = 512


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(F.col("text"), _tokenizer("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


TOXIC_SCORE = 0.3


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from a machine that never saw the held-out quarter of the labels."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"]).where(~held_out).withColumnRenamed("toxic", "label")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), toxicity.fit_labelled(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and the one document of each that stays."""
    return near_dups.find_near_duplicates(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of every document under a model trained on six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    model = ngram_lm.train(docs.where(~held_out))
    scored = ngram_lm.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and report the records read back from them."""
    folder = shared_folder(spark, "warc")
    warc.write_warc(read_table(spark, base_dir, "pages", ["page_id", "url", "html"]), folder)
    return warc.page_records(warc.read_warc(spark, folder)).drop("url", "html")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    embeddings = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return vectors.nearest(embeddings, embeddings.where("vec_id % 100 = 0"))
