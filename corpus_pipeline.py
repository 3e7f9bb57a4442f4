"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those it keeps,
with the columns of ``documents``; the last returns packed sequences of token ids.
Every stage is written as Parquet to the shared folder and read again, so a lost
executor costs no finished stage.

Empty tables pass through all stages. Documents without text fail the quality rules.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import near_dups, packing, pii, quality, toxicity
from tidemark.llm.encoding import token_ids
from tidemark.llm.storage import stored
from tidemark.sources.tables import read_table

TOXIC_SCORE = 0.3
END_ID = b"\x02\0\0\0"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the thresholds of their language and source."""
    features = stored(docs.select(F.struct("*").alias("row"), "text", "lang", "source").transform(quality.text_features).drop("text"), "quality-features")
    return quality.judge(features).where("kept").select("row.*")


def keep_civil_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a machine fitted on the labelled ones does not find toxic."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]).withColumnRenamed("toxic", "label")
    machine = toxicity.fit_labelled(docs, labels)
    return docs.where(toxicity.score(F.col("text"), machine) < TOXIC_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and repeated rows once."""
    dropped = near_dups.find_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by the names of their kinds."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 1024 token ids that hold all documents, and where each piece of a document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = docs.select("doc_id", F.concat(token_ids(F.col("text"), tokenizer), F.lit(END_ID)).alias("ids"))
    pieces = ids.select("doc_id", F.explode(packing.cut(F.col("ids"))).alias("p")).select("doc_id", "p.*")
    return packing.packed_sequences(packing.place(pieces))


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", keep_civil_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
