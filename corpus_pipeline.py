"""Training corpus pipeline: filter documents by quality and toxicity, deduplicate, mix sources, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, whose labelled
documents are used to train the two classifiers. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import queries
from meterline.llm.corpus import read_table, resolve_tokenizer_path
from meterline.llm.pieces import encode_pieces
from meterline.llm.simhash import drop_near_duplicates
from meterline.scratch import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the line classifier scores below the quality threshold, including all rows without text."""
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score(docs)
        >= queries.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage that is more likely toxic than not. Rows without text are kept."""
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).probabilities(docs)["toxic"]
        < queries.TOXICITY_THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id per near-duplicate group. Exact duplicates form one group, as do empty texts."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so every source, including null, reaches its weight. Drop empty texts."""
    return queries.plan_weighted_mix(docs).rows(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, returning `doc_id`, `lang`, `source`, SentencePiece `ids` and `n_tokens`."""
    encoded = encode_pieces(
        docs.select("doc_id", "lang", "source", "text"),
        resolve_tokenizer_path(queries.SENTENCEPIECE_FILE),
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
