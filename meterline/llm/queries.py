"""Queries that run each operator over a full corpus with production settings.

A corpus is a directory or `catalog:<namespace>` containing the tables `documents` (doc_id, text, lang, source),
`labels` (doc_id, quality, toxic) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.corpus import (
    read_table,
    resolve_tokenizer_path,
    sanitize_text,
    split_words,
)
from meterline.llm.licenses import scan_licenses
from meterline.llm.line_quality import LineModel, fit_line_model
from meterline.llm.mixing import MixPlan, plan_mix
from meterline.llm.pieces import encode_pieces
from meterline.llm.quality_rules import apply_quality_rules
from meterline.llm.search import PivotIndex, is_finite
from meterline.llm.simhash import find_near_duplicate_groups
from meterline.llm.token_counts import with_token_counts
from meterline.llm.token_shards import write_token_shards
from meterline.llm.toxicity import (
    ClassifierChain,
    fit_classifier_chain,
    sample_training_examples,
    with_toxicity_subtypes,
)
from meterline.operators.sequences import with_rank
from meterline.operators.skew import join_lookup
from meterline.scratch import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

SOURCE_WEIGHTS = (5, 2, 1)
EOS_ID = 2
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it adds to the mix (`taken`)."""
    mix = plan_weighted_mix(read_table(spark, corpus, "documents"))
    targets = mix.sources.select(
        F.to_json(F.array("source")).alias("pattern"), "source_size", "target"
    )
    joined = join_lookup(
        mix.documents.withColumn("pattern", F.to_json("sources")), targets, ["pattern"]
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def token_shard_digests(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Write all token ids to wavelet-matrix shards and read back each document's start offset, length and checksum."""
    docs = read_table(spark, corpus, "documents")
    output_dir = new_scratch_path(spark, "token-shards")
    stored_docs = write_token_shards(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizers), output_dir, EOS_ID
    ).documents()
    return stored_docs.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def simhash_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(
        read_table(spark, corpus, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession, corpus: str, limit: int = 512, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of `limit` tokens."""
    token_counts = with_token_counts(
        read_table(spark, corpus, "documents"),
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizers),
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's `toxic` flag, the underlying `score`, and the probability of each toxicity subtype."""
    docs = read_table(spark, corpus, "documents")
    chain = train_toxicity_model(spark, corpus)
    scored = docs.select("doc_id", chain.probabilities(docs).alias("found"))
    score = F.col("found.toxic")
    subtypes = F.col("found").dropFields("toxic")
    return scored.select(
        "doc_id",
        (score >= TOXICITY_THRESHOLD).alias("toxic"),
        score.alias("score"),
        subtypes.alias("kinds"),
    )


def nearest_embeddings(
    spark: SparkSession, corpus: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` other vectors by inner product for each vector whose id is a multiple of `query_every`.

    Components are quantized to steps of 1/256.
    """
    embeddings = read_table(spark, corpus, "embeddings").filter(is_finite("embedding"))
    quantized = F.transform(
        "embedding", lambda value: F.floor(256 * value.cast("double"))
    )
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality `score`, its `predicted` label, and whether it was `held_out` from training."""
    docs = read_table(spark, corpus, "documents")
    model = train_quality_model(spark, corpus)
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), model.score(docs).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def license_matches(spark: SparkSession, corpus: str) -> DataFrame:
    """Return one row per document and matched license notice or license text."""
    return scan_licenses(read_table(spark, corpus, "documents"))


def rule_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's text statistics and whether it is `kept` under its language and source's thresholds."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(read_table(spark, corpus, "documents")).select(
        "doc_id", *stat_cols, "base_failed", "kept"
    )


def piece_ids(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece `ids` and whether decoding them reproduces its text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizers)
    docs = read_table(spark, corpus, "documents")
    hashed_docs = docs.select(
        "doc_id", "text", F.xxhash64(sanitize_text()).alias("digest")
    )
    encoded = encode_pieces(hashed_docs, model_path, with_decoded=True)
    round_trip = F.xxhash64("decoded") == F.col("digest")
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def plan_weighted_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the same total word count as `docs`.

    Sources are sorted by name, nulls last, and assigned weights by cycling through `SOURCE_WEIGHTS`.
    """
    source = F.col("source")
    ranked = with_rank(
        docs.select(source.cast("string")).distinct(), [], [source.asc_nulls_last()]
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[(F.col("rank") - 1) % len(SOURCE_WEIGHTS)]
    return plan_mix(
        docs,
        F.size(split_words()),
        F.array(source),
        ranked.select(source, weight.alias("weight")),
    )


def train_quality_model(spark: SparkSession, corpus: str) -> LineModel:
    """Train the quality model on about 80% of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, corpus, "labels").filter(~_is_holdout())
    return fit_line_model(read_table(spark, corpus, "documents"), labels)


def train_toxicity_model(spark: SparkSession, corpus: str) -> ClassifierChain:
    """Train a classifier chain that predicts the toxicity subtypes first and the `toxic` label last."""
    docs = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels")
    return fit_classifier_chain(
        with_toxicity_subtypes(sample_training_examples(docs, labels, ["toxic"]))
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
