"""Predefined jobs that each apply one text operator to a full table in a data directory."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.llm.byte_pairs import BytePairCodec
from taktline.llm.chunks import tokenizer_file
from taktline.llm.extraction import extract_main_text
from taktline.llm.jaccard import jaccard_join
from taktline.llm.markov_scoring import MarkovLanguageModel
from taktline.llm.mixing import mix_sources
from taktline.llm.quality import assess_quality
from taktline.llm.tasks import Columns
from taktline.llm.token_shards import Shard, write_token_shards
from taktline.llm.toxicity import ToxicityModel
from taktline.operators.joins import estimated_bytes
from taktline.session import new_scratch_folder, spread

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SHARD_TOKENIZER = "byte_bpe_50k.json"
_SPLIT_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. If it is too small for Spark to split, repartition it across all cores, as text is CPU-heavy."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return (
        spread(df)
        if len(df.inputFiles()) == 1 and estimated_bytes(df) < _SPLIT_BYTES
        else df
    )


def in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold``, one of five assigned by the CRC-32 of its id. Null ids are in none."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out fold 0 for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(0))
    return ToxicityModel.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out."""
    scores = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores.select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its trigram perplexity and whether it passes the quality filter."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained with fold 1 held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", in_fold(1))
    return MarkovLanguageModel.train(docs.where("NOT held_out")).score(
        docs, ["doc_id", "held_out"]
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec.from_file(tokenizer_file(MULTILINGUAL_RANKS))
    return codec.encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's start offset, length and checksum."""

    def compute_checksums(shard: Shard, shard_start: int) -> Iterator[Columns]:
        token_ids = shard.matrix.tokens().astype("<u4")
        checksums = [
            zlib.crc32(token_ids[start:end]) for start, end in pairwise(shard.offsets)
        ]
        yield shard.doc_ids, shard_start + shard.offsets[:-1], np.diff(
            shard.offsets
        ), checksums

    docs = read_table(spark, data_dir, "documents")
    corpus = write_token_shards(
        docs, new_scratch_folder(spark, "tokens"), tokenizer_file(SHARD_TOKENIZER)
    )
    return corpus.map_shards(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def balanced_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled mix the size of the corpus, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
