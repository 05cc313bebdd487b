"""Preprocess a text corpus: filter toxic and low-quality documents, deduplicate, mix sources and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

``DATA`` contains ``documents.parquet`` and ``labels.parquet``. Each stage is checkpointed to the shared directory as
Parquet, so losing an executor only requires recomputing its partitions of the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline import build_session
from taktline.llm.byte_pairs import BytePairCodec
from taktline.llm.chunks import tokenizer_file
from taktline.llm.jaccard import drop_near_duplicates
from taktline.llm.mixing import mix_sources
from taktline.llm.quality import drop_low_quality
from taktline.llm.queries import MULTILINGUAL_RANKS, read_table, toxicity_model
from taktline.llm.tasks import settle


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Without labels, keep all rows."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or outside the perplexity range for its language."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with no id or no words are always kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs, annotate=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` per row. Null text yields no tokens."""
    codec = BytePairCodec.from_file(tokenizer_file(MULTILINGUAL_RANKS))
    encoded = codec.encode(docs, keep=["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data")
    parser.add_argument("out")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)
