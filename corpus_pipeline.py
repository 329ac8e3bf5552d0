"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the labels
and benchmark. The first four stages only filter rows. Each stage's output is materialized, so no stage is
recomputed and an executor failure only reruns that executor's tasks in the current stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lodgemart.llm.bpe import bpe_encode
from lodgemart.llm.corpus import is_held_out, read_corpus_table
from lodgemart.llm.decontamination import drop_contaminated
from lodgemart.llm.language_id import LanguageModel
from lodgemart.llm.simhash import drop_near_duplicates
from lodgemart.llm.toxicity import ToxicityModel
from lodgemart.llm.vocabularies import WORD_BPE, tokenizer_path
from lodgemart.session import build_session
from lodgemart.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain no letters or whose language is ambiguous."""
    return LanguageModel.fit(docs.filter(~is_held_out())).keep(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the training labels and remove documents it scores as toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return ToxicityModel.fit(docs, labels.filter(~is_held_out())).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document with BPE and return its token ids and decoded text."""
    encoded = bpe_encode(docs, tokenizer_path(WORD_BPE), decode=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "decoded")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line or via spark-submit."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenise a corpus."
    )
    parser.add_argument(
        "corpus",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
