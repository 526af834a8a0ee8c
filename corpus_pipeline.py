"""From raw documents to packed training sequences, in five stages.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve the input columns. Documents with null or empty text pass the
toxicity filter but are dropped by the quality rules. Empty input produces no sequences.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starboard.llm.corpus import Corpus
from starboard.llm.jaccard import JaccardJoin
from starboard.llm.mixing import mix_sources
from starboard.llm.packing import assemble_sequences, chunk_documents, pack
from starboard.llm.repetition import check_repetition
from starboard.llm.tasks import with_columns_preserved
from starboard.llm.tokens import tokenizer_path
from starboard.session import build_session
from starboard.storage import write_parquet
from starboard.workspace import stage_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    predict = Corpus(spark, sf_dir).toxicity_model().transform
    return with_columns_preserved(
        docs, ["text"], lambda df: predict(df).filter("predicted = 0")
    )


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return with_columns_preserved(
        docs, ["text"], lambda df: check_repetition(df).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each cluster's lowest id."""
    return JaccardJoin(docs).representatives()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source's share is proportional to the square root of its size."""
    return with_columns_preserved(docs, ["doc_id", "source", "text"], mix_sources)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every copy of each document into 2,048-token sequences, as chunks of token ids."""
    chunks = chunk_documents(docs, tokenizer_path())
    return pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_repetitive),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, staging each result as Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage_fn in STAGES:
        docs = stage_as_parquet(stage_fn(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row of token ids per sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of the tables documents and labels")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    write_parquet(assemble_sequences(run(build_session(), args.corpus)), args.output)


if __name__ == "__main__":
    main()
