"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. From the second stage on, rows with a null doc_id are dropped
and the rest are deduplicated by doc_id. Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.llm.language_id import fit_language_model, filter_by_language_score
from feedmetrics.llm.line_dedup import remove_repeated_lines
from feedmetrics.llm.near_dedup import drop_near_duplicates
from feedmetrics.llm.packing import pack_documents
from feedmetrics.llm.secret_scan import redact_secrets
from feedmetrics.llm.tables import read_corpus_table
from feedmetrics.session import build_session
from feedmetrics.sources.workspace import new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in a corpus language.

    The model is trained on documents with a `lang` label and also applied to unlabeled ones.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and drop documents that become empty as a result.

    Documents whose text was already null or blank are kept unchanged.
    """
    return remove_repeated_lines(docs, drop_emptied=True)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text. No documents are dropped, and null texts stay null."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed sequences, each with its token ids and their checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("secret_scan", redact),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result.

    Each result is written as Parquet under its stage's name and read back for the next stage.
    Results go to `output`, which must not already contain them. If `output` is not set, they go to
    a scratch directory that lasts until the application ends.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the results of the stages")
    arguments = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run_pipeline(spark, arguments.data_dir, arguments.output)


if __name__ == "__main__":
    main()
