"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. Null
text is treated as empty, text is never truncated, and empty input produces empty output.

Two stages process text in Python workers while their output is written. To limit memory usage,
they set a small Arrow batch size unless the session already configures one.

    python corpus_pipeline.py inputs/ sequences/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from covercast import build_session
from covercast.llm.corpus import read_table, read_positive_ids
from covercast.llm.exact_dedup import drop_exact_duplicates
from covercast.llm.near_dedup import NearDeduplicator
from covercast.llm.packing import SequencePacker
from covercast.llm.quality_classifier import drop_low_quality
from covercast.llm.reports import pack_documents, piece_report
from covercast.llm.secret_scan import redact_secrets
from covercast.llm.tasks import prefer_small_batches, store
from covercast.sources.scratch import release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Keep all if there are no positive examples."""
    prefer_small_batches(spark)
    return drop_low_quality(docs, read_positive_ids(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest ID even if entire rows repeat."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates."""
    return NearDeduplicator().drop(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` if present. Rows without secrets are unchanged."""
    prefer_small_batches(spark)
    masked_df = docs.select(
        F.struct("*").alias("row"), redact_secrets("text").alias("masked")
    )
    row, masked = F.col("row"), F.col("masked")
    updated_row = row.withField("text", masked)
    if "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        length = F.length(masked).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    result = F.when(masked != row.text, updated_row).otherwise(row)
    return masked_df.select(result.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per piece with token IDs."""
    return piece_report(pack_documents(docs), "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline and write one row per padded sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    SequencePacker().sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
