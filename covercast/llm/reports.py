"""Reports that run each operator on a full table from an input directory.

Reports return digests instead of long texts and token lists, so runs are cheap to compare.
Those that can be expressed in SQL have an equivalent DuckDB ``<report>.sql`` next to this file.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.llm import quality_classifier
from covercast.llm.collocations import CollocationRanker
from covercast.llm.corpus import (
    is_held_out,
    read_table,
    read_training_labels,
    read_positive_ids,
)
from covercast.llm.exact_dedup import mark_exact_duplicates
from covercast.llm.html_extraction import extract_main_text
from covercast.llm.near_dedup import NearDeduplicator
from covercast.llm.packing import SequencePacker
from covercast.llm.quality_rules import apply_quality_rules
from covercast.llm.secret_scan import SHAPES, find_secrets
from covercast.llm.source_divergence import SourceDivergence
from covercast.llm.substring_dedup import SubstringDeduplicator
from covercast.llm.tokenization import (
    BpeTokenizer,
    token_count,
    resolve_vocabulary_path,
)
from covercast.llm.top_k_search import HistogramSearch, quantize
from covercast.llm.warc import WarcWriter, read_warc
from covercast.sources.scratch import create_scratch_folder

VOCABULARY_FILENAME = "word_bpe_49k.json"
# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_STRIDE = 50


def get_report_sql(report_name: str) -> str:
    """Return the reference SQL query for the named report."""
    return Path(__file__).with_name(f"{report_name}.sql").read_text()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length in code points, and its location in the page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4096-token sequences."""
    return piece_report(pack_documents(read_table(spark, data_dir, "documents")))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the default vocabulary and return the packed pieces."""
    return SequencePacker().pack(
        docs,
        BpeTokenizer(docs.sparkSession, resolve_vocabulary_path(VOCABULARY_FILENAME)),
    )


def piece_report(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the pieces with a checksum of their token ids, followed by any ``extra_cols``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_cols, *extra_cols
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which copy is kept."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of secrets matching known patterns, and all spans."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return docs.select("doc_id", find_secrets("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SHAPES
        ),
        F.sha2(format_spans(filter_by_kind(*SHAPES)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. Training excludes held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    return quality_classifier.score_quality(
        docs, read_positive_ids(spark, data_dir)
    ).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word windows and hash the remaining text."""
    deduplicated = SubstringDeduplicator().remove(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output_dir`` or a scratch folder, and read the records back."""
    archive_dir = output_dir or f"{create_scratch_folder(spark, 'archives')}/pages"
    WarcWriter().write(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy that is kept."""
    return NearDeduplicator().classes(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer(spark, resolve_vocabulary_path(VOCABULARY_FILENAME))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.round_trip("text").alias("tokens")).select(
        "doc_id",
        token_count("tokens.ids").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule counts, filter result, and matching learned rule, if any."""
    docs = read_table(spark, data_dir, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, read_training_labels(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise distances and the ten most over-represented terms per language and source."""
    return SourceDivergence().audit(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 most strongly associated bigrams and trigrams for each language."""
    return CollocationRanker().mine(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return HistogramSearch().search(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )
