"""Jobs that run each corpus operator on a full table and report one row per input.

Large outputs are reduced to SHA-256 digests so that runs can be compared. Call the operators
directly to get the texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tripcast.llm import bpe, decontamination, repeats, token_counts
from tripcast.llm.html_extraction import extract_main_text
from tripcast.llm.jaccard_join import SimilarityConfig, similarity_components
from tripcast.llm.labelled import is_held_out
from tripcast.llm.nearest_neighbours import VectorIndex
from tripcast.llm.quality import QualityModel
from tripcast.llm.spans import between, extract_spans, total_span_length
from tripcast.llm.tables import read_corpus_table
from tripcast.llm.toxicity import ToxicityModel

REPORTED_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding menus, adverts and comments."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_length_histogram(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count documents by token length, and report what each length retains as a context limit.

    ``quantiles`` lists the ``REPORTED_QUANTILES`` that fall at the row's length.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    histogram = token_counts.length_histogram(docs, bpe.Tokenizer.load(ranks_path))
    return histogram.withColumn(
        "quantiles", token_counts.matching_quantiles(REPORTED_QUANTILES)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the documents that are not ``held_out``, then grade all documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = QualityModel.fit(docs, _read_training_labels(spark, data_dir))
    return model.score(docs.withColumn("held_out", is_held_out(col("doc_id")))).drop(
        "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return similarity_components(docs, SimilarityConfig(shingle_words=3, threshold=0.9))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents that are not ``held_out``, then score all documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, _read_training_labels(spark, data_dir))
    return model.score(docs.withColumn("held_out", is_held_out(col("doc_id")))).drop(
        "text"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document to show that tokenisation is lossless."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_texts(
        docs, bpe.Tokenizer.load(ranks_path), round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _hash_joined_strings(col("token_ids").cast("array<string>"), " ").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_joined_strings(col("item_ids"), ",").alias("items_sha256"),
        expr("n_hit > 0 AS contaminated"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 100
) -> DataFrame:
    """Find ten nearest neighbours for each embedding whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_step == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing all repeated substrings of 400 bytes or more."""
    annotated = repeats.with_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    text = coalesce("text", lit(""))
    spans = col("repeated_spans")
    retained_segments = extract_spans(text, between(spans, octet_length(text)))
    return annotated.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        _hash_joined_strings(retained_segments).alias("kept_sha256"),
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )


def _hash_joined_strings(strings: Column, separator: str = "") -> Column:
    return sha2(array_join(strings, separator), 256)
