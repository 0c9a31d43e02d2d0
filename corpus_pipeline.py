"""Pipeline that converts raw documents to token ids for language model training.

Each stage takes the Spark session, the previous stage's output, and the data directory, which
also contains the quality labels and the benchmark.

Stages read only ``doc_id`` and ``text``; other columns pass through regardless of name. Ids may
be null or duplicated, and duplicate rows are reduced to one. Null text is treated as empty: the
classifier scores it, no later stage drops it, and it has no tokens. Long texts are not truncated,
and empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tripcast.llm.bpe import Tokenizer, encode_texts
from tripcast.llm.decontamination import drop_contaminated
from tripcast.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tripcast.llm.quality import QualityModel
from tripcast.llm.repeats import remove_repeats
from tripcast.llm.tables import read_corpus_table
from tripcast.sources.storage import resolve_output_folder, write_table

NEAR_DUPLICATE = SimilarityConfig(shingle_words=5, threshold=0.8)
# Low enough to detect a repeat of fifty short words, high enough to ignore a recurring sentence.
REPEAT_BYTES = 200
# Executor heaps are fully expanded after the earlier stages, so the tokenizer cache must be small.
CACHED_TRANSITIONS = 60_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset."""
    return QualityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels")).select(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all long repeated passages and drop documents left blank as a result."""
    deduped_df = remove_repeats(
        docs.selectExpr("struct(*) AS row", "doc_id", "text"), REPEAT_BYTES
    )
    has_repeats = size("repeated_spans") > 0
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    updated_df = deduped_df.withColumn(
        "row", when(has_repeats, updated_row).otherwise(col("row"))
    )
    return updated_df.filter(~has_repeats | col("text").rlike(r"\S")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count ``n_tokens``."""
    encoded_df = encode_texts(
        docs, replace(Tokenizer.load(), max_transitions=CACHED_TRANSITIONS)
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``output_dir/<stage name>``."""
    output_dir = resolve_output_folder(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
