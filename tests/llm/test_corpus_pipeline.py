"""End-to-end tests that check each pipeline stage on a synthetic corpus with injected defects."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import generate_text
from tripcast.llm.bpe import Tokenizer
from tripcast.llm.staging import StagingDirectory

RNG = Random(1)
PASSAGE = generate_text(RNG, 51)
QUESTION = generate_text(RNG, 20)
ORIGINAL = generate_text(RNG, 200)
CLEAN_DOCS = {doc_id: generate_text(RNG, 120) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(RNG, 80).replace(" ", "$$$ ") for doc_id in range(100, 120)
}
INJECTED_DOCS = {
    200: ORIGINAL,
    201: ORIGINAL,
    202: f"{ORIGINAL} {generate_text(RNG, 5)}",
    203: f"{generate_text(RNG, 100)}\n{PASSAGE}",
    204: f"{PASSAGE}\n{generate_text(RNG, 100)}",
    205: PASSAGE,
    206: f"{generate_text(RNG, 100)} {QUESTION.title()}",
    207: generate_text(RNG, 50_000),
    None: generate_text(RNG, 120),
}
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    | dict.fromkeys(["selected", "digest", "repeated_spans", "hit_spans"], pa.string())
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def run_pipeline(spark, data_dir, texts, labels):
    """Run the pipeline and return the output tables keyed by stage name."""
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in texts
    ]
    tables = {
        "documents": pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA),
        "labels": pa.Table.from_pylist(labels, LABELS_SCHEMA),
        "benchmark": pa.table({"item_id": [1], "text": [QUESTION]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (0, CLEAN_DOCS[0]),
        (300, None),
        (301, ""),
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2]
    ]
    return run_pipeline(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


def test_each_stage_drops_exactly_the_expected_documents(stages):
    expected_ids = [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS, 0]
    dropped_by_stage = {
        "quality": LOW_QUALITY_DOCS,
        "near_duplicates": [0, 201, 202],
        "repeated_passages": [205],
        "decontamination": [206],
        "tokenisation": [],
    }
    for name, dropped_ids in dropped_by_stage.items():
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        actual_ids = [
            doc_id
            for doc_id in stages[name]["doc_id"].to_pylist()
            if doc_id not in (300, 301)
        ]
        assert sorted(actual_ids, key=str) == sorted(expected_ids, key=str), name


def test_stages_before_tokenisation_preserve_columns(stages):
    *filtered_tables, final_table = stages.values()
    assert all(
        table.schema.names == DOCUMENTS_SCHEMA.names for table in filtered_tables
    )
    assert final_table.schema.names[-2:] == ["token_ids", "n_tokens"]


def test_tokens_decode_to_source_text_without_repeated_passage(stages):
    final_table = stages["tokenisation"].combine_chunks()
    decoded = Tokenizer.load().decode(final_table["token_ids"].chunk(0))
    for row, text in zip(
        final_table.select(["doc_id", "n_chars"]).to_pylist(), decoded
    ):
        assert text == (CLEAN_DOCS | INJECTED_DOCS).get(row["doc_id"], "").replace(
            PASSAGE, ""
        )
        assert row["n_chars"] == len(text)


def test_empty_corpus_produces_empty_output_at_every_stage(spark, tmp_path):
    assert not any(map(len, run_pipeline(spark, tmp_path, [], []).values()))


def test_staging_directory_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with StagingDirectory(spark) as staging:
        initial_paths = set(checkpoint_dir.iterdir())
        retained_df = staging.keep(staging.stage(spark.range(5).repartition(2)))
        assert set(checkpoint_dir.iterdir()) > initial_paths
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert retained_df.count() == 5
