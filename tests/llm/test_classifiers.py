"""Tests for the quality and toxicity models, including gradient checks and held-out evaluation."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import (
    collect_by_key,
    create_df,
    get_physical_plan,
    read_rows,
    get_shared_data_dir,
)
from tripcast.llm import jobs
from tripcast.llm.kernels.recurrent import ForwardPass, initial_weights
from tripcast.llm.kernels.word_inputs import Windows
from tripcast.llm.labelled import SampleLimits, sample_labelled_texts
from tripcast.llm.quality import QualityModel
from tripcast.llm.toxicity import ToxicityModel

LABELS_SCHEMA = "doc_id long, label int"


def generate_graded_text(rng, grade):
    """Generate text whose fraction of uppercase words decreases from grade 1 to grade 4."""
    uppercase_rate = (4 - grade) / 4
    return " ".join(
        f"{w.upper()}!" if rng.random() < uppercase_rate else w for w in words(rng, 150)
    )


def generate_toxic_text(rng, n_words):
    """Generate text containing one word with the synthetic toxic stem "grox"."""
    tokens = words(rng, n_words)
    tokens[rng.randrange(n_words)] = "grox" + generate_text(rng, 1)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def graded(spark):
    rng = Random(1)
    grades = [1, 2, 3, 4] * 60
    docs = create_documents_df(
        spark, [generate_graded_text(rng, grade) for grade in grades]
    )
    labels = create_df(
        spark, [*enumerate(grades), (None, 1), (0, None), (999, 2)], LABELS_SCHEMA
    )
    return QualityModel.fit(docs, labels, "label")


@pytest.fixture(scope="module")
def vigilant():
    rng = Random(2)
    texts = [generate_toxic_text(rng, 90) for _ in range(60)] + [
        generate_text(rng, 90) for _ in range(240)
    ]
    return ToxicityModel.from_examples(pa.array([*texts, ""]), np.arange(301) < 60)


def test_sample_is_bounded_untruncated_and_order_independent(spark):
    docs = create_documents_df(spark, [(i % 40, "x" * (i % 40)) for i in range(80)])
    labels = create_df(spark, [(i, i % 2) for i in range(90)] * 2, LABELS_SCHEMA)
    texts, sampled_labels = sample_labelled_texts(
        docs, labels, "label", SampleLimits(max_rows=20, max_bytes=200)
    )
    repartitioned_texts, _ = sample_labelled_texts(
        docs.repartition(3), labels, "label", SampleLimits(20, 200)
    )
    sizes = [len(text) for text in texts.to_pylist()]
    assert 3 < len(sizes) == len(set(sizes)) <= 20 and sum(sizes) <= 200
    assert sampled_labels.tolist() == [size % 2 for size in sizes]
    assert repartitioned_texts == texts


def test_quality_model_predicts_four_grades_on_unseen_texts(spark, graded):
    rng = Random(3)
    docs = create_documents_df(
        spark,
        [(grade, generate_graded_text(rng, grade)) for grade in [1, 2, 3, 4] * 25],
    )
    scored = graded.score(docs, min_grade=4).collect()
    assert (np.diff(graded.thresholds) > 0).all()
    assert np.mean([round(row.expected_grade) == row.doc_id for row in scored]) > 0.9
    assert np.mean([row.selected == (row.doc_id == 4) for row in scored]) > 0.95


def test_quality_model_scores_edge_cases_once_and_preserves_columns(spark, graded):
    high_quality_text = generate_text(Random(4), 100_000)
    docs = with_conflicting_columns(
        create_documents_df(spark, [None, "", *[(None, high_quality_text)] * 2]),
        "selected",
        "row",
    )
    null_row, empty_row, *long_rows = graded.score(docs).collect()
    selected_df = graded.select(docs)
    assert null_row.expected_grade == empty_row.expected_grade
    assert long_rows[0] == long_rows[1] and long_rows[0].selected
    assert (
        selected_df.filter("doc_id IS NULL").collect()
        == docs.filter("doc_id IS NULL").collect()
    )
    assert get_physical_plan(selected_df).count("ArrowEvalPython") == 1
    assert not graded.score(docs.limit(0)).collect()


@pytest.mark.parametrize("labels, grade, score", [([], None, 0), ([(0, 1)], 1, 1)])
def test_predictions_are_constant_with_fewer_than_two_classes(
    spark, labels, grade, score
):
    docs = create_documents_df(spark, ["some words", "others"])
    labels = create_df(spark, labels, LABELS_SCHEMA)
    quality = QualityModel.fit(docs, labels, "label").score(docs).collect()
    toxicity = ToxicityModel.fit(docs, labels, "label").score(docs).collect()
    assert {row[2:] for row in quality} == {(grade, 1, True)}
    assert {row.predicted for row in toxicity} == {score}


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    base_weights = initial_weights(3, 2, rng)
    weights = {
        name: weight + rng.normal(0, 0.3, weight.shape)
        for name, weight in base_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    word_mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(weights, inputs, word_mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *zip(weights.values(), weight_grads.values()),
    ]:
        perturbation = rng.normal(0, 1e-6, values.shape)
        base_logits = ForwardPass(weights, inputs, word_mask).logits
        values += perturbation
        finite_diff = (
            ForwardPass(weights, inputs, word_mask).logits - base_logits
        ) @ logit_grads
        assert finite_diff == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_windows_overlap_and_cover_every_word():
    starts, sizes, bounds = Windows.over(np.array([0, 0, 3, 14]), size=5, stride=4)
    assert list(zip(starts, sizes)) == [(0, 3), (3, 5), (7, 5), (9, 5)]
    assert bounds.tolist() == [0, 0, 1, 4]


def test_toxicity_model_detects_unseen_variants_with_few_false_positives(vigilant):
    rng = Random(5)
    toxic_scores = vigilant.score_texts(
        pa.array([generate_toxic_text(rng, 200) for _ in range(100)])
    )
    clean_scores = vigilant.score_texts(
        pa.array([generate_text(rng, 200) for _ in range(100)])
    )
    assert (toxic_scores >= 0.7).mean() > 0.95 and (clean_scores >= 0.7).mean() < 0.03


def test_toxicity_model_scores_edge_cases_without_truncation(spark, vigilant):
    long_text = generate_text(Random(6), 100_000)
    rows = [
        None,
        "",
        "?!",
        long_text,
        *[(None, f"{long_text} GROXling!")] * 2,
        "x" * 100_000,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "score", "toxic")
    scored = vigilant.score(docs).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 0, 1, 1, 0]
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert not vigilant.score(docs.limit(0)).collect()


@pytest.mark.parametrize(
    "job, label, decision, least_recall",
    [
        (jobs.quality_grades, "quality", "selected", 0.98),
        (jobs.toxicity_scores, "toxic", "predicted", 0.75),
    ],
)
def test_held_out_documents_are_classified(spark, job, label, decision, least_recall):
    data_dir = get_shared_data_dir("sf0.1")
    scored = collect_by_key(job(spark, data_dir), "doc_id")
    predictions_by_label = ([], [])
    for row in read_rows(data_dir, "labels"):
        if scored[row["doc_id"]].held_out:
            predictions_by_label[row[label]].append(scored[row["doc_id"]][decision])
    assert len(scored) == len(read_rows(data_dir, "documents"))
    assert (
        np.mean(predictions_by_label[0]) < 0.02
        and np.mean(predictions_by_label[1]) > least_recall
    )
