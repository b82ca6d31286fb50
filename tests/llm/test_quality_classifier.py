"""Tests for the factorisation machine against its definition, and the classifier on held-out data."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfwise.llm import queries
from shelfwise.llm.factorisation import FactorisationMachine, SparseRows
from shelfwise.llm.quality_classifier import fit_quality_model
from tests.helpers import assert_same_rows, create_df, collect_tuples
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose

LABELS_SCHEMA = "doc_id bigint, quality int"
ROWS = SparseRows(
    np.array([0, 2, 5, 1, 2]), np.array([1, 0.5, -2, 3, 1]), np.array([0, 3, 3, 5])
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (6, 4))


def generate_low_quality_text(seed):
    """Generate prose that is deliberately corrupted in one of three ways."""
    text = generate_prose(seed)
    return (text.upper().replace(" ", "!! "), text.replace(" ", " | "), text[:40] * 20)[
        seed % 3
    ]


def generate_examples(seeds):
    return [
        (
            seed,
            (
                generate_low_quality_text(seed)
                if seed % 4 == 0
                else generate_prose(seed, 60 + seed)
            ),
        )
        for seed in seeds
    ]


def create_labels_df(spark, seeds, *extra_rows):
    return create_df(
        spark,
        LABELS_SCHEMA,
        [*[(seed, int(seed % 4 > 0)) for seed in seeds], *extra_rows],
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 0), (1, None), (2, 1), (999, 0)]
    rows = [*generate_examples(range(120)), *generate_examples([2]), (None, None)]
    labels_df = create_labels_df(spark, range(120), *edge_case_labels)
    return fit_quality_model(
        create_documents_df(spark, rows), labels_df, ["n_chars", "source"]
    )


def test_sum_of_squares_identity_matches_explicit_pairwise_sum():
    logits = []
    for row in map(ROWS.take, np.arange(3)[:, None]):
        terms = PARAMETERS[row.slots] * row.values[:, None]
        logits.append(
            terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    expected = 1 / (1 + np.exp(-np.array(logits)))
    assert FactorisationMachine(PARAMETERS).probabilities(ROWS) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])

    def log_loss(parameters):
        probabilities = FactorisationMachine(parameters).probabilities(ROWS)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    feature_indices, gradient = FactorisationMachine(PARAMETERS).gradient(ROWS, labels)
    step = np.random.default_rng(1).normal(0, 1e-6, PARAMETERS.shape)
    loss_delta = (log_loss(PARAMETERS + step) - log_loss(PARAMETERS - step)) / 2
    assert (gradient * step[feature_indices]).sum() == pytest.approx(
        loss_delta, rel=1e-5
    )


def test_learns_nonlinear_feature_interactions():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8, "f4"), np.arange(0, 9, 2)
    )
    trained = FactorisationMachine.untrained(4, 4, 0).trained(
        rows, np.array([1, 0, 0, 1]), 300, 0
    )
    assert trained.probabilities(rows) == pytest.approx([1, 0, 0, 1], abs=0.2)


def test_classifies_unseen_documents_correctly(spark, model):
    predictions = model.score(
        create_documents_df(spark, generate_examples(range(120, 200)))
    ).collect()
    assert all(row.predicted == (row.doc_id % 4 > 0) for row in predictions)


def test_end_of_long_text_affects_prediction(spark, model):
    texts = [
        generate_prose(1, 150),
        generate_prose(1, 150)
        + " ".join(generate_low_quality_text(seed) for seed in range(0, 900, 3)),
    ]
    predictions = sorted(model.score(create_documents_df(spark, texts)).collect())
    assert [row.predicted for row in predictions] == [1, 0]


def test_handles_edge_case_rows(odd_documents, model):
    predictions = model.score(odd_documents).collect()
    assert_same_rows(
        [row[:1] for row in predictions], [row[:1] for row in make_edge_case_rows()]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    scores = {row.doc_id: row.score for row in predictions}
    assert (scores[0], scores[100]) == (scores[1], scores[302])

    accepted_df = model.keep_accepted(odd_documents)
    assert accepted_df.columns == odd_documents.columns
    assert_same_rows(
        accepted_df.select("doc_id").collect(),
        [row[:1] for row in predictions if row.predicted],
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = create_documents_df(spark, generate_examples(range(60)))
    labels_df = create_labels_df(spark, range(60))
    baseline, repartitioned, full_sample = (
        fit_quality_model(
            documents_df.repartition(num_partitions),
            labels_df,
            max_examples=limit,
            epochs=1,
        ).machine
        for num_partitions, limit in [(1, 20), (7, 20), (1, 60)]
    )
    assert np.array_equal(baseline.parameters, repartitioned.parameters)
    assert np.count_nonzero(baseline.parameters[:, 0]) < np.count_nonzero(
        full_sample.parameters[:, 0]
    )


def test_untrained_model_accepts_every_document(spark, no_documents):
    untrained_model = fit_quality_model(no_documents, create_labels_df(spark, range(9)))
    assert collect_tuples(
        untrained_model.score(
            create_documents_df(spark, [generate_low_quality_text(0)])
        )
    ) == [(0, 0.5, 1)]
    assert collect_tuples(untrained_model.score(no_documents)) == []
    assert collect_tuples(untrained_model.keep_accepted(no_documents)) == []


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    predictions_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1)
        for i, row in predictions_by_id.items()
    )
    for quality in (0, 1):
        rows = [
            predictions_by_id[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        ]
        assert np.mean([row.predicted == quality for row in rows if row.held_out]) > 0.9
