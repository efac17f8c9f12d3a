"""Test that the classifier learns passage attention from document labels and generalizes."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    make_low_quality_text,
    make_prose,
    create_labels_df,
    save_table,
    make_dirty_documents,
)
from tests.support import read_table_rows, collect_tuples
from wellcast.llm import jobs
from wellcast.llm.attention import AttentionModel, TrainingConfig
from wellcast.llm.passages import encode_passages
from wellcast.llm.quality_classifier import (
    drop_low_quality,
    load_quality_model,
    save_quality_model,
    score_quality,
    train_quality_model,
)


def mostly_prose(seed):
    """Generate prose that contains a low-quality passage when the seed is even."""
    middle = make_prose(-seed, 70) if seed % 2 else make_low_quality_text(seed, 70)
    return f"{make_prose(seed, seed % 7 * 60)} {middle} {make_prose(seed + 999, seed % 5 * 80)}"


def encode_bags(*texts):
    return encode_passages(
        pa.array([(text or "").encode() for text in texts], pa.binary())
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = create_labels_df(
        spark, {**{seed: seed % 2 for seed in range(300)}, None: 0, 300: None}
    )
    return train_quality_model(
        make_dirty_documents(documents(spark, map(mostly_prose, range(301)))), labels
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 3, 5])
    labels = np.array([1.0, 0, 1])
    model = AttentionModel.fit(
        instances, bag_sizes, labels, TrainingConfig(4, 3, steps=20)
    )

    def compute_loss():
        return -np.mean(
            np.log(np.abs(1 - labels - model.forward(instances, bag_sizes).scores))
        )

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        loss_before = compute_loss()
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        model.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_batch_encoding_matches_individual_encoding():
    texts = [*EDGE_CASE_TEXTS, make_prose(1, 48), make_prose(2, 49), "x" * 5000, ""]
    features, bag_sizes = encode_bags(*texts)
    assert bag_sizes.tolist() == [*[1] * len(EDGE_CASE_TEXTS), 1, 2, 1, 1]
    assert np.array_equal(features, np.vstack([encode_bags(text)[0] for text in texts]))


def test_classifies_unseen_documents_accurately(spark, model):
    docs = documents(spark, {seed: mostly_prose(seed) for seed in range(1000, 1200)})
    predictions = collect_tuples(score_quality(docs, model), "doc_id", "predicted")
    assert np.mean([seed % 2 == predicted for seed, predicted in predictions]) > 0.97


def test_attention_focuses_on_low_quality_suffix_of_long_text(model):
    output = model.forward(
        *encode_bags(f"{make_prose(5, 48 * 20)} {make_low_quality_text(3, 96)}")
    )
    assert output.scores[0] < 0.5 < output.attention[-2:].sum()


def test_scores_every_row(spark, model):
    docs = make_dirty_documents(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, make_prose(1, 150_000), make_low_quality_text(1, 80)],
        ),
        "score",
    )
    scores = collect_tuples(score_quality(docs, model), "score", "predicted")
    assert len(scores) == docs.count()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scores
    )
    filtered_df = drop_low_quality(docs, model).filter(
        f"doc_id >= {len(EDGE_CASE_TEXTS)}"
    )
    assert (
        collect_tuples(filtered_df, "doc_id", "score")
        == [(len(EDGE_CASE_TEXTS), "x")] * 2
    )


def test_save_and_load_preserves_model_scores(spark, model, output_dir):
    save_quality_model(spark, model, output_dir)
    bags = encode_bags(mostly_prose(1), mostly_prose(2))
    loaded_model = load_quality_model(spark, output_dir)
    assert np.array_equal(
        loaded_model.forward(*bags).scores, model.forward(*bags).scores
    )


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    monkeypatch.setattr(
        AttentionModel, "fit", lambda instances, bag_sizes, *_: bag_sizes.tolist()
    )
    docs = documents(spark, [make_prose(seed, 96) for seed in range(20)])
    labels = create_labels_df(spark, dict.fromkeys(range(20), 1))
    assert train_quality_model(docs, labels, max_documents=5) == [2] * 5
    assert train_quality_model(docs, labels, max_passages=7) == [2] * 3


def test_classifier_job_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = jobs.classify_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, data_dir):
    held_out_ids = [
        doc_id for doc_id in range(30) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    save_table(
        data_dir,
        "documents",
        make_document_rows(map(mostly_prose, range(30))),
        DOCUMENTS_SCHEMA,
    )
    save_table(
        data_dir,
        "labels",
        [{"doc_id": doc_id, "quality": 0} for doc_id in held_out_ids],
        LABELS_SCHEMA,
    )
    assert set(
        collect_tuples(jobs.classify_quality(spark, data_dir), "score", "predicted")
    ) == {(0.5, 1)}
