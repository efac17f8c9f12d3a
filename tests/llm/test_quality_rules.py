"""Test that text statistics are exact and that learned rules identify low-quality documents."""

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    make_prose,
    create_labels_df,
    save_table,
    make_dirty_documents,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from wellcast.llm import jobs, jobs_sql
from wellcast.llm.corpus import read_corpus_table
from wellcast.llm.decision_list import Condition, DecisionList, Rule
from wellcast.llm.quality_rules import (
    BASE_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)


def test_base_counts_match_expected_values(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        "é🙂 #|\n \n \né🙂 #|\né🙂 #|\r",
        f"{eight_gram} x {eight_gram} y",
        "z " * 8,
        "z " * 9,
    ]
    result_df = apply_quality_rules(documents(spark, texts), DecisionList())
    assert collect_tuples(result_df, "doc_id", *BASE_COUNTS) == [
        (0, 6, 12, 6, 1, 0),
        (1, 18, 18, 0, 0, 16),
        (2, 8, 8, 0, 0, 0),
        (3, 9, 9, 0, 0, 9),
    ]


def test_base_counts_match_reference_sql(spark, sample_dir, data_dir):
    boundary_texts = [f"{'z ' * 9}{make_prose(3, num_words)}" for num_words in (20, 21)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        make_prose(1, 19),
        make_prose(1, 20),
        make_prose(2, 30_000) * 2,
        "w " * 50_000,
    ]
    save_table(data_dir, "documents", make_document_rows(texts), DOCUMENTS_SCHEMA)
    save_table(data_dir, "labels", [{"doc_id": 0}, {"quality": 0}], LABELS_SCHEMA)
    for input_dir in (data_dir, sample_dir):
        result_df = jobs.filter_by_quality_rules(spark, input_dir)
        assert_matches_sql(
            result_df.drop("kept", "rejected_by"),
            jobs_sql.BASE_QUALITY_COUNTS,
            input_dir,
        )


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "xyz"}
    true_labels = ((features["x"] > 0.7) & (features["y"] <= 0.4)) | (
        features["z"] > 0.9
    )
    rules = DecisionList.learn(features, true_labels ^ (rng.random(4000) < 0.03)).rules
    rejected = np.any([rule.holds(features) for rule in rules], axis=0)
    assert np.mean(rejected == true_labels) > 0.99
    assert sum(rule.covered for rule in rules[:2]) > 0.95 * true_labels.sum()


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    held_out_df = apply_quality_rules(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), rules
    )
    is_correct = F.col("kept") == (F.col("quality") == 1)
    assert (
        held_out_df.filter("n_words >= 20")
        .agg(F.avg(is_correct.cast("int")))
        .first()[0]
        > 0.95
    )
    assert held_out_df.filter(
        "kept and (base_failed or rejected_by is not null)"
    ).isEmpty()


def test_learns_no_rules_from_single_class_or_identical_features(spark):
    docs = documents(spark, [make_prose(1, 40)] * 6)
    for labels in ([1] * 6, [0] * 6, [0, 1] * 3):
        assert not learn_quality_rules(
            docs, create_labels_df(spark, dict(enumerate(labels)))
        ).rules


def test_rejected_by_reports_first_matching_rule(spark):
    rules = DecisionList(
        tuple(Rule((Condition("n_words", True, threshold),)) for threshold in (40, 30))
    )
    docs = make_dirty_documents(
        documents(spark, [make_prose(1, 50), make_prose(1, 40), None]),
        "KEPT",
        "n_words",
        "counts",
    )
    result_df = apply_quality_rules(docs, rules)
    assert collect_tuples(result_df, "doc_id", "kept", "rejected_by", "counts") == [
        (None, True, None, "x"),
        *[(0, False, "n_words > 40", "x")] * 2,
        *[(1, False, "n_words > 30", "x")] * 2,
        *[(2, False, None, "x")] * 2,
    ]


def test_apply_quality_rules_uses_no_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(
        apply_quality_rules(create_df(spark, [{}], DOCUMENTS_SCHEMA), DecisionList())
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
