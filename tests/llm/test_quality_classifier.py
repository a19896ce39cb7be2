import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan
from widescore.llm import queries
from widescore.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from widescore.llm.quality_classifier import QualityClassifier
from widescore.session import create_local_dataframe

SHORT_TRAINING = TrainingConfig(steps=100)


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(0, 0.5, (9, 4)))
    features = np.array([1, 4, 5, 8])
    values = rng.normal(size=4)
    pairwise_sum = sum(
        left @ right
        for left, right in combinations(model.factors[features] * values[:, None], 2)
    )
    log_odds = np.array([0.3, 0.3 + model.weights[features] @ values + pairwise_sum])
    scores = model.probabilities(SparseRows(features, values, np.array([0, 0, 4])))
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_factorisation_machine_learns_nonlinear_interaction():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    model = FactorisationMachine.fit(rows, np.array([1, 0, 0, 1]), 4, TrainingConfig())
    assert model.probabilities(rows) == pytest.approx([1, 0, 0, 1], abs=0.1)


@pytest.fixture(scope="module")
def corpus(spark):
    # Every third text is a synthetic low-quality example.
    texts = [
        (
            generate_text(seed)
            if seed % 3
            else generate_text(seed).upper().replace(" ", "$$$ ")
        )
        for seed in range(90)
    ]
    label_rows = [(seed, int(seed % 3 > 0)) for seed in range(60)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (4, 0),
        (None, 1),
        (999, 0),
    ]
    return documents(spark, texts), create_local_dataframe(
        spark, label_rows, "doc_id long, quality int"
    )


def test_classifies_held_out_texts_regardless_of_partitioning_and_duplicates(
    corpus, monkeypatch
):
    monkeypatch.setattr("widescore.llm.quality_classifier.VALUES_PER_SHARD", 2500)
    docs, labels = corpus
    scores = collect_by_id(
        QualityClassifier.fit(
            docs, labels, max_documents=40, training=SHORT_TRAINING
        ).score(docs),
        "score",
    )
    assert all((scores[seed] >= 0.5) == (seed % 3 > 0) for seed in range(60, 90))
    refitted_model = QualityClassifier.fit(
        docs.union(docs).repartition(5),
        labels,
        max_documents=40,
        training=SHORT_TRAINING,
    )
    assert collect_by_id(
        refitted_model.score(docs.coalesce(1)), "score"
    ) == pytest.approx(scores)


def test_metadata_features_affect_score(spark):
    site = when(col("doc_id") % 2 == 1, "good.example")
    docs = documents(spark, [generate_text(0)] * 20).withColumns(
        {"site": site, "age": lit(float("nan"))}
    )
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("quality"))
    scores = collect_by_id(
        QualityClassifier.fit(
            docs, labels, ["site", "age"], training=SHORT_TRAINING
        ).score(docs),
        "score",
    )
    assert scores[1] > scores[0] + 0.1


def test_handles_edge_case_rows(spark, corpus):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    edge_case_docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score", "label", "tags"
    )
    model = QualityClassifier.fit(
        with_conflicting_columns(corpus[0], "label", "quality"),
        corpus[1],
        training=SHORT_TRAINING,
    )
    assert model.score(edge_case_docs).columns == edge_case_docs.columns
    assert "Exchange" not in physical_plan(model.score(edge_case_docs))
    scores = [row.score for row in model.score(edge_case_docs).collect()]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    untrained_model = QualityClassifier.fit(edge_case_docs.limit(0), corpus[1])
    assert {row.score for row in untrained_model.score(edge_case_docs).collect()} == {
        0.5
    }
    assert model.score(edge_case_docs.limit(0)).collect() == []


def test_quality_scores_on_sample_documents(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    held_out_labels = [
        label
        for label in read_sample_rows(data_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.97
    )
