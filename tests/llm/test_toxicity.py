import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from viewtally.llm.ordinal import CooMatrix, fit_cumulative_link
from viewtally.llm.queries import toxicity_severity
from viewtally.llm.text_model import TrainingConfig
from viewtally.llm.toxicity import fit_severity_model, score_toxicity

# Synthetic insults, ordered from mild to severe.
INSULTS = ["", "grumbo", "snarfle", "vexmonger"]


@pytest.fixture(scope="module")
def graded_model(spark):
    docs = documents(
        spark, [f"{generate_text(n, 40)} {INSULTS[n % 4]}" for n in range(400)] + [None]
    )
    labels = [(n, n % 4) for n in range(400)] + [
        (3, 0),
        (400, 0),
        (None, 3),
        (4, None),
        (999, 2),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_severity_model(
        with_conflicting_columns(docs),
        labels,
        training=TrainingConfig(max_examples=200),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((30_000, 4)) < 0.3
    weights = [2.0, -1.0, 0.0, 3.0]
    thresholds = [0.5, 2, 4]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    matrix = CooMatrix(*np.nonzero(features), np.ones(features.sum()))
    fitted = fit_cumulative_link(matrix, 4, grades, 4, penalty=0.1)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.1)


def test_learns_ordinal_labels_from_capped_sample(spark, graded_model):
    assert sum(graded_model.examples_by_grade) <= 200
    test_docs = documents(
        spark, [f"{insult.upper()}! {generate_text(900)}" for insult in INSULTS]
    )
    predictions = score_toxicity(test_docs, graded_model).collect()
    assert [(row.toxic, row.grade) for row in predictions] == [
        (n > 0, n) for n in range(4)
    ]
    assert [row.severity for row in predictions] == pytest.approx(
        [0, 1, 2, 3], abs=0.25
    )


def test_held_out_predictions_match_labels(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    model = fit_severity_model(docs, labels.filter("doc_id % 4 != 0"))
    assert all(model.examples_by_grade) and model.thresholds == sorted(model.thresholds)
    predictions = collect_by_id(score_toxicity(docs, model).drop("text"))
    test_labels = labels.filter("doc_id % 4 = 0").collect()
    held_out = [(row.toxic, predictions[row.doc_id].toxic) for row in test_labels]
    assert np.mean([flagged for toxic, flagged in held_out if toxic]) > 0.85
    assert np.mean([flagged for toxic, flagged in held_out if not toxic]) < 0.01


def test_every_sample_document_has_severity_score(spark, small_dir):
    predictions = toxicity_severity(spark, small_dir).collect()
    assert (
        len(predictions) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )
    assert all(row.p_toxic <= row.severity <= 3 for row in predictions)
    assert all(row.toxic == (row.grade > 0) for row in predictions)


def test_handles_nulls_duplicates_long_texts_and_column_conflicts(spark, graded_model):
    long_text = generate_text(901, 200_000)
    rows = [(None, "vexmongers", None, None)] * 2
    rows += [(1, None), (2, ""), (3, long_text), (4, f"{long_text} snarfle")]
    predictions = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), graded_model
    ).collect()
    assert [row.toxic for row in predictions] == [True, True, False, False, False, True]


def test_severity_is_zero_without_labels(spark):
    model = fit_severity_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(documents(spark, ["grumbo"]), model).first().severity == 0
    assert score_toxicity(documents(spark, []), model).collect() == []
