import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    collect_ids,
    generate_text,
    with_conflicting_columns,
)
from viewtally.llm.mixing import (
    TemperedTarget,
    balanced_sample,
    calibrate,
    sample_documents,
    rake,
)
from viewtally.llm.queries import corpus_mix


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "CASE WHEN id % 7 < 2 + id % 10 / 3 THEN 'en' WHEN id % 7 < 6 THEN 'de' END AS lang",
        "id % 3 AS topic",
        "50 + id % 11 * 20 AS tokens",
    )


def compute_shares(df, dimension, weight):
    totals = dict(df.groupBy(dimension).agg(F.sum(weight)).collect())
    return {level: total / sum(totals.values()) for level, total in totals.items()}


def test_sample_meets_target_marginals_and_token_budget(skewed):
    targets = {
        "source": {"web": 0.4, "books": 0.4, "code": 0.2},
        "lang": {"en": 0.5, "de": 0.3, None: 0.2},
        "topic": TemperedTarget(0),
    }
    mix = calibrate(skewed, targets, "tokens", token_share=0.3)
    sample_df = sample_documents(skewed, mix)
    expected = F.expr("tokens * probability")
    actual = F.expr("tokens * int(sampled)")
    for name, target in {**targets, "topic": dict.fromkeys(range(3), 1 / 3)}.items():
        assert compute_shares(sample_df, name, expected) == pytest.approx(
            target, abs=1e-6
        )
        assert compute_shares(sample_df, name, actual) == pytest.approx(
            target, abs=0.015
        )
    assert sample_df.select(F.sum(expected) / F.sum("tokens")).first()[
        0
    ] == pytest.approx(0.3)
    sampled_ids = collect_ids(sample_df.filter("sampled"))
    assert sampled_ids == collect_ids(
        sample_documents(skewed.repartition(7), mix).filter("sampled")
    )
    assert sampled_ids != collect_ids(
        sample_documents(skewed, mix, seed=1).filter("sampled")
    )


def test_raking_preserves_odds_ratios():
    sizes = np.array([400.0, 100, 200, 300])
    codes = np.unravel_index(range(4), (2, 2))
    a, b, c, d = sizes * rake(
        sizes, codes, [np.array([30, 70]), np.array([50, 50])], np.ones(4)
    )
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((30, 50, 6))


def test_rare_level_is_fully_sampled_and_unlisted_level_is_excluded(skewed):
    mix = calibrate(skewed, {"source": {"web": 1, "code": 1, "absent": 1}}, "tokens")
    unlisted, web, code, absent = mix.marginals
    assert unlisted.expected == absent.expected == 0
    assert code.expected == pytest.approx(code.available)
    budget = sum(marginal.available for marginal in mix.marginals) / 2
    assert web.expected + code.expected == pytest.approx(budget)


@pytest.mark.parametrize("dimension", ["source", "lang"])
def test_long_tail_values_are_calibrated_individually(spark, dimension):
    docs = spark.range(1, 1001).selectExpr(
        "id AS doc_id", "'' AS text", f"string(id) AS {dimension}", "1e6 / id AS tokens"
    )
    mix = calibrate(docs, {dimension: TemperedTarget()}, "tokens")
    sample_df = (
        sample_documents(docs, mix).orderBy("doc_id").select("tokens", "probability")
    )
    sizes, probabilities = np.array(sample_df.collect()).T
    rate = probabilities[0] * sizes[0] ** 0.5
    assert probabilities == pytest.approx(np.minimum(rate / sizes**0.5, 1))
    assert sizes @ probabilities == pytest.approx(sizes.sum() / 2)
    assert probabilities[[100, 999]] == pytest.approx([0.81, 1], abs=0.01)
    assert len(mix.marginals) == 1000


def test_distributed_raking_matches_in_memory_probabilities(
    spark, request, monkeypatch
):
    docs = spark.range(450).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "nullif(id div 3, 7) AS source",
        "array('en', 'xx', NULL)[id % 3] AS lang",
        "(1 + id % 3) * (10 + id div 3) AS tokens",
    )
    targets = {"lang": {"en": 1, None: 3}, "source": TemperedTarget()}

    def compute_probabilities():
        sample_df = sample_documents(docs, calibrate(docs, targets, "tokens", 0.1))
        return dict(sample_df.select("doc_id", "probability").collect())

    in_memory = compute_probabilities()
    request.getfixturevalue("no_broadcast")
    monkeypatch.delattr("viewtally.llm.mixing.rake")
    assert compute_probabilities() == pytest.approx(in_memory, abs=1e-12)


def test_warns_on_conflicting_targets(skewed):
    correlated_df = skewed.withColumn("lang", F.col("source"))
    with pytest.warns(UserWarning, match="cannot all be met"):
        calibrate(
            correlated_df,
            {"source": TemperedTarget(0), "lang": TemperedTarget(1)},
            "tokens",
            0.1,
        )


def test_corpus_mix_rebalances_sources_in_sample_data(spark, small_dir):
    sample_df = corpus_mix(spark, small_dir)
    assert (
        sample_df.count()
        == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    )
    original_shares = compute_shares(sample_df, "source", "n_tokens")
    roots = {level: share**0.5 for level, share in original_shares.items()}
    expected = {level: root / sum(roots.values()) for level, root in roots.items()}
    assert compute_shares(
        sample_df, "source", F.expr("n_tokens * probability")
    ) == pytest.approx(expected)


def test_handles_nulls_duplicates_long_texts_column_conflicts_and_empty_input(spark):
    rows = [(None, generate_text(1), None, None)] * 2 + [
        (1, None),
        (2, ""),
        (3, generate_text(2, 200_000)),
    ]
    first_row, duplicate_row, null_row, empty_row, long_row = balanced_sample(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert (
        first_row == duplicate_row
        and first_row.sampled
        and first_row["odd.name"] == "extra"
    )
    assert [(row.n_tokens, row.topic) for row in (null_row, empty_row)] == [
        (0, None)
    ] * 2
    assert long_row.n_tokens == 200_000 and long_row.probability == pytest.approx(
        0.5, abs=0.01
    )
    assert balanced_sample(documents(spark, [])).collect() == []
