from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    collect_ids,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from viewtally.llm.mcd import chi_square_quantile, fit_mcd
from viewtally.llm.quality_rules import drop_low_quality, evaluate_quality
from viewtally.llm.queries import quality_outliers

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_quality_counts(doc_id: int, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    ngram = "a b c d e f g h "
    texts = [None, "", " \n \n", ngram, ngram, ngram * 2, "x " * 9]
    texts += ["é😀 a\xa0b\x0bc\x1cd <#>", "l\nl\nl \nl\r\n\n\nl"]
    texts += [
        generate_text(1, 150_000) + "\n" + generate_text(1, 500),
        ngram + generate_text(2, 40) + " " + ngram,
    ]
    quality_df = evaluate_quality(documents(spark, texts))
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS),
        [expected_quality_counts(*doc) for doc in enumerate(texts)],
    )


def test_sample_counts_are_exact_and_predictions_match_labels(spark, small_dir):
    results = collect_by_id(quality_outliers(spark, small_dir))
    docs = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert [results[doc.doc_id][: len(BASE_COLUMNS)] for doc in docs] == [
        expected_quality_counts(*doc) for doc in docs
    ]
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").collect()
    labeled_results = [(row.quality, results[row.doc_id]) for row in labels]
    assert all(
        result.kept or result.base_failed
        for is_good, result in labeled_results
        if is_good
    )
    assert (
        np.mean([result.kept for is_good, result in labeled_results if not is_good])
        < 0.05
    )


def test_mcd_is_robust_to_large_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    inliers = rng.multivariate_normal([5, -2], covariance, 7000)
    points = np.vstack(
        [inliers, rng.normal([9, -6], 0.3, (3000, 2)), inliers[:2000] + 100]
    )
    table = pa.table({"group": [1] * 10_000 + [2] * 2000, "x": list(points)})
    models = dict(fit_mcd(spark.createDataFrame(table), [0.05, 0.05]).collect())
    whitening = np.reshape(models[1].whitening, (2, 2))
    assert models[1].centre == pytest.approx([5, -2], abs=0.1)
    assert models[2].centre == pytest.approx([105, 98], abs=0.1)
    estimated = np.linalg.inv(whitening.T @ whitening)
    assert estimated == pytest.approx(covariance, abs=0.2)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_outlier_baseline_is_per_source_and_ignores_duplicates(spark, no_broadcast):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " | ")

    rows = [(n, generate_text(n), "en", "news") for n in range(150)]
    rows += [(n, generate_table_text(n), "en", "tables") for n in range(200, 260)]
    rows += [(n, generate_text(0).upper(), "en", "news") for n in range(300, 600)]
    rows += [
        (600, generate_table_text(600), "en", "news"),
        (601, generate_table_text(601), "en", "tiny"),
    ]
    rows += [
        (602, generate_text(602), "en", "tiny"),
        (603, generate_text(603), None, None),
    ]
    retained_ids = collect_ids(drop_low_quality(documents(spark, rows)))
    assert retained_ids == [*range(150), *range(200, 260), 602, 603]


def test_filter_preserves_columns_and_duplicates_on_edge_cases(spark):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, "short"),
        (None, generate_text(2)),
        (None, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and collect_ids(filtered_df) == [
        None,
        1,
        1,
    ]


def test_distance_is_null_without_usable_text(spark):
    (result,) = evaluate_quality(documents(spark, ["too short"])).collect()
    assert (result.kept, result.distance, result.n_peers) == (False, None, 0)
    assert evaluate_quality(documents(spark, [])).collect() == []
