import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from viewtally.llm.queries import document_quality, page_quality
from viewtally.llm.site_quality import fit_quality, score_quality, url_folder, url_host
from viewtally.llm.text_model import TextModel
from viewtally.llm.words import hash_strings

# One positive and one negative term; texts with neither get a neutral score.
TWO_TERM_MODEL = TextModel(
    terms=hash_strings(pa.array(["fine", "spam"])).view(np.int64),
    term_weights=np.array([8.0, -8.0]),
    feature_weights=[],
    thresholds=[0.0],
    examples_by_grade=[1, 1],
)


def score_documents(docs, model=TWO_TERM_MODEL):
    return score_quality(docs, model, F.col("source"), F.col("lang"))


def section(
    first_id: int, host: str, path: str, n_good: int, n_bad: int
) -> list[tuple]:
    """Build rows for one host and path: a neutral text at ``first_id``, then good and bad texts."""
    texts = ["undecided"] + ["fine"] * n_good + ["spam"] * n_bad
    return [(first_id + n, f"{text} {n}", path, host) for n, text in enumerate(texts)]


def test_neutral_texts_follow_site_prior_and_sparse_sites_shrink_to_mean(
    spark, no_broadcast
):
    rows = section(0, "good", "a", 40, 2) + section(100, "good", "b", 38, 4)
    rows += section(200, "bad", "a", 2, 40) + section(300, "bad", "b", 4, 38)
    rows += section(400, "mixed", "blog", 35, 7) + section(500, "mixed", "tags", 7, 35)
    rows += section(600, "sparse", "a", 0, 1) + section(700, "new", "a", 0, 0)
    rows += section(800, "good", "new", 0, 0)
    result = collect_by_id(score_documents(documents(spark, rows)))
    assert [result[n].kept for n in (0, 200, 400, 500, 800)] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert result[200].quality < result[600].quality < result[700].quality
    corpus_mean = np.mean([row.text_quality for row in result.values()])
    assert result[700].path_quality == pytest.approx(corpus_mean, abs=1e-5)
    assert result[800].path_quality == result[800].host_quality
    assert result[201].kept and not result[42].kept


def test_sites_differing_only_by_sampling_noise_get_corpus_mean(spark):
    rows = [
        row
        for n in range(6)
        for row in section(100 * n, f"host{n}", "a", 15 + n % 2, 5)
    ]
    assert (
        len(
            {
                row.path_quality
                for row in score_documents(documents(spark, rows)).collect()
            }
        )
        == 1
    )


def test_held_out_predictions_match_labels(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    model = fit_quality(
        with_conflicting_columns(docs), labels.filter("doc_id % 4 != 0")
    )
    predictions = collect_by_id(score_documents(docs, model))
    test_labels = labels.filter("doc_id % 4 = 0").collect()
    held_out = [(row.quality, predictions[row.doc_id].kept) for row in test_labels]
    assert np.mean([is_kept for is_good, is_kept in held_out if is_good]) > 0.99
    assert np.mean([is_kept for is_good, is_kept in held_out if not is_good]) < 0.05


@pytest.mark.parametrize(
    ("query", "table"), [(document_quality, "documents"), (page_quality, "pages")]
)
def test_every_sample_row_is_scored_and_most_are_kept(spark, small_dir, query, table):
    predictions = query(spark, small_dir).collect()
    assert (
        len(predictions) == spark.read.parquet(f"{small_dir}/{table}.parquet").count()
    )
    assert 0.75 < np.mean([row.kept for row in predictions]) < 0.95


def test_parses_host_and_folder_from_urls(spark):
    urls = [
        "https://WWW.Example.org:8080/blog/a?x=/y/",
        "http://m.example.org/top",
        "no url",
        None,
    ]
    parts = spark.createDataFrame([(url,) for url in urls], "url string")
    parts = parts.select(url_host(F.col("url")), url_folder(F.col("url"))).collect()
    assert parts == [
        ("example.org", "blog"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_handles_nulls_duplicates_long_texts_and_column_conflicts(spark):
    rows = [(None, "spam", None, None)] * 2 + [
        (1, None),
        (2, ""),
        (3, f"{generate_text(1, 200_000)} fine"),
    ]
    predictions = (
        score_documents(with_conflicting_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        predictions[0] == predictions[1]
        and not predictions[0].kept
        and predictions[4].kept
    )
    assert predictions[2].text_quality == predictions[3].text_quality == 0.5


def test_scores_are_neutral_without_labels(spark):
    model = fit_quality(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert (
        score_documents(documents(spark, [generate_text(1)]), model).first().quality
        == 0.5
    )
    assert score_documents(documents(spark, []), model).collect() == []
