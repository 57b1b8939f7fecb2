from itertools import combinations

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    documents,
    replace_random_words,
    collect_ids,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from viewtally.llm import jaccard
from viewtally.llm.jaccard import (
    JaccardJoin,
    choose_size_boundary,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from viewtally.llm.queries import near_duplicate_classes


def brute_force_clusters(
    texts: dict[int, str | None], shingle_words: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(ascii_lower(text))
        starts = range(max(len(words) - shingle_words + 1, 1 if words else 0))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right), 1
        ):
            if 100 * len(left & right) >= threshold_pct * len(left | right):
                degrees[left_id], degrees[right_id] = (
                    degrees[left_id] + 1,
                    degrees[right_id] + 1,
                )
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def generate_overlapping_texts() -> list[str | None]:
    """Generate near-threshold variants, a transitive chain, a shared passage and edge cases."""
    texts = [None, "", " \n", "one", "ONE", "one two", "É", "é", "a\xa0b", "a b"]
    texts += ["x " * 50, "x " * 9]
    for base_seed, n_words in enumerate((12, 30, 60, 150, 700)):
        base_text = generate_text(base_seed, n_words)
        texts += [
            replace_random_words(base_text, seed % 5 * (1 + n_words // 200), seed)
            for seed in range(24)
        ]
        texts += [
            " ".join(base_text.split(" ")[:-n_dropped]) for n_dropped in range(1, 9)
        ]
    chain_words = split_on_whitespace(generate_text(10, 260))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 4)]
    shared_passage = generate_text(11, 60)
    return texts + [
        f"{generate_text(100 + n, 1 + n % 9)} {shared_passage}" for n in range(40)
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(3, 0.9, boundary=0, tile_shingles=1500),
        JaccardJoin(3, 0.9, boundary=10_000, sketch_cells=1),
        JaccardJoin(boundary=55, tile_shingles=3000),
    ],
    ids=[
        "by cost",
        "all heavy in small tiles",
        "all light without a sketch",
        "parted in a family",
    ],
)
def test_clusters_and_degrees_match_brute_force_for_each_join_strategy(spark, join):
    texts = generate_overlapping_texts()
    expected = brute_force_clusters(
        dict(enumerate(texts)), join.shingle_words, round(100 * join.threshold)
    )
    assert_same_rows(cluster_near_duplicates(documents(spark, texts), join), expected)


def test_sample_clusters_match_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = brute_force_clusters(
        dict(docs.select("doc_id", "text").collect()), 3, 90
    )
    assert_same_rows(near_duplicate_classes(spark, small_dir), expected)


def test_avoids_all_pairs_comparison_in_large_near_duplicate_cluster(
    spark, monkeypatch
):
    assignment_counts = []
    original_verify = jaccard._verified

    def spy_verify(texts, assignments_df, *args, **kwargs):
        assignment_counts.append(assignments_df.count())
        return original_verify(texts, assignments_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_verified", spy_verify)
    texts = [
        replace_random_words(generate_text(20, 150), 1, seed) for seed in range(3000)
    ] + generate_overlapping_texts()
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), JaccardJoin(tile_shingles=8000)
    )
    other_clusters = brute_force_clusters(
        dict(enumerate(generate_overlapping_texts(), start=3000)), 5, 80
    )
    assert collect_ids(deduplicated_df) == [
        0,
        *sorted({cluster_id for _, _, cluster_id, _ in other_clusters}),
    ]
    assert sum(assignment_counts) < 2 * len(texts)


def test_size_boundary_is_where_subset_enumeration_becomes_more_expensive():
    assert (
        choose_size_boundary([(400, 900, 50), (10, 3, 80), (30, 20, 15), (60, 30, 90)])
        == 60
    )
    assert choose_size_boundary([(10, 5, 4)]) == choose_size_boundary([]) == 0


def odd_documents(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (7, long_text),
        (3, replace_random_words(long_text, 300, 1), None, None),
        (5, generate_text(2)),
        (5, generate_text(2)),
        (5, "a shorter text under the same id"),
        (6, generate_text(2)),
        (None, generate_text(2)),
        (8, None),
        (9, ""),
    ]
    return with_conflicting_columns(documents(spark, rows))


def test_clustering_handles_null_ids_duplicate_ids_and_long_texts(spark):
    clusters_df = cluster_near_duplicates(odd_documents(spark)).drop("n_shingles")
    expected = [
        (3, 3, 1),
        (7, 3, 1),
        (5, 5, 1),
        (6, 5, 1),
        (8, 8, 0),
        (9, 9, 0),
        (None, None, 0),
    ]
    assert_same_rows(clusters_df, expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = odd_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_ids(deduplicated_df) == [None, 3, 5, 8, 9]
    assert deduplicated_df.filter("doc_id = 5").first().text == generate_text(2)


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_threshold_reachable_with_one_shared_shingle():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0.5)
