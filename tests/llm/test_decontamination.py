import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    collect_ids,
    generate_text,
    with_conflicting_columns,
)
from viewtally.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from viewtally.llm.queries import benchmark_contamination

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{a} walks {x} {u} to school and {b} walks {y} {u}. If {c} gives {d} a lift for {x} {u}, "
    "how much further does {e} have to walk than {f}?"
)
SHORT_QUESTION = "what is the capital of atlantis"


def make_question(names: str, x="3", y="12", unit="km") -> str:
    return QUESTION_TEMPLATE.format(
        **dict(zip("abcdef", names.split())), x=x, y=y, u=unit
    )


ORIGINAL_QUESTION = make_question("Alice Bob Alice Bob Bob Alice")
LONGER_QUESTION = (
    ORIGINAL_QUESTION.replace("Alice", "Mary Ann")
    .replace("Bob", "Jean-Luc")
    .replace("12", "forty two")
)
CASES = {
    "verbatim": (ORIGINAL_QUESTION, True),
    "shouted": (ORIGINAL_QUESTION.upper(), True),
    "title case": (ORIGINAL_QUESTION.title(), True),
    "respaced": (ORIGINAL_QUESTION.replace(" ", " \n ").replace(",", " —"), True),
    "new values": (
        make_question("Émile Zoë Émile Zoë Zoë Émile", "1,200.5", "seven", "miles"),
        True,
    ),
    "longer values": (LONGER_QUESTION, True),
    "attached units": (
        ORIGINAL_QUESTION.replace("3 km", "4m").replace("12 km", "9m"),
        True,
    ),
    "one slip": (make_question("Alice Bob Alice Bob Alice Bob"), True),
    "long excerpt": (" ".join(generate_text(50, 60).split()[20:36]), True),
    "short item": (SHORT_QUESTION, True),
    "names in disorder": (make_question("Ann Tom Uma Vic Wes Xia", "4", "9"), False),
    "one name for two": (make_question("Ann Ann Ann Ann Ann Ann", "4", "4"), False),
    "one long name for two": (
        make_question("X " * 6, "4", "4").replace("X", "Mary Ann"),
        False,
    ),
    "short excerpt": (" ".join(generate_text(50, 60).split()[20:29]), False),
    "other numbers": (" ".join(map(str, range(100, 140))), False),
    "tiny item": ("yes it is", False),
    "unrelated": (generate_text(51), False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        ORIGINAL_QUESTION,
        generate_text(50, 60),
        SHORT_QUESTION,
        " ".join(map(str, range(30))),
        "yes it is",
        "",
        None,
    ]
    return spark.createDataFrame(
        [*enumerate(items), (0, ORIGINAL_QUESTION)], "item_id long, text string"
    )


@pytest.fixture(scope="module")
def verdicts(spark, benchmark):
    texts = [
        f"{generate_text(n)} {text} {generate_text(n + 99)}"
        for n, (text, _) in enumerate(CASES.values())
    ]
    rows_by_id = collect_by_id(flag_contamination(documents(spark, texts), benchmark))
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_distinguishes_leaks_from_similar_text(verdicts, case):
    assert verdicts[case].contaminated == CASES[case][1]


def test_reports_changed_slots_for_perturbed_question(verdicts):
    perturbed = verdicts["new values"]
    verbatim = verdicts["verbatim"]
    assert (perturbed.item_id, perturbed.coverage, perturbed.changed_slots) == (
        0,
        1.0,
        5,
    )
    assert (verbatim.n_items, verbatim.coverage, verbatim.changed_slots) == (1, 1.0, 0)


@pytest.mark.parametrize(
    ("item", "reworked", "n_words"),
    [
        (ORIGINAL_QUESTION, LONGER_QUESTION, 30),
        (LONGER_QUESTION, ORIGINAL_QUESTION, 37),
    ],
)
def test_multi_word_value_fills_one_slot(spark, item, reworked, n_words):
    benchmark_df = documents(spark, [item]).withColumnRenamed("doc_id", "item_id")
    docs = documents(spark, ["Ada Lee", f"Dear Old Tom: {reworked}"]).coalesce(1)
    (leak,) = find_leaks(docs, benchmark_df).collect()
    assert (leak.doc_id, leak.first_word, leak.matched_words) == (1, 3, n_words)
    assert (leak.coverage, leak.changed_slots) == (1.0, 3)


def test_detects_slot_heavy_questions_with_substituted_values(spark):
    # These questions are synthetic test data.
    templates = [
        "{0} has {5} {u}, {1} has {6} {u} and {2} has {7} {u}. Who has most?",
        "{0} ran {5} {u}, {1} ran {6} {u}, {2} ran {7} {u}, {3} ran {8} {u}, {4} ran {9} {u}.",
        "Find the median of {listed}.",
        "{others}: which number is prime?",
    ]

    def render_templates(names, numbers, unit):
        number_list, offset_list = (
            ", ".join(str(n + offset) for n in numbers) for offset in (0, 100)
        )
        values = [*names.split(), *numbers]
        return [
            template.format(*values, u=unit, listed=number_list, others=offset_list)
            for template in templates
        ]

    originals = render_templates("Alice Bob Carol Dan Eve", range(20), "kg")
    perturbed = render_templates("Uma Vic Wes Xia Yan", range(40, 60), "lb")
    inconsistent = render_templates("Uma " * 5, [4] * 20, "lb")
    plain_list = perturbed[2].replace("Find the median", "A row")
    texts = [*originals, *perturbed, *inconsistent, plain_list]
    docs = documents(
        spark,
        [
            f"{generate_text(n)} {text} {generate_text(n + 99)}"
            for n, text in enumerate(texts)
        ],
    )
    benchmark_df = documents(spark, originals).withColumnRenamed("doc_id", "item_id")
    leaks_df = find_leaks(docs, benchmark_df).select(
        "doc_id", "item_id", "coverage", "changed_slots"
    )
    expected_changed_slots = [0, 0, 0, 0, 7, 11, 20, 20]
    assert sorted(leaks_df.collect()) == [
        (n, n % 4, 1.0, slots) for n, slots in enumerate(expected_changed_slots)
    ]


def test_sample_contamination_matches_substring_search(spark, small_dir):
    benchmark_rows = spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()
    items = [row.text.casefold() for row in benchmark_rows]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    expected = sorted(
        d.doc_id for d in docs if any(item in d.text.casefold() for item in items)
    )
    flagged_df = benchmark_contamination(spark, small_dir).filter("contaminated")
    assert expected and collect_ids(flagged_df) == expected


def test_evaluates_edge_case_rows_independently_without_broadcast(
    spark, benchmark, no_broadcast
):
    rows = [
        (1, f"{generate_text(1, 200_000)} {ORIGINAL_QUESTION}", None, None),
        (2, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (2, generate_text(2)),
        (None, ORIGINAL_QUESTION),
        (None, generate_text(3)),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert collect_ids(flag_contamination(docs, benchmark).filter("contaminated")) == [
        None,
        1,
        2,
        2,
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and collect_ids(clean_df) == [None, 2, 4, 5]


def test_empty_tables_have_no_leaks(spark, benchmark):
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert collect_ids(
        drop_contaminated(documents(spark, [ORIGINAL_QUESTION]), benchmark.limit(0))
    ) == [0]
