import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    DOCUMENTS,
    collect_by_id,
    documents,
    replace_random_words,
    collect_ids,
    generate_text,
    with_conflicting_columns,
)
from viewtally.schemas import SchemaError
from viewtally.sources import materialize

BENCHMARK_ITEM = generate_text(500, 30)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, data_dir):
    clean_rows = [
        (n, generate_text(n), "en", "web" if n % 5 else "books") for n in range(100)
    ]
    edge_case_rows = [
        (100, generate_text(100, 20_000), None, None),
        (None, generate_text(101)),
        (0, generate_text(0), "en", "books"),
        (201, None),
        (202, ""),
        (203, generate_text(203).replace(" ", "### ")),
        (204, generate_text(1)),
        (205, replace_random_words(generate_text(2), 1, 0)),
        (206, f"{generate_text(206)} {BENCHMARK_ITEM}"),
        # Fake credential for testing.
        (207, f"{generate_text(207)} password=made-up-value"),
    ]
    docs = input_df = with_conflicting_columns(
        documents(spark, clean_rows + edge_case_rows)
    )
    extra_ids_by_stage = [[0, 204, 205, 206, 207], [206, 207], [207], [207]]
    for (_, stage), extra_ids in zip(STAGES, extra_ids_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        assert collect_ids(docs) == [None, *sorted([*range(101), *extra_ids])]
    redacted = collect_by_id(docs)[207]
    assert (redacted.text, redacted.n_chars) == (
        f"{generate_text(207)} [REDACTED]",
        len(redacted.text),
    )

    sampled_rows = STAGES[-1][1](
        spark, docs.filter("doc_id != 100"), data_dir
    ).collect()
    probabilities = {row.source: row.probability for row in sampled_rows}
    assert 30 < len(sampled_rows) < 70 and probabilities["books"] > probabilities["web"]


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result = run(spark, data_dir)
    assert (
        result.columns[: len(DOCUMENTS)] == DOCUMENTS.names and result.collect() == []
    )


def test_file_missing_text_column_raises_schema_error(spark, data_dir):
    docs = documents(spark, [generate_text(1)])
    for df in (docs, docs.drop("text")):
        df.write.mode("append").parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(SchemaError, match="lacks text"):
        run(spark, data_dir)
