import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import documents, with_conflicting_columns
from viewtally.llm.mixing import balanced_sample
from viewtally.llm.tokens import with_token_counts


@pytest.fixture
def tokenizer_file(tmp_path) -> str:
    """Return the path of a toy BPE tokenizer where "ab" is one token and "baba" is three."""
    vocab = {"?": 0, "a": 1, "b": 2, "ab": 3}
    tokenizer = Tokenizer(models.BPE(vocab, [("a", "b")], unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.add_special_tokens(["<end>"])
    tokenizer.enable_truncation(16)
    tokenizer.enable_padding(length=16)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path / "tokenizer.json")


def test_counts_tokens_without_truncation_or_special_tokens(spark, tokenizer_file):
    rows = [(None, "ab baba")] * 2 + [
        (1, "<end>"),
        (2, None),
        (3, ""),
        (4, "ab " * 100_000),
    ]
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file
    )
    assert [row.n_tokens for row in counts_df.collect()] == [4, 4, 5, 0, 0, 100_000]
    assert with_token_counts(documents(spark, []), tokenizer_file).collect() == []


def test_raking_uses_token_counts_instead_of_word_counts(spark, tokenizer_file):
    docs = documents(spark, [(0, "ab " * 9, "en"), (1, "bbbb " * 9, "de")])
    sample_df = balanced_sample(docs, token_share=0.2, tokenizer_file=tokenizer_file)
    expected = dict(
        sample_df.select("lang", F.expr("n_tokens * probability")).collect()
    )
    assert expected == pytest.approx({"en": 3, "de": 6})
