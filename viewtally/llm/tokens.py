"""Token counts computed with a model's own tokenizer."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from viewtally.llm.rows import TEXT_COL
from viewtally.llm.words import apply_text_kernel

# Limit the vocabulary size because it is broadcast. Public models need only a few megabytes.
_MAX_VOCABULARY_BYTES = 64 << 20


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens in the full ``text``.

    The file uses the JSON format of the ``tokenizers`` package and is only needed on the driver.
    Its truncation and padding settings are ignored. No special tokens are added, and special token
    strings in the input are tokenized as ordinary text.

    Null or empty text has 0 tokens. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output.
    """
    # Import lazily because only this function needs the package.
    from tokenizers import Tokenizer

    if Path(tokenizer_file).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{tokenizer_file} is too large for a vocabulary")
    driver_tokenizer = Tokenizer.from_file(tokenizer_file)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(driver_tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        tokenizer = broadcast_tokenizer.value
        tokenizer.encode_special_tokens = True
        encoded = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(map(len, encoded), pa.int64())

    return docs.withColumn(
        "n_tokens", apply_text_kernel(count_tokens, "long", TEXT_COL)
    )
