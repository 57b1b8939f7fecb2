"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = """
    id hash size row rows set content_hash groups group counts x model n_words kept cell values
    tokens topic n_tokens probability sampled licenses secrets personal_data severity grade toxic
    item window place site part segment speaker
""".split()

_SYLLABLES = "ka lo mi ren tu sha vel or ni da bru es qui fa zo len".split()
_FUNCTION_WORDS = "the of and to in a is that".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts, starts_sentence = [], True
    for _ in range(n_words):
        is_function_word = rng.random() < 0.3
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if is_function_word else word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts += [word.capitalize() if starts_sentence else word, separator]
        starts_sentence = "." in separator
    return "".join(parts[:-1]) + "."


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace randomly chosen words with random out-of-vocabulary words."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = "".join(rng.choices("bcdfghjkpwxy", k=7))
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a DataFrame from texts (ids start at 0) or (doc_id, text[, lang[, source]]) tuples."""
    records = []
    for index, row in enumerate(rows):
        values = row if isinstance(row, tuple) else (index, row)
        doc = {"lang": "en", "source": "web", **dict(zip(DOCUMENTS.names, values))}
        records.append(
            {**doc, "n_chars": None if doc["text"] is None else len(doc["text"])}
        )
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' own columns, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    """Collect rows into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.collect()}


def collect_ids(df: DataFrame) -> list[int | None]:
    """Collect sorted ``doc_id`` values, including duplicates, with nulls first."""
    return [row["doc_id"] for row in df.select("doc_id").orderBy("doc_id").collect()]
