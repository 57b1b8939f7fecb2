"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and sample.

Each stage consumes the full output of the previous stage. All stages handle nulls in any column,
texts of any length and duplicate rows. Extra columns pass through; empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.decontamination import drop_contaminated
from viewtally.llm.jaccard import drop_near_duplicates
from viewtally.llm.mixing import balanced_sample
from viewtally.llm.quality_rules import drop_low_quality
from viewtally.llm.secret_scan import redact_secrets
from viewtally.llm.tables import validate_text_file_schemas, read_text_table
from viewtally.sources import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster of near-duplicate texts.

    Texts are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Texts without words never match, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens into a more balanced mix. Duplicate rows are kept or dropped together.

    Adds or overwrites ``n_tokens``, ``topic`` and ``probability``.
    """
    return balanced_sample(docs).filter("sampled").drop("sampled")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet on shared storage."""
    for table in ("documents", "benchmark"):
        validate_text_file_schemas(spark, sf_dir, table)
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
