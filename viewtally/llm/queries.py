"""Queries that run each operator on its full input table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.arrays import format_spans
from viewtally.llm.chat import rotate_perspectives
from viewtally.llm.decontamination import flag_contamination
from viewtally.llm.jaccard import JaccardJoin, cluster_near_duplicates
from viewtally.llm.license_notices import MENTIONS
from viewtally.llm.licenses import scan_licenses
from viewtally.llm.mixing import balanced_sample
from viewtally.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from viewtally.llm.quality_rules import evaluate_quality
from viewtally.llm.rows import ID_COL, TEXT_COL
from viewtally.llm.secret_scan import CORE_KINDS, find_secrets
from viewtally.llm.site_quality import fit_quality, score_quality, url_folder, url_host
from viewtally.llm.tables import read_text_table
from viewtally.llm.toxicity import fit_severity_model, score_toxicity

# Regex replacements, applied in order, that strip a page's HTML down to its visible text.
_MARKUP_REPLACEMENTS = (
    (r"(?is)<(script|style|head|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)", " "),
    (r"(?i)<(?:p|br|div|li|h[1-6])\b[^<>]*+>", "\n"),
    (r"<[^<>]*+>|&(?!amp;)#?\w++;", " "),
    ("&amp;", "&"),
)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once per participant, masked for training on their turns."""
    return rotate_perspectives(read_text_table(spark, data_dir, "conversations"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_text_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, JaccardJoin(shingle_words=3, threshold=0.9))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs = read_text_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_text_table(spark, data_dir, "benchmark"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive or outliers for their language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(read_text_table(spark, data_dir, "documents"))
    return results.select(
        ID_COL, *count_cols, "base_failed", "kept", "distance", "n_peers"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document. The ``base`` columns cover mentions only."""
    scanned = scan_licenses(read_text_table(spark, data_dir, "documents"))
    licenses = F.col("licenses")
    mentions = F.filter(licenses, lambda match: match["notice"] < len(MENTIONS))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        ID_COL,
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(licenses).alias("labels"),
        F.coalesce(F.array_max(licenses["score"]), F.lit(0.0)).alias("score"),
    )


def corpus_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    token_share: float = 0.5,
    seed: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Sample a fraction of the tokens, rebalancing across sources, languages and topics."""
    docs = read_text_table(spark, data_dir, "documents")
    sample = balanced_sample(docs, token_share, seed, tokenizer_file)
    return sample.select(
        ID_COL, "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, using source as host and language as path since there is no URL."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_text_table(spark, data_dir, "labels"))
    return score_quality(docs, model, F.col("source"), F.col("lang"))


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every web page by its visible text and by the host and first folder of its URL."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_text_table(spark, data_dir, "labels"))
    text, url = F.col("html"), F.col("url")
    for pattern, replacement in _MARKUP_REPLACEMENTS:
        text = F.regexp_replace(text, pattern, replacement)
    pages = read_text_table(spark, data_dir, "pages").withColumn(TEXT_COL, text)
    return score_quality(pages, model, url_host(url), url_folder(url), "page_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PII spans. Counts and digest cover addresses, cards and international phone numbers."""
    scanned = find_personal_data(read_text_table(spark, data_dir, "documents"))
    kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return _build_span_report(
        scanned.select(ID_COL, F.col("personal_data").alias("found")), kinds
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secret spans. Counts and digest cover only unencoded secrets of the generic kinds."""

    def relabel_encoded(span: Column) -> Column:
        is_plaintext = F.size(span["layers"]) == 0
        return span.withField(
            "kind", F.when(is_plaintext, span["kind"]).otherwise("encoded")
        )

    scanned = find_secrets(read_text_table(spark, data_dir, "documents"))
    spans = F.array_distinct(
        F.transform("secrets", lambda span: relabel_encoded(span).dropFields("layers"))
    )
    return _build_span_report(scanned.select(ID_COL, spans.alias("found")), CORE_KINDS)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity, from 0 (harmless) to 3."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_severity_model(docs, read_text_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select(
        ID_COL, "toxic", "p_toxic", "grade", "severity"
    )


def _build_span_report(spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))

    return spans.select(
        ID_COL,
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )
