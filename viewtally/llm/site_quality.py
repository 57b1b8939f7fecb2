"""A text quality classifier with empirical Bayes priors for each host and path.

A logistic model scores each text. Each host's mean score is shrunk towards the corpus mean, and
each path's towards its host's, using pseudo-counts estimated from the variance between sites. The
path's posterior then replaces the classifier's own prior.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.rows import ID_COL, TEXT_COL, content_hash
from viewtally.llm.text_model import (
    TextModel,
    TrainingConfig,
    fit_text_model,
    sample_labelled_docs,
    select_informative_terms,
)
from viewtally.llm.text_statistics import FEATURES, feature_vector, text_counts
from viewtally.operators.joins import materialize_for_join
from viewtally.sources import materialize

# Pseudo-count used when sites differ no more than expected by chance.
_MAX_PRIOR_STRENGTH = 1e9

# Clamp site priors to this confidence so that strong evidence in a text always overrides them.
_MAX_CONFIDENCE = 0.98


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    config: TrainingConfig = TrainingConfig(max_terms=200, penalty=3.0),
) -> TextModel:
    """Fit a binary quality classifier (1 is good, 0 is bad) on text statistics and terms."""
    sample = sample_labelled_docs(docs, labels, label, config).withColumn(
        "counts", text_counts(TEXT_COL)
    )
    examples = materialize(
        sample.select("*", "counts.*").select(
            "example", "grade", "terms", _scaled_features()
        )
    )
    return fit_text_model(
        examples, select_informative_terms(examples, config), 2, config
    )


def score_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    id_column: str = ID_COL,
) -> DataFrame:
    """Return each row's id, ``kept`` flag, ``quality`` score and component scores.

    ``text_quality`` is the classifier's probability. ``host_quality`` and ``path_quality`` are
    leave-one-out posterior rates for the row's ``host`` and ``path``, so that a text cannot inflate
    its own prior. ``quality`` combines the path's rate with the text's likelihood ratio, and
    ``kept`` is true if it is at least 0.5.

    A null text is scored as an empty one; long texts are not truncated. Null is a valid id, host or
    path. Duplicate rows are preserved, and duplicate texts within a path count once. With no labels
    every probability is 0.5. Empty input returns no rows. Other columns are ignored.
    """
    stats = docs.select(
        F.col(id_column).alias("id"),
        F.struct(host.alias("host")).alias("site"),
        F.struct(path.alias("path")).alias("section"),
        content_hash(TEXT_COL).alias("content"),
        model.term_score(TEXT_COL).alias("term_score"),
        text_counts(TEXT_COL).alias("counts"),
    ).select("*", "counts.*")
    log_odds = (
        F.col("term_score")
        + model.feature_score(F.col("features"))
        - model.thresholds[0]
    )
    text_scores = materialize(
        stats.select("*", _scaled_features()).select(
            "id", "site", "section", "content", log_odds.alias("log_odds")
        )
    ).withColumn("p", _sigmoid(F.col("log_odds")))

    sections = materialize_for_join(
        text_scores.dropDuplicates(["site", "section", "content"])
        .groupBy("site", "section")
        .agg(
            F.count("*").alias("section_n"),
            F.sum("p").alias("section_sum"),
            F.sum(F.col("p") ** 2).alias("squares"),
        )
    )
    sites = materialize_for_join(_aggregate_by_site(sections))
    corpus_rate, site_strength, section_strength = _estimate_priors(sites)

    def shrink_to_prior(level: str, prior_mean: Column, strength: float) -> Column:
        leave_one_out_sum = F.col(f"{level}_sum") - F.col("p")
        return (leave_one_out_sum + strength * prior_mean) / (
            F.col(f"{level}_n") - 1 + strength
        )

    site_rate = shrink_to_prior("site", F.lit(corpus_rate), site_strength)
    section_rate = shrink_to_prior("section", site_rate, section_strength)
    prior = F.least(
        F.greatest(section_rate, F.lit(1 - _MAX_CONFIDENCE)), F.lit(_MAX_CONFIDENCE)
    )
    n_negative, n_positive = model.examples_by_grade
    log_likelihood_ratio = F.col("log_odds") - math.log(
        (n_positive + 1) / (n_negative + 1)
    )
    quality = F.round(_sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior))), 6)

    joined = text_scores.join(sections.drop("squares"), ["site", "section"])
    return joined.join(sites.select("site", "site_n", "site_sum"), "site").select(
        F.col("id").alias(id_column),
        (quality >= 0.5).alias("kept"),
        quality.alias("quality"),
        F.round("p", 6).alias("text_quality"),
        "site.host",
        F.round(site_rate, 6).alias("host_quality"),
        "section.path",
        F.round(section_rate, 6).alias("path_quality"),
    )


def url_host(url: Column) -> Column:
    """Return a URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(?:www|m)\.", ""
    )


def url_folder(url: Column) -> Column:
    """Return the first folder of a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/+([^/]+)/", 1)


def _scaled_features() -> Column:
    """Scale each feature by its tolerance so that all can share one regularization penalty."""
    tolerances = F.lit([feature.tolerance for feature in FEATURES.values()])
    return F.zip_with(feature_vector(), tolerances, lambda x, scale: x / scale).alias(
        "features"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _aggregate_by_site(sections: DataFrame) -> DataFrame:
    size = F.col("section_n")
    total = F.col("section_sum")
    return sections.groupBy("site").agg(
        F.sum(size).alias("site_n"),
        F.sum(total).alias("site_sum"),
        F.sum("squares").alias("squares"),
        F.count("*").alias("sections"),
        F.sum(total**2 / size).alias("section_squares"),
        F.sum(size**2).alias("size_squares"),
    )


def _estimate_priors(sites: DataFrame) -> tuple[float, float, float]:
    """Return the corpus rate and the prior strengths for hosts and paths.

    Uses method-of-moments estimates from an unbalanced nested ANOVA.
    """
    size, total = F.col("site_n"), F.col("site_sum")
    sum_exprs = {
        "n": size,
        "total": total,
        "sites": F.lit(1),
        "sections": F.col("sections"),
        "squares": F.col("squares"),
        "section_squares": F.col("section_squares"),
        "site_squares": total**2 / size,
        "section_sizes_within": F.col("size_squares") / size,
        "section_sizes": F.col("size_squares"),
        "site_sizes": size**2,
    }
    sums = sites.select(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    ).first()
    if not sums.n:
        return 0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH

    within_var = _variance_component(
        sums.squares - sums.section_squares, sums.n - sums.sections
    )
    between_section_var = _variance_component(
        sums.section_squares
        - sums.site_squares
        - (sums.sections - sums.sites) * within_var,
        sums.n - sums.section_sizes_within,
    )
    section_contribution = (
        sums.section_sizes_within - sums.section_sizes / sums.n
    ) * between_section_var
    between_site_var = _variance_component(
        sums.site_squares
        - sums.total**2 / sums.n
        - (sums.sites - 1) * within_var
        - section_contribution,
        sums.n - sums.site_sizes / sums.n,
    )
    return (
        sums.total / sums.n,
        _prior_strength(within_var + between_section_var, between_site_var),
        _prior_strength(within_var, between_section_var),
    )


def _variance_component(excess_sum_squares: float, effective_dof: float) -> float:
    return max(excess_sum_squares, 0.0) / effective_dof if effective_dof > 1e-9 else 0.0


def _prior_strength(within_var: float, between_var: float) -> float:
    return (
        min(max(within_var / between_var, 1.0), _MAX_PRIOR_STRENGTH)
        if between_var > 1e-12
        else _MAX_PRIOR_STRENGTH
    )
