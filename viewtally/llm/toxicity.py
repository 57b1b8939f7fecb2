"""Toxicity scoring with an ordinal regression that predicts severity from text terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.rows import TEXT_COL
from viewtally.llm.text_model import (
    TextModel,
    TrainingConfig,
    fit_text_model,
    sample_labelled_docs,
    select_informative_terms,
    term_occurrences,
)
from viewtally.sources import materialize

# A term is abusive if it multiplies the odds of a toxic label by about 20 or more.
_ABUSIVE_LIFT = 3.0


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    n_grades: int = 4,
    training: TrainingConfig = TrainingConfig(),
) -> TextModel:
    """Fit a model of grades from 0 (non-toxic) to ``n_grades - 1`` on a sample of ``labels``.

    If the labels are binary, toxic examples are first bucketed into grades by quantiles of their
    distinct abusive term count, using terms learnt from the same labels. Ties get the lower grade.
    A model trained without toxic examples predicts every text as non-toxic.
    """
    if n_grades < 2:
        raise ValueError("severity needs at least two grades")
    examples = materialize(
        sample_labelled_docs(docs, labels, label_col, training).drop(TEXT_COL)
    )
    vocabulary = select_informative_terms(examples, training)
    if examples.filter(F.col("grade") > 1).isEmpty():
        examples = _grade_by_abusive_terms(examples, vocabulary, n_grades)
    return fit_text_model(examples, vocabulary, n_grades, training)


def score_toxicity(docs: DataFrame, model: TextModel) -> DataFrame:
    """Add toxicity predictions for each row's ``text``.

    ``p_toxic`` is the probability of a grade above 0, ``toxic`` is true if it exceeds 0.5,
    ``grade`` is the median grade (the lower one on a tie) and ``severity`` is the expected grade.

    Null or empty text gets the base rate for texts with no terms. Long texts are not truncated.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the same names are overwritten.
    """
    scored = docs.withColumn("severity", model.term_score(TEXT_COL))
    has_toxic = any(model.examples_by_grade[1:])
    tail_probs = [
        int(has_toxic) / (1 + F.exp(t - scored["severity"])) for t in model.thresholds
    ]
    return scored.withColumns(
        {
            "toxic": tail_probs[0] > 0.5,
            "p_toxic": F.round(tail_probs[0], 6),
            "grade": sum((prob > 0.5).cast("int") for prob in tail_probs),
            "severity": F.round(sum(tail_probs), 6),
        }
    )


def _grade_by_abusive_terms(
    examples: DataFrame, vocabulary: DataFrame, n_grades: int
) -> DataFrame:
    abusive_terms = vocabulary.filter(F.col("lift") >= _ABUSIVE_LIFT)
    toxic_examples = examples.filter(F.col("grade") > 0)
    counts = materialize(
        term_occurrences(toxic_examples, abusive_terms).groupBy("example").count()
    )
    quantiles = [bucket / (n_grades - 1) for bucket in range(1, n_grades)]
    thresholds = counts.select(F.percentile("count", quantiles)).first()[0] or []
    increment = sum(
        (F.zeroifnull("count") > threshold).cast("int") for threshold in thresholds
    )
    joined = examples.join(F.broadcast(counts), "example", "left")
    return joined.withColumn("grade", F.col("grade") + increment)
