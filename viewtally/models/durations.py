"""Slot duration predictions for titles missing from the manually maintained lookup table."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.labels import first_match
from viewtally.functions.measures import record_count
from viewtally.operators.lookups import get_unambiguous_durations
from viewtally.operators.viewing import has_plausible_seconds, on_demand
from viewtally.schemas import NO_ADS, TITLE, WITH_ADS
from viewtally.sources import materialize, read_table

# Hold out one in N labelled titles as the test set, selected by the length of the title string.
_HOLD_OUT_EVERY = 5

# Titles with at least this many records have reliable averages and get the full sample weight.
_MIN_RELIABLE_RECORDS = 50

_MAX_PLAY_SECONDS = 6 * 3600


def title_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the slot duration of each watched title from its playback features.

    Longer slots have longer plays, more ad breaks per play and, beyond the last break, longer
    content segments. A Gaussian naive Bayes model is fitted on the ``train`` titles. The ``test``
    titles also have known durations and are held out for evaluation.
    """
    data_split = first_match(
        [
            (F.col("known_duration").isNull(), "unlabelled"),
            (F.length(TITLE) % _HOLD_OUT_EVERY == 0, "test"),
        ],
        "train",
    )
    titles = materialize(
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .filter(F.col(TITLE).isNotNull())
        .groupBy(TITLE)
        .agg(record_count(), _play_features().alias("shape"))
        .join(
            get_unambiguous_durations(read_table(spark, data_dir, "title_durations")),
            TITLE,
            "left",
        )
        .withColumn("data_split", data_split)
    )
    return _with_predictions(titles).select(
        TITLE, "record_count", "known_duration", "data_split", "predicted_duration"
    )


def _play_features() -> Column:
    """Aggregate playback features. Unattended plays are counted but excluded from mean duration."""
    is_watched = has_plausible_seconds() & (F.col(WITH_ADS) <= _MAX_PLAY_SECONDS)
    avg_seconds = F.zeroifnull(F.avg(F.when(is_watched, F.col(NO_ADS))))
    segments_per_play = F.count("*") / F.greatest(F.sum("num_views_started"), F.lit(1))
    return F.array(
        F.log1p(avg_seconds),
        F.log(segments_per_play),
        F.log1p(avg_seconds * segments_per_play),
    )


def _with_predictions(titles: DataFrame) -> DataFrame:
    titles = titles.withColumn("features", array_to_vector(F.col("shape")))
    training = titles.filter(F.col("data_split") == "train")
    classes = sorted(
        row[0] for row in training.select("known_duration").distinct().collect()
    )
    if len(classes) < 2:
        return titles.withColumn(
            "predicted_duration", F.lit(min(classes, default=None)).cast("int")
        )

    durations = F.lit(classes)
    examples = training.withColumns(
        {
            "label": F.array_position(durations, F.col("known_duration")) - 1,
            "weight": F.least("record_count", F.lit(_MIN_RELIABLE_RECORDS)),
        }
    )
    model = NaiveBayes(modelType="gaussian", weightCol="weight").fit(examples)
    predicted_duration = durations[F.col("prediction").cast("int")]
    return model.transform(titles).withColumn("predicted_duration", predicted_duration)
