"""Churn model for accounts on the Premium tier."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import get_business_date
from viewtally.functions.labels import PREMIUM
from viewtally.functions.numbers import ratio_or_zero
from viewtally.operators.tiers import ACCOUNT_DAY, select_snapshots
from viewtally.operators.viewing import on_demand
from viewtally.schemas import ACCOUNT, DAY
from viewtally.sources import materialize, read_table

# A member has churned if it is never Premium within this range of days after the cutoff.
OUTCOME_DAYS = (22, 28)

# Pseudo-counts that smooth features toward typical values for accounts with few records.
_PRIOR_BREAKS = 5
_PRIOR_DAYS = 7

# Churn is rare, so use strong regularisation.
_REGULARISATION = 0.05


def premium_exit_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_cutoff: date | None = None,
    score_cutoff: date | None = None,
) -> DataFrame:
    """Predict the four-week churn probability of each Premium member as of ``score_cutoff``.

    A logistic regression is trained on members as of ``train_cutoff``, using viewing frequency, ads
    per break and share of days on Premium. Scores use no data after ``score_cutoff``; ``exited``
    holds the actual outcome for evaluation. ``score_cutoff`` defaults to yesterday, and
    ``train_cutoff`` to the latest date whose outcome is known by ``score_cutoff``.
    """
    score_cutoff = score_cutoff or get_business_date() - timedelta(days=1)
    train_cutoff = train_cutoff or score_cutoff - timedelta(days=OUTCOME_DAYS[1])
    if train_cutoff + timedelta(days=OUTCOME_DAYS[1]) > score_cutoff:
        raise ValueError(
            f"the outcome of {train_cutoff} is not yet known on {score_cutoff}"
        )
    daily_history = _build_daily_history(
        read_table(spark, data_dir, "viewing_records"),
        read_table(spark, data_dir, "account_days"),
    )
    members = materialize(
        _get_members_at_cutoffs(daily_history, [train_cutoff, score_cutoff])
    )
    scored = _fit_and_score(
        training=members.filter(F.col("cutoff") == train_cutoff),
        members=members.filter(F.col("cutoff") == score_cutoff),
    )
    return scored.select(ACCOUNT, "exited", "exit_score")


def _build_daily_history(viewing: DataFrame, account_days: DataFrame) -> DataFrame:
    """Aggregate viewing records and snapshots into one row per account and day."""
    served = F.when(F.col("ad_served") > 0, F.col("ad_served")).alias("served")
    records = on_demand(viewing).select(
        *ACCOUNT_DAY, served, F.lit(True).alias("is_viewing")
    )
    snapshots = select_snapshots(account_days).withColumn("is_viewing", F.lit(False))
    return (
        records.unionByName(snapshots, allowMissingColumns=True)
        .groupBy(*ACCOUNT_DAY)
        .agg(
            F.bool_or("is_viewing").alias("has_watched"),
            F.bool_or(~F.col("is_viewing")).alias("is_reported"),
            F.bool_or(F.col("entitlement").eqNullSafe(PREMIUM)).alias("is_premium"),
            F.sum("served").alias("ads"),
            F.count("served").alias("breaks"),
        )
    )


def _get_members_at_cutoffs(
    daily_history: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return the Premium members at each cutoff with their churn label and point-in-time totals."""
    days_after = F.datediff(DAY, "cutoff")
    is_premium = F.col("is_premium")
    is_past = days_after <= 0
    return (
        daily_history.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy(ACCOUNT, "cutoff")
        .agg(
            F.bool_or(is_premium & (days_after == 0)).alias("is_member"),
            (~F.bool_or(is_premium & days_after.between(*OUTCOME_DAYS))).alias(
                "exited"
            ),
            F.count_if(is_past & F.col("is_reported")).alias("reported_days"),
            F.count_if(is_past & F.col("has_watched")).alias("viewing_days"),
            F.count_if(is_past & is_premium).alias("premium_days"),
            *[
                F.sum(F.when(is_past & is_premium, F.col(name))).alias(
                    f"premium_{name}"
                )
                for name in ("ads", "breaks")
            ],
        )
        .filter("is_member")
        .fillna(0)
    )


def _feature_vector(prior_ads_per_break: float) -> Column:
    smoothed_ads = F.col("premium_ads") + _PRIOR_BREAKS * prior_ads_per_break
    ads_per_break = smoothed_ads / (F.col("premium_breaks") + _PRIOR_BREAKS)
    viewing_share = (F.col("viewing_days") + 1) / (F.col("reported_days") + _PRIOR_DAYS)
    premium_share = F.col("premium_days") / F.col("reported_days")
    return array_to_vector(F.array(ads_per_break, F.log(viewing_share), premium_share))


def _fit_and_score(training: DataFrame, members: DataFrame) -> DataFrame:
    ads_per_break = ratio_or_zero(F.sum("premium_ads"), F.sum("premium_breaks"))
    exits, total, prior = training.select(
        F.count_if("exited"), F.count("*"), ads_per_break
    ).first()
    if exits in (0, total):
        return members.withColumn("exit_score", F.lit((exits + 1) / (total + 2)))
    features = _feature_vector(prior)
    examples = training.withColumns(
        {"features": features, "label": F.col("exited").cast("int")}
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(examples)
    predictions = model.transform(members.withColumn("features", features))
    return predictions.withColumn(
        "exit_score", vector_to_array(F.col("probability"))[1]
    )
