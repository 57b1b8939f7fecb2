"""Filtering and validation of raw viewing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.labels import device_class, first_match
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.schemas import ACCOUNT, DAY, NO_ADS, TITLE, WITH_ADS

ACCEPTED = "accepted"

# A record is late if it is loaded more than this many calendar days after its viewing date.
GRACE_DAYS = 1


def is_reportable() -> Column:
    """Return a predicate for the records in reporting scope: on-demand with a non-null account."""
    return F.col(ACCOUNT).isNotNull() & _is_on_demand()


def on_demand(viewing: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to reportable records, lowercase their titles and add the device class."""
    return viewing.filter(is_reportable()).withColumns(
        {
            TITLE: F.lower(TITLE),
            "devices": device_class(F.col("device_name"), rules.device_names),
        }
    )


def load_status() -> Column:
    """Return the first validation rule that a record fails, or ``ACCEPTED`` if all pass."""
    with_ads, no_ads = F.col(WITH_ADS), F.col(NO_ADS)
    return first_match(
        [
            (F.col(ACCOUNT).isNull(), "no_account"),
            (~_is_on_demand(), "not_vod"),
            (with_ads.isNull() | no_ads.isNull(), "missing_seconds"),
            ((with_ads < 0) | (no_ads < 0), "negative_seconds"),
            (with_ads < no_ads, "negative_ad_time"),
            (F.isnan("promo_length"), "bad_ad_length"),
        ],
        ACCEPTED,
    )


def load_delay_days() -> Column:
    """Return the number of calendar days from a record's viewing date to its load date."""
    return F.datediff(F.col("loaded_at").cast("date"), DAY)


def is_late() -> Column:
    """Return a predicate for late-arriving records, which missed their viewing date's build."""
    return load_delay_days() > GRACE_DAYS


def has_plausible_seconds() -> Column:
    """Return a predicate for play times usable in analysis: non-null, positive and not swapped."""
    with_ads, no_ads = F.col(WITH_ADS), F.col(NO_ADS)
    return (no_ads > 0) & (with_ads >= no_ads)


def _is_on_demand() -> Column:
    return F.lower("consumption_type_detail").eqNullSafe("vod")
