"""Business rules that map raw values to dashboard labels."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tier that the dashboards report on.
PREMIUM = "Premium"

# Device names by class, matched exactly. Any other name is classified as TV.
DEVICE_NAMES = {
    "Mobile": ("Ios Mobile", "Amazon Fire Tablet", "Android Mobile"),
    "Web": ("Www",),
}
DEVICE_CLASSES = ("TV", "Mobile", "Web")

# Ad length buckets in seconds: the overall lower bound, then each label's inclusive upper bound.
MIN_AD_SECONDS = 12
AD_LENGTHS = {"15S": 20, "30S": 40, "60S": 65, "75S": 80, "90S": 95}

# Maps each current content type to the legacy spelling written by early builds.
LEGACY_SPELLINGS = {
    "TV-Wwe": "Tv-WWE",
    "TV-Sports": "Tv-Sports",
    "TV-Kids": "Tv-Kids",
    "Movies-Kids": "Movies-kids",
    "TV-Originals": "Tv-originals",
    "Movies": "Movies",
    "TV-Others": "Tv-Others",
}
CONTENT_TYPES = tuple(LEGACY_SPELLINGS)

# Lower-case primary genres eligible for TV-Sports or TV-Kids.
TV_GENRES = ("tv",)

# Maps slot durations in minutes to range labels. Other durations are cast to strings.
DURATION_RANGES = {
    20: "20-39",
    40: "40-59",
    60: "60-89",
    90: "90-119",
    120: "120-149",
    210: "210-239",
    240: "240-269",
}

# Maps known data entry errors in the manually maintained title lookup to the correct duration.
DURATION_CORRECTIONS = {50: 40}


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching rule. Null conditions are treated as false."""
    result = F.when(F.lit(False), default)
    for condition, value in rules:
        result = result.when(condition, value)
    return result.otherwise(default)


def recode(value: Column, mapping: Mapping, default: Column | None = None) -> Column:
    """Apply ``mapping`` to a column. Unmapped values use ``default`` if given, or are unchanged."""
    rules = [(value == old, new) for old, new in mapping.items()]
    return first_match(rules, value if default is None else default)


def device_class(
    device_name: Column, classes: Mapping[str, Sequence[str]] = DEVICE_NAMES
) -> Column:
    """Classify a device as Mobile, Web or TV."""
    return first_match(
        [(device_name.isin(*names), label) for label, names in classes.items()], "TV"
    )


def ad_length(seconds: Column) -> Column:
    """Bucket an ad by nominal length. Null or NaN lengths return an empty string."""
    return first_match(
        [
            (seconds.isNull() | F.isnan(seconds), ""),
            (seconds < MIN_AD_SECONDS, "<12S"),
            *[
                (seconds <= max_seconds, label)
                for label, max_seconds in AD_LENGTHS.items()
            ],
        ],
        ">95",
    )


def genre_theme(genre_list: Column) -> Column:
    """Return Sports, Kids or WWE if a raw genre list mentions one of them, else null."""
    text = F.lower(genre_list)
    is_premier_league = text.contains("premier") & text.like("%premier%league%")
    return first_match(
        [
            (text.contains("sport") | is_premier_league, "Sports"),
            (text.contains("kids"), "Kids"),
            (text.contains("wwe"), "WWE"),
        ]
    )


def secondary_genre(genre_list: Column, is_recent_original: Column) -> Column:
    """Return the genre theme, falling back to Tv-original for recent originals, else Others."""
    fallback = F.when(is_recent_original, "Tv-original").otherwise("Others")
    return F.coalesce(genre_theme(genre_list), fallback)


def is_wrestling(franchise: Column) -> Column:
    """Check whether a record belongs to the WWE franchise, which is reported separately."""
    return F.lower(franchise) == "wwe"


def content_type(
    franchise: Column,
    genre: Column,
    secondary: Column,
    tv_genres: Sequence[str] = TV_GENRES,
    spellings: Mapping[str, str] | None = None,
) -> Column:
    """Classify a record as one of ``CONTENT_TYPES``, applying any overrides in ``spellings``."""
    is_tv = F.lower(genre).isin(*tv_genres)
    is_movie = F.lower(genre) == "movies"
    display_labels = {label: label for label in CONTENT_TYPES} | dict(spellings or {})
    return first_match(
        [
            (is_wrestling(franchise), display_labels["TV-Wwe"]),
            (is_tv & (secondary == "Sports"), display_labels["TV-Sports"]),
            (is_tv & (secondary == "Kids"), display_labels["TV-Kids"]),
            (is_movie & (secondary == "Kids"), display_labels["Movies-Kids"]),
            (secondary == "Tv-original", display_labels["TV-Originals"]),
            (is_movie & secondary.isNotNull(), display_labels["Movies"]),
        ],
        display_labels["TV-Others"],
    )


def to_legacy_spelling(label: Column) -> Column:
    """Convert a current content type to its legacy spelling."""
    return recode(label, LEGACY_SPELLINGS)


def current_spelling(label: Column) -> Column:
    """Convert exact legacy spellings to current ones, leaving other values unchanged."""
    return recode(
        label, {legacy: current for current, legacy in LEGACY_SPELLINGS.items()}
    )


def canonical_spelling(label: Column) -> Column:
    """Normalise a label to its current spelling, ignoring case. Unknown labels are lower-cased."""
    return recode(
        F.lower(label), {current.lower(): current for current in CONTENT_TYPES}
    )


def duration_range(
    minutes: Column, ranges: Mapping[int, str] = DURATION_RANGES
) -> Column:
    """Map a slot duration to its range label."""
    return recode(minutes, ranges, minutes.cast("string"))


def corrected_duration(
    minutes: Column, slips: Mapping[int, int] = DURATION_CORRECTIONS
) -> Column:
    """Correct known duration errors in the title lookup."""
    return recode(minutes, slips)
