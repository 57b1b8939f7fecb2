"""Input tables with boundary values, dirty data and skew. All text is synthetic.

A third of the viewing records share one account, title and day; half of those are exact duplicates.
"""

import math
from datetime import date, datetime, time, timedelta
from random import Random

from tests.building import (
    cell,
    fact,
    make_title_lookup_row,
    make_original_production,
    make_record,
    make_erasure_request,
    make_snapshot,
)
from viewtally.functions.labels import LEGACY_SPELLINGS

HOT_ACCOUNT = "0" * 32
HOT_TITLE = "The Hit"
HOT_DAY = date(2023, 5, 13)

# Replay range, year and daylight saving time boundaries, plus a date from a reset clock.
DAYS = [date.fromisoformat(day) for day in """
        1969-12-31 2022-01-01 2022-12-31 2023-01-01 2023-03-12 2023-03-31 2023-04-01 2023-04-10
        2023-04-11 2023-04-30 2023-05-01 2023-05-12 2023-05-13 2023-06-04 2023-06-05 2023-06-10
        2023-07-08 2023-07-22 2023-07-23 2023-07-25 2023-07-29 2023-07-30 2023-07-31 2023-08-01
        2023-08-02 2023-08-05 2023-12-31 2024-01-01
    """.split()]

ACCOUNTS = [None, "", HOT_ACCOUNT, "A1", *[f"a{n}" for n in range(12)]]
EDGE_CASE_TITLES = [
    *[None, "", HOT_TITLE, "THE HIT", "The Hit ", "wwe", "Дом", "ДОМ", "物語", "100%_"],
    *[
        "\N{REPLACEMENT CHARACTER}",
        "\N{CLAPPER BOARD}",
        "long " * 400,
        "long " * 400 + "er",
    ],
    *[f"Show {n}" for n in range(14)],
]
FRANCHISES = [*[None] * 60, "", "WWE", "wwe", "wwe ", "Saga", "SAGA", "Show 1"]
DEVICES = [
    None,
    "",
    "Www",
    "WWW",
    "Ios Mobile",
    "Android Mobile ",
    "Amazon Fire Tablet",
    "Box",
]
PRIMARY_GENRES = [
    *[
        None,
        "",
        "TV",
        "TV",
        "tv",
        " TV",
        "Movies",
        "MOVIES",
        "Sports",
        "news",
        "SCI-FI",
        "a- b",
    ],
    *[
        "tv_movie (hd)",
        "kids' corner",
        "émission\N{NO-BREAK SPACE}spéciale",
        "x\\y^z\tw",
        "4k$uhd",
    ],
]
GENRE_LISTS = [
    *[
        None,
        "",
        ";,&",
        " ;Drama",
        ";Drama ; x",
        "Drama",
        "Drama",
        "drama,Comedy",
        "Transport",
    ],
    *[
        "Premier\nLeague",
        "League;Premier",
        "\tKids\N{NO-BREAK SPACE}&Family",
        "WWE;Kids",
        "wwe",
    ],
    *["\N{EM SPACE}Noir\n", "Comédie;" + "x" * 500 + ";Sports"],
]
PODS = [None, "", "Preroll", "preroll", "Midroll 1"]
CONSUMPTION = [*["VOD"] * 8, "vod", "Vod", "VOD ", "Live", "", None]
TIERS = [*["Premium"] * 6, "Free", "Premium Plus", "premium", "Premium ", "", None]
EDGE_CASE_LABELS = [None, "", "tv-kids", "Tv-Sports ", "Tv-News"]
LABELS = [*EDGE_CASE_LABELS, *LEGACY_SPELLINGS, *LEGACY_SPELLINGS.values()]
DURATIONS = [None, 20, 40, 50, 60, 90, 120, 150, 210, 240]
ADS = [None, 0, 0.25, 0.5, 1, 2.5, 10, -0.5]
AD_LENGTHS = [None, math.nan, 0, 11.9, 12, 20, 20.5, 40, 65, 80, 95, 95.1]
SECONDS = [None, 0, -1, -18, 0.1, 17.9, 18, 30, 90, 300, 600, 630.5, 1200, 3618, 90000]
CLOCK_SECONDS = [0, 1800, 3600.000001, 5400, 9000, 9000.5, 10800, 84600, 86399.999999]
DELAY_HOURS = [-1, 0, 1, 1, 1, 24, 24.001, 100]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    records = [
        _random_record(rng, choice(ACCOUNTS), choice(EDGE_CASE_TITLES), choice(DAYS))
        for _ in range(2400)
    ]
    reloaded_records = [
        {**row, "loaded_at": row["loaded_at"] + timedelta(days=30)}
        for row in records[:100]
    ]
    records += reloaded_records + _generate_skewed_records(rng)
    rng.shuffle(records)

    snapshots = [
        make_snapshot(choice(ACCOUNTS), choice(DAYS), choice(TIERS)) for _ in range(600)
    ]
    history = [_random_fact(rng) for _ in range(1500)]
    dashboard_rows = [_random_cell(rng) for _ in range(300)]
    reloaded_dashboard_rows = [
        {**row, "hours_watched": choice([None, 0.01, 2.5])}
        for row in dashboard_rows[:60]
    ]
    base_dates = [
        None,
        *[day + timedelta(days=offset) for day in DAYS for offset in (-5, -4, 0, 1)],
    ]
    return {
        "viewing_records": records,
        "account_days": snapshots + [make_snapshot(HOT_ACCOUNT, HOT_DAY)] * 300,
        "title_durations": [
            make_title_lookup_row(choice(EDGE_CASE_TITLES), choice(DURATIONS))
            for _ in range(36)
        ],
        "original_programs": [
            make_original_production(choice(EDGE_CASE_TITLES[:16]), choice(base_dates))
            for _ in range(150)
        ],
        "fact_history": history + history[:50],
        "daily_dash": dashboard_rows + dashboard_rows[:40] + reloaded_dashboard_rows,
        "erasure_requests": [
            make_erasure_request(account)
            for account in (None, "", "a1", "a1", "a2 ", "A3")
        ],
    }


def _random_playback_fields(rng: Random) -> dict:
    choice = rng.choice
    return {
        "display_secondary_genre": choice(GENRE_LISTS),
        "num_views_started": choice([None, 0, 1, 2]),
        "franchise": choice(FRANCHISES),
        "ad_viewed": choice(ADS),
        "ad_served": choice(ADS),
        "promo_length": choice(AD_LENGTHS),
        "with_ads": choice(SECONDS),
        "no_ads": choice(SECONDS),
    }


def _random_record(
    rng: Random, account: str | None, title: str | None, day: date
) -> dict:
    choice = rng.choice
    started_at = datetime.combine(day, time()) + timedelta(
        seconds=choice(CLOCK_SECONDS)
    )
    return make_record(
        **_random_playback_fields(rng),
        account=account,
        title=title,
        day=day,
        device_name=choice(DEVICES),
        display_primary_genre=choice(PRIMARY_GENRES),
        promo_video_position=choice(PODS),
        consumption_type_detail=choice(CONSUMPTION),
        event_time=started_at if rng.random() > 0.03 else None,
        loaded_at=started_at + timedelta(hours=choice(DELAY_HOURS)),
    )


def _generate_skewed_records(rng: Random) -> list[dict]:
    noon = datetime.combine(HOT_DAY, time(12))
    rows = [
        make_record(
            account=HOT_ACCOUNT,
            title=HOT_TITLE,
            day=HOT_DAY,
            with_ads=602.1,
            event_time=noon + timedelta(seconds=rng.expovariate(1 / 900)),
            loaded_at=noon + timedelta(hours=12),
        )
        for _ in range(625)
    ]
    return rows + rows[:1] * 625


def _random_fact(rng: Random) -> dict:
    choice = rng.choice
    return fact(
        **_random_playback_fields(rng),
        account=choice(ACCOUNTS),
        day=choice(DAYS),
        week=choice([None, 0, 19, 31]),
        devices=choice([None, "TV", "TV", "Mobile", "Web", "web"]),
        display_primary_genres=choice(PRIMARY_GENRES),
        primary_genre=choice(
            [None, "", " ", "drama", "drama", "\tdrama\N{NO-BREAK SPACE}", "Drama"]
        ),
        secondary_genre=choice(
            [None, "Sports", "Kids", "kids", "WWE", "Tv-original", "Others"]
        ),
        title=choice(
            [choice(EDGE_CASE_TITLES), "the hit", f"rare {rng.randrange(200)}"]
        ),
        set_duration=choice(DURATIONS[:4]),
        silver_ad_duration=choice([None, "", "15S", "30S"]),
        ad_pod_name=choice(PODS),
        content_types=choice(LABELS),
        account_entitlement=choice(TIERS),
        ad_time_watched=choice(SECONDS),
    )


def _random_cell(rng: Random) -> dict:
    choice = rng.choice
    return cell(
        day=choice([day for day in DAYS if day.day not in (1, 13)]),
        account_entitlement=choice(TIERS),
        week=choice([None, 31]),
        set_duration=choice(DURATIONS),
        devices=choice([None, "TV"]),
        content_types=choice(LABELS),
        content_start=choice([None, 0, 1, 5]),
        ad_unit=choice([None, 0, 1, 3]),
        ad_minutes_watched=choice([None, -1, 0, 1]),
        hours_watched=choice([None, 0, 0.07, 1.6, 8]),
    )
