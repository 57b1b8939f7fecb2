"""The reporting calendar. Nothing here depends on the session's time zone."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone whose calendar decides which day a build runs on.
BUSINESS_TIMEZONE = "America/New_York"


@dataclass(frozen=True)
class DateRange:
    """The days from ``first`` to ``last``, both included."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"date range ends on {self.last}, before its start {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    @classmethod
    def before(cls, day: date, length: int) -> "DateRange":
        """Return the ``length`` days that end on the eve of ``day``."""
        return cls(day - timedelta(days=length), day - timedelta(days=1))

    def split(self, parts: int) -> list["DateRange"]:
        """Cut the range into ``parts`` adjoining ranges, or into single days if it is shorter."""
        if parts < 1:
            raise ValueError(f"cannot split a date range into {parts} parts")
        parts = min(parts, len(self))
        starts = [
            self.first + timedelta(days=len(self) * n // parts)
            for n in range(parts + 1)
        ]
        return [
            DateRange(start, end - timedelta(days=1))
            for start, end in zip(starts, starts[1:])
        ]


def get_business_date(
    instant: datetime | None = None, zone: str = BUSINESS_TIMEZONE
) -> date:
    """Return the business date of an instant, by default of the present."""
    instant = instant or datetime.now(UTC)
    if instant.tzinfo is None:
        raise ValueError(f"run instant {instant} needs a time zone")
    return instant.astimezone(ZoneInfo(zone)).date()


def date_filter(day: str, days: Iterable[date]) -> Column:
    """Test a date column against literal days, in a form that prunes files and partitions."""
    if isinstance(days, DateRange):
        return F.col(day).between(days.first, days.last)
    literals = ", ".join(f"DATE '{listed.isoformat()}'" for listed in days)
    return F.expr(f"`{day}` IN ({literals})") if literals else F.lit(False)


def sunday_week(day: Column | str) -> Column:
    """Number the weeks of a year from its first Sunday; the days before it are week 0."""
    return ((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before the day."""
    return F.next_day(F.date_sub(day, 7), "Sunday")


def month_start(day: Column | str) -> Column:
    """Return the first day of the day's month."""
    return F.trunc(day, "month")


def day_bitmask(day: Column | str) -> Column:
    """Aggregate days of one month into a number whose bit n stands for day n."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(day))
    )


def is_day_in_bitmask(day: Column | str, mask: Column | str) -> Column:
    """Tell whether a day is in the ``day_mask`` of its month."""
    return F.bit_get(mask, F.dayofmonth(day)) == 1


def bitmask_to_date_ranges(month: Column | str, mask: Column) -> Column:
    """List the unbroken runs in a month's ``day_mask``, each as its ``first`` and ``last`` day."""

    def days_of(bits: Column) -> Column:
        numbers = F.filter(
            F.sequence(F.lit(1), F.lit(31)), lambda n: F.bit_get(bits, n) == 1
        )
        return F.transform(numbers, lambda n: F.date_add(month, n - 1))

    firsts = days_of(mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1))))
    lasts = days_of(mask.bitwiseAND(F.bitwise_not(F.shiftright(mask, 1))))
    return F.arrays_zip(firsts.alias("first"), lasts.alias("last"))


def timestamp_ntz_literal(time: datetime) -> Column:
    """Return a time without a zone as a literal. ``lit`` would place it in this machine's zone."""
    if time.tzinfo is not None:
        raise ValueError(f"clock time {time} must not have a time zone")
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Return the start of the fixed-length slot that holds a clock time."""
    return F.window(time, f"{seconds} seconds")["start"]


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the seconds between two clock times, to the microsecond."""
    return (
        F.call_function("div", later - earlier, F.lit(timedelta(microseconds=1))) / 1e6
    )
