"""UTC calendar arithmetic that ignores the session's time zone and accepts any epoch."""

from tillguard.functions.numeric import floor_div

HOUR_S = 3600
DAY_S = 86_400
WEEK_S = 7 * DAY_S
MICROS_PER_SECOND = 1_000_000

# Inclusive range of night hours, during which payments are considered unusual.
NIGHT_HOURS = (0, 5)


def hour_of_day(epoch_s: str) -> str:
    return f"int(pmod({epoch_s}, {DAY_S}) div {HOUR_S})"


def is_night(hour: str) -> str:
    return f"({hour} BETWEEN {NIGHT_HOURS[0]} AND {NIGHT_HOURS[1]})"


def utc_date(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int({floor_div(micros, DAY_S * MICROS_PER_SECOND)}))"


def week_start(date: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({date}, weekday({date}))"


def seconds_between(start_s: str, end_s: str) -> str:
    """Return the seconds between two epoch times, clamping on 64-bit overflow instead of failing the job."""
    return f"coalesce(try_subtract({end_s}, {start_s}), bigint(sign(double({end_s}) - {start_s})) * {2**63 - 1}L)"
