"""Time expressions: ISO-8601 parsing and labels, and the 5-second reporting grid.

Times are UTC; the session time zone must be UTC (see ``hashflow.session.use_utc``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less ISO-8601 date-time with an optional fraction of one to six digits.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_time(text: Column | str) -> Column:
    """True when ``text`` is a valid zone-less ISO-8601 date-time (fraction optional)."""
    t = _col(text)
    return F.coalesce(t.rlike(ISO_PATTERN) & t.try_cast("timestamp").isNotNull(), F.lit(False))


def parse_iso_time(text: Column | str) -> Column:
    """Zone-less ISO-8601 text read as a UTC timestamp; null for any other form."""
    t = _col(text)
    return F.when(t.rlike(ISO_PATTERN), t.try_cast("timestamp"))


def iso_text(text: Column | str) -> Column:
    """A time written 'YYYY-MM-DDTHH:MM:SS', with or without a fraction, or 'YYYY/MM/DD HH:MM:SS',
    in the first form with six decimals; null for other forms and impossible dates."""
    t = F.regexp_replace(_col(text), r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9:]{8})\z", "$1-$2-$3T$4")
    fraction = F.rpad(F.substring(t, 21, 6), 6, "0")
    return F.when(t.rlike(ISO_PATTERN) & t.try_cast("timestamp_ntz").isNotNull(), F.concat(F.substring(t, 1, 19), F.lit("."), fraction))


def iso_time(ts: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff', always six decimals."""
    return F.date_format(_col(ts), ISO_FORMAT)


def display_time(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS', the fraction dropped rather than rounded."""
    return F.date_format(_col(ts), DISPLAY_FORMAT)


def tick_floor(ts: Column | str, seconds: int = 5) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since the epoch."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * MICROS)))


def next_tick(ts: Column | str, seconds: int = 5) -> Column:
    """The reporting tick after ``ts``: always strictly later, even on a boundary."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * MICROS)) + F.lit(seconds * MICROS))
