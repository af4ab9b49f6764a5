"""Time parsing and landing-path times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or space, hours and minutes, optional seconds
# and fraction, optional 'Z' or numeric offset.  Text without an offset is UTC.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

_DT = r"dt=(\d{4}-\d{2}-\d{2})"
_HR = r"hr=(\d{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c) -> Column:
    """ISO-8601 text as a UTC timestamp; anything else gives null."""
    s = _col(c).cast("string")
    return F.when(s.rlike(ISO_INSTANT), F.try_to_timestamp(s))


def parse_instant_or(c, fallback: Column) -> Column:
    """ISO-8601 text as a timestamp, or ``fallback`` when null or malformed."""
    return F.coalesce(parse_instant(c), fallback)


def parse_timestamp_strict(c) -> Column:
    """Strict parse: malformed text fails the query under ANSI mode."""
    return F.to_timestamp(_col(c))


def purchase_date(c) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(_col(c))


def path_day(path) -> Column:
    """The ``dt=YYYY-MM-DD`` day named by a landing path."""
    return F.to_date(F.regexp_extract(_col(path), _DT, 1))


def path_hour_text(path) -> Column:
    """The two-digit ``hr=HH`` part of a landing path."""
    return F.regexp_extract(_col(path), _HR, 1)


def path_hour(path) -> Column:
    """The UTC hour named by a landing path's ``dt=`` and ``hr=`` parts."""
    p = _col(path)
    hr = F.regexp_extract(p, _HR, 1)
    day = F.regexp_extract(p, _DT, 1)
    return F.to_timestamp(F.concat(day, F.lit(" "), F.when(hr == "", "00").otherwise(hr), F.lit(":00:00")))


def month_start(c) -> Column:
    """First day of the UTC month of an instant or date."""
    return F.trunc(_col(c), "month")


def hours_between(later, earlier) -> Column:
    """Signed hours between two instants, with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def landing_key(prefix: str, ts, name: str, hourly: bool = True) -> Column:
    """Object key ``<prefix>/dt=YYYY-MM-DD[/hr=HH]/<name>``.

    ``name`` may hold ``{stamp}`` for the compact ``YYYYMMDDTHHMMSS`` time.
    """
    t = _col(ts)
    parts = [F.lit(prefix + "/dt="), F.date_format(t, "yyyy-MM-dd")]
    if hourly:
        parts += [F.lit("/hr="), F.date_format(t, "HH")]
    head, _, tail = name.partition("{stamp}")
    parts += [F.lit("/" + head)]
    if _:
        parts += [F.date_format(t, "yyyyMMdd'T'HHmmss"), F.lit(tail)]
    return F.concat(*parts)
