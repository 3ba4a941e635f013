"""RFC 3339 timestamps as epoch nanoseconds.

Post times keep full nanosecond precision as BIGINT, because the time is part
of a post's identity and Spark timestamps stop at microseconds.  Parsing and
formatting are pure integer arithmetic on native expressions, independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedspark.functions.binding import let

NS_PER_SECOND = 1_000_000_000

# Full RFC 3339 date-time: date, upper-case T, time, optional 1-9 fraction
# digits, and upper-case Z or a numeric offset.
RFC3339_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]{1,9}))?(Z|([+-])([0-9]{2}):([0-9]{2}))\z"
)
# Offsets beyond this many minutes from UTC are rejected.
MAX_OFFSET_MINUTES = 18 * 60


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_rfc3339_ns(col: Column | str) -> Column:
    """Epoch nanoseconds of an RFC 3339 text, or null when it is not one.

    Rejected: bare dates, missing zone, a space for ``T``, epoch integers,
    impossible calendar dates, out-of-range fields, offsets beyond 18:00 and
    instants that do not fit a signed 64-bit nanosecond count.  One regex
    gates the shape; the fields are then cut at fixed positions.
    """
    return let(_c(col), _parse_bound)


def _parse_bound(text: Column) -> Column:
    ok = F.coalesce(text.rlike(RFC3339_PATTERN), F.lit(False))

    def num(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("bigint")

    zulu = text.endswith("Z")
    zone_len = F.when(zulu, F.lit(1)).otherwise(F.lit(6))
    # Characters between the seconds and the zone: '' or '.' plus digits.
    frac_len = F.length(text) - 19 - zone_len
    digits = F.when(frac_len > 1, F.substring(text, 21, frac_len - 1)).otherwise(F.lit(""))
    frac_ns = F.when(digits == "", F.lit(0)).otherwise(F.rpad(digits, 9, "0").cast("bigint"))
    off_h = F.when(zulu, F.lit(0)).otherwise(F.substring(text, -5, 2).cast("bigint"))
    off_m = F.when(zulu, F.lit(0)).otherwise(F.substring(text, -2, 2).cast("bigint"))
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    days = F.unix_date(F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    hour, minute, second = num(12, 2), num(15, 2), num(18, 2)
    in_range = (
        (hour <= 23) & (minute <= 59) & (second <= 59) & (off_m <= 59)
        & (off_h * 60 + off_m <= MAX_OFFSET_MINUTES)
    )
    seconds = (days.cast("bigint") * 86400 + hour * 3600 + minute * 60 + second
               - sign * (off_h * 3600 + off_m * 60))
    nanos = F.try_add(F.try_multiply(seconds, F.lit(NS_PER_SECOND)), frac_ns)
    return F.when(ok, F.when(in_range & days.isNotNull(), nanos))


def _split(ns: Column) -> tuple[Column, Column]:
    frac = F.pmod(ns, F.lit(NS_PER_SECOND))
    # Exact integer division through decimals; doubles would lose nanoseconds.
    secs = (ns - frac).cast("decimal(20,0)") / F.lit(NS_PER_SECOND).cast("decimal(10,0)")
    return secs.cast("bigint"), frac


def format_plain(col: Column | str) -> Column:
    """``YYYY-MM-DDThh:mm:ssZ`` in UTC, the fraction dropped (not rounded)."""
    return let(_c(col), _plain_bound)


def _plain_bound(ns: Column) -> Column:
    secs, _ = _split(ns)
    return let(secs, _plain_from_seconds)


def _plain_from_seconds(secs: Column) -> Column:
    day = F.floor(secs / 86400).cast("int")
    sod = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%sT%02d:%02d:%02dZ",
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )


def format_json(col: Column | str) -> Column:
    """RFC 3339 in UTC with the nanosecond fraction, trailing zeros removed."""
    return let(_c(col), _json_bound)


def _json_bound(ns: Column) -> Column:
    _, frac = _split(ns)
    plain = format_plain(ns)
    digits = F.regexp_replace(F.lpad(frac.cast("string"), 9, "0"), "0+$", "")
    return F.when(frac == 0, plain).otherwise(
        F.concat(F.substring(plain, 1, 19), F.lit("."), digits, F.lit("Z"))
    )
