"""Column expressions that type the raw text of the bronze tables.

Every function takes and returns a ``Column`` and uses only built-in Spark
expressions, so it stays inside whole-stage code generation.  The rules are
strict on purpose: Spark's own casts accept far more than the feeds promise
(``' 7'``, ``1d`` or ``0x1p3``), so each cast is guarded by a regular
expression that describes the whole accepted text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shapes (Java regular expressions; \z is the true end of input,
# whereas $ would also accept a trailing newline).
ID_TEXT = r"^\+?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_TEXT = r"(?i)^[+-]?nan\z"
POS_INF_TEXT = r"(?i)^\+?inf(inity)?\z"
NEG_INF_TEXT = r"(?i)^-inf(inity)?\z"

ISO_TIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})"
            r"(\.([0-9]+))?(Z|([+-])([0-9]{2}):([0-9]{2}))?\z")
DATE_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_SLASH = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
COMPACT_SECONDS = r"^[0-9]{14}\z"
COMPACT_DATE = r"^[0-9]{8}\z"
UNIX_SECONDS = r"^[0-9]{9,10}\z"
# RFC 1123 dates, e.g. "Wed, 24 Dec 2025 19:40:36 GMT"; the weekday is not
# checked against the date.
RFC_1123 = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), ([0-9]{1,2} "
            r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} "
            r"[0-9]{2}:[0-9]{2}:[0-9]{2}) GMT\z")
DATE_PREFIX = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?\z"

# Outer Unicode whitespace as Python's str.strip() sees it: the Unicode
# White_Space set plus the four ASCII separators 0x1c-0x1f.
UNICODE_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: Column | str) -> Column:
    """Remove outer ASCII spaces only; tabs and other whitespace stay."""
    return F.trim(_col(c))


def strip_unicode(c: Column | str) -> Column:
    """Remove all outer Unicode whitespace, tabs and no-break spaces included."""
    return F.regexp_replace(_col(c), UNICODE_OUTER_SPACE, "")


def parse_id(c: Column | str) -> Column:
    """Whole text an optional '+' then digits, within bigint range, else 0.

    So '007' is 7 and every unparseable id becomes the one key 0.
    """
    c = _col(c)
    return F.when(c.rlike(ID_TEXT), F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))) \
        .otherwise(F.lit(0).cast("bigint"))


def is_decimal_text(c: Column | str) -> Column:
    c = _col(c)
    return c.rlike(DECIMAL_TEXT) | c.rlike(NAN_TEXT) | c.rlike(POS_INF_TEXT) | c.rlike(NEG_INF_TEXT)


def parse_double(c: Column | str) -> Column:
    """A decimal number (sign, digits, optional fraction or leading '.',
    optional exponent) or nan / inf / infinity in any case; else 0.0."""
    c = _col(c)
    return (F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
            .when(c.rlike(NAN_TEXT), F.lit(float("nan")))
            .when(c.rlike(POS_INF_TEXT), F.lit(float("inf")))
            .when(c.rlike(NEG_INF_TEXT), F.lit(float("-inf")))
            .otherwise(F.lit(0.0)))


def _parsed_seconds(text: Column, fmt: str) -> Column:
    return F.unix_seconds(F.try_to_timestamp(text, F.lit(fmt)))


def _iso_parts(c: Column):
    date = F.regexp_extract(c, ISO_TIME, 1)
    clock = F.regexp_extract(c, ISO_TIME, 2)
    fraction = F.regexp_extract(c, ISO_TIME, 4)
    sign = F.regexp_extract(c, ISO_TIME, 6)
    hours = F.regexp_extract(c, ISO_TIME, 7)
    minutes = F.regexp_extract(c, ISO_TIME, 8)
    local = _parsed_seconds(F.concat_ws(" ", date, clock), "yyyy-MM-dd HH:mm:ss")
    offset_ok = (sign == "") | ((hours.cast("int") <= 23) & (minutes.cast("int") <= 59))
    offset = F.when(sign == "", F.lit(0)).otherwise(
        (hours.cast("int") * 3600 + minutes.cast("int") * 60)
        * F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1)))
    utc_seconds = F.when(offset_ok, local - offset)
    return utc_seconds, fraction


def iso_event_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or with 'T', optional fraction, optional Z or
    +-HH:MM; converted to UTC and truncated to milliseconds.  NULL otherwise."""
    c = _col(c)
    seconds, fraction = _iso_parts(c)
    millis = F.rpad(F.substring(fraction, 1, 3), 3, "0").cast("bigint")
    value = F.timestamp_millis(seconds * 1000 + millis).cast("timestamp_ntz")
    return F.when(c.rlike(ISO_TIME), value)


def parse_timestamp(c: Column | str) -> Column:
    """Best-effort timestamp over a declared list of whole-text forms,
    truncated to seconds; impossible or other values give NULL.

    Forms: ISO 8601 ('yyyy-MM-dd HH:mm:ss' or with 'T', optional fraction,
    optional Z or +-HH:MM, converted to UTC); yyyy-MM-dd; yyyy/MM/dd;
    dd/MM/yyyy HH:mm:ss; yyyyMMddHHmmss; yyyyMMdd; 9- or 10-digit Unix
    seconds; RFC 1123 ending in GMT.
    """
    c = _col(c)
    iso_seconds, _ = _iso_parts(c)
    seconds = (
        F.when(c.rlike(ISO_TIME), iso_seconds)
        .when(c.rlike(DATE_DASH), _parsed_seconds(c, "yyyy-MM-dd"))
        .when(c.rlike(DATE_SLASH), _parsed_seconds(c, "yyyy/MM/dd"))
        .when(c.rlike(DAY_FIRST), _parsed_seconds(c, "dd/MM/yyyy HH:mm:ss"))
        .when(c.rlike(COMPACT_SECONDS), _parsed_seconds(c, "yyyyMMddHHmmss"))
        .when(c.rlike(COMPACT_DATE), _parsed_seconds(c, "yyyyMMdd"))
        .when(c.rlike(UNIX_SECONDS), c.cast("bigint"))
        .when(c.rlike(RFC_1123), _parsed_seconds(F.regexp_extract(c, RFC_1123, 2), "d MMM yyyy HH:mm:ss"))
    )
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")


def parse_date(c: Column | str) -> Column:
    """A date when the text starts with a valid yyyy-MM-dd, optionally
    followed by a space or 'T' and more text; otherwise NULL."""
    c = _col(c)
    day = F.regexp_extract(c, DATE_PREFIX, 1)
    return F.when(c.rlike(DATE_PREFIX), F.to_date(F.try_to_timestamp(day, F.lit("yyyy-MM-dd"))))


def is_uuid(c: Column | str) -> Column:
    return _col(c).rlike(UUID_TEXT)


def month_key(ts: Column | str) -> Column:
    """Integer month key such as 202604."""
    ts = _col(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in whole milliseconds (both timestamp_ntz)."""
    micros = F.unix_micros(_col(later).cast("timestamp")) - F.unix_micros(_col(earlier).cast("timestamp"))
    return F.floor(micros / 1000).cast("bigint")


def time_text(c: Column | str) -> Column:
    """A time as ``yyyy-MM-dd HH:mm:ss``, fractions cut off."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
