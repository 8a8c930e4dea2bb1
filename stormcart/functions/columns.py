"""Scalar column expressions shared by every job.

Each function returns a ``Column`` built only from Spark's built-in functions, so
every expression stays inside whole-stage code generation and never leaves the JVM.
Division and parsing use the ``try_`` forms: a zero divisor, an impossible calendar
date or a blank number yields NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the Earth in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0

# UK bounding box (inclusive) used to keep stations: latitude then longitude bounds.
UK_LAT_MIN, UK_LAT_MAX = 49.8, 61.1
UK_LNG_MIN, UK_LNG_MAX = -8.7, 2.0

# Band thresholds in degrees Celsius for the daily mean temperature.
COLD_MAX_C = 10.0
HOT_MIN_C = 20.0

SECONDS_PER_DAY = 86400

# Packed texts: what stands between two of them, and what stands for a NULL.
_BETWEEN, _NULL_TEXT = "\x00", "\x01"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c) -> Column:
    """City matching key: surrounding spaces removed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def fixed_field(line, start: int, length: int, data_type: str = "string") -> Column:
    """Slice a 1-based fixed-width field, trim spaces and cast it.

    A blank text field stays the empty string; a blank or unparsable number is NULL.
    """
    raw = F.trim(F.substring(_col(line), start, length))
    if data_type == "string":
        return raw
    return raw.try_cast(data_type)


def prefixed_id(prefix: str, n, start: int = 101) -> Column:
    """``prefix`` followed by ``n + start - 1`` without padding (1 -> prefix101)."""
    return F.concat(F.lit(prefix), (_col(n) + F.lit(start - 1)).cast("string"))


def pack_texts(*texts) -> Column:
    """Several texts as one, from which ``unpack_text`` gets each back unchanged, also a NULL.

    Equal texts give equal packed texts. A shuffled row with one text is about a third smaller
    than one with the same characters in five.
    """
    def marked(c) -> Column:
        plain = F.replace(_col(c), F.lit(_NULL_TEXT), F.lit(_NULL_TEXT + "a"))
        return F.coalesce(F.replace(plain, F.lit(_BETWEEN), F.lit(_NULL_TEXT + "b")), F.lit(_NULL_TEXT))

    return F.concat_ws(_BETWEEN, *[marked(c) for c in texts])


def unpack_text(packed, place: int) -> Column:
    """The text at a 0-based place of ``pack_texts``."""
    found = F.substring_index(F.substring_index(_col(packed), _BETWEEN, place + 1), _BETWEEN, -1)
    text = F.replace(F.nullif(found, F.lit(_NULL_TEXT)), F.lit(_NULL_TEXT + "b"), F.lit(_BETWEEN))
    return F.replace(text, F.lit(_NULL_TEXT + "a"), F.lit(_NULL_TEXT))


def parse_compact_date(c) -> Column:
    """An integer or string ``yyyyMMdd`` as a date; NULL when it is not a calendar day."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")


def day_name(c) -> Column:
    """Abbreviated English weekday, ``Mon`` to ``Sun``."""
    return F.date_format(_col(c), "E")


def is_weekend(c) -> Column:
    """1 on Saturday or Sunday, else 0 (a NULL date gives 0)."""
    return F.when(F.dayofweek(_col(c)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def date_key(c) -> Column:
    """Integer ``yyyyMMdd`` of a date, computed arithmetically (no string formatting)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_midnight_seconds(d, plus_days: int = 0) -> Column:
    """Epoch seconds of 00:00 UTC on date ``d`` plus ``plus_days`` days."""
    return (F.unix_date(_col(d)) + F.lit(plus_days)).cast("long") * F.lit(SECONDS_PER_DAY)


def from_tenths(c) -> Column:
    return _col(c) / F.lit(10.0)


def backfill_midpoint(value, high, low) -> Column:
    """A missing value becomes the midpoint of high and low, rounded to one decimal.

    The midpoint is computed and rounded on doubles, as a reported value would be;
    it stays NULL when either bound is missing. A reported value is not rounded.
    """
    return F.coalesce(_col(value), F.round((_col(high) + _col(low)) / F.lit(2), 1))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``2R asin(sqrt(a))`` with ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``;
    ``a`` is capped at 1 so rounding can never produce NaN.
    """
    p1 = F.radians(_col(lat1).cast("double"))
    p2 = F.radians(_col(lat2).cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2).cast("double")) - F.radians(_col(lon1).cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def derive_quantity(price, unit_price) -> Column:
    """Units bought: price over unit price, rounded up, in double precision.

    NULL when the unit price is 0 (no error).
    """
    return F.ceil(F.try_divide(_col(price), _col(unit_price))).cast("long")


def percent(part, total, scale: int = 2) -> Column:
    """``part / total * 100`` rounded half away from zero; NULL when total is 0."""
    return F.round(F.try_divide(_col(part).cast("double"), _col(total)) * F.lit(100.0), scale)


def pence(price) -> Column:
    """A price in pounds as whole pence, rounded half away from zero."""
    return F.round(_col(price) * F.lit(100.0)).cast("long")


def temp_category(c, cold: float = COLD_MAX_C, hot: float = HOT_MIN_C) -> Column:
    """``Hot`` at ``hot`` or above, ``Cold`` at ``cold`` or below, else ``Mild`` (also NULL)."""
    x = _col(c)
    return F.when(x >= hot, F.lit("Hot")).when(x <= cold, F.lit("Cold")).otherwise(F.lit("Mild"))


def rain_category(c) -> Column:
    """``Rainy`` when precipitation is above 0, else ``Dry`` (also NULL)."""
    return F.when(_col(c) > 0, F.lit("Rainy")).otherwise(F.lit("Dry"))


def unit_vector(lat, lng) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere.

    Chord length between unit vectors grows monotonically with great-circle distance,
    which lets spatial searches bin points on a regular 3-D grid.
    """
    p = F.radians(_col(lat).cast("double"))
    l = F.radians(_col(lng).cast("double"))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def as_date(c) -> Column:
    """A date, timestamp or ISO date string as a date; NULL when it cannot be read."""
    return _col(c).try_cast("date")
