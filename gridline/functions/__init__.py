"""Column expressions shared by every job.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clock durations as the timing feed renders them: '1 days 02:03:04.500000'.
CLOCK_PATTERN = r"\A(\d+) days (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?\z"
# Durations in the warehouse: 'P0DT1H2M3.5S'.
ISO_PATTERN = r"\AP(\d+)DT(\d+)H(\d+)M(\d+(?:\.\d+)?)S\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN replaced by NULL."""
    c = _col(c)
    return F.nanvl(c.cast("double"), null_double())


def to_double(c: Column | str) -> Column:
    """Lenient double: decimal text or numbers; NaN and unparsable text give NULL."""
    return nan_to_null(_col(c).try_cast("double"))


def to_long(c: Column | str) -> Column:
    """Lenient integer: accepts '3' and '3.0'; anything else unparsable gives NULL.

    The direct cast keeps full 64-bit precision for identifiers; the route
    through double only serves integral text written with a decimal point.
    """
    c = _col(c)
    via_double = to_double(c)
    return F.coalesce(
        c.try_cast("bigint"),
        F.when(via_double == F.floor(via_double), via_double.try_cast("bigint")),
    )


def to_int(c: Column | str) -> Column:
    """Lenient 32-bit integer, as :func:`to_long`; out of range gives NULL."""
    return to_long(c).try_cast("int")


def to_bool(c: Column | str) -> Column:
    """Lenient boolean: '0', '1', 'true', 'false' in any case, or a boolean."""
    text = F.lower(F.trim(_col(c).cast("string")))
    return (
        F.when(text.isin("1", "true"), F.lit(True))
        .when(text.isin("0", "false"), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def to_timestamp_ntz(c: Column | str) -> Column:
    """Lenient timestamp without zone from ISO text; unparsable gives NULL."""
    return _col(c).try_cast("timestamp_ntz")


def clock_seconds(c: Column | str) -> Column:
    """Seconds of a clock duration 'D days HH:MM:SS[.ffffff]'; other forms give NULL.

    The parts are summed as decimals so that '0 days 00:01:32.123000' is
    exactly 92.123 before the final conversion to double.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, CLOCK_PATTERN, i).try_cast("decimal(24,9)")

    frac = F.regexp_extract(c, CLOCK_PATTERN, 5)
    frac_value = F.when(frac == "", F.lit(0).cast("decimal(24,9)")).otherwise(
        F.concat(F.lit("0."), frac).try_cast("decimal(24,9)")
    )
    total = (
        part(1) * F.lit(86400)
        + part(2) * F.lit(3600)
        + part(3) * F.lit(60)
        + part(4)
        + frac_value
    )
    return F.when(c.rlike(CLOCK_PATTERN), total.cast("double"))


def iso_seconds(c: Column | str) -> Column:
    """Seconds of an ISO duration as :func:`clock_to_iso` writes it, 'P0DT0H51M47.9S'; other forms give NULL."""
    c = _col(c)
    days, hours, minutes, seconds = (F.regexp_extract(c, ISO_PATTERN, i).try_cast("decimal(24,9)") for i in range(1, 5))
    return F.when(c.rlike(ISO_PATTERN), (days * 86400 + hours * 3600 + minutes * 60 + seconds).cast("double"))


def clock_to_iso(c: Column | str) -> Column:
    """ISO duration text 'P{d}DT{h}H{m}M{s}S' of a clock duration.

    Hours and minutes drop leading zeros; seconds drop trailing zeros and a
    bare point: '0 days 00:01:04.500000' gives 'P0DT0H1M4.5S'.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, CLOCK_PATTERN, i).try_cast("bigint").cast("string")

    frac = F.regexp_replace(F.regexp_extract(c, CLOCK_PATTERN, 5), "0+$", "")
    seconds = F.concat(part(4), F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    text = F.concat(
        F.lit("P"), part(1), F.lit("DT"), part(2), F.lit("H"), part(3), F.lit("M"), seconds, F.lit("S")
    )
    return F.when(c.rlike(CLOCK_PATTERN), text)


def year_of(c: Column | str) -> Column:
    """Calendar year of a timestamp, as int."""
    return F.year(_col(c)).cast("int")


def band(c: Column | str, lo: float, hi: float, labels: Sequence[str]) -> Column:
    """Three bands: below ``lo``, ``lo`` to ``hi`` inclusive at both ends, above ``hi``.

    NULL input gives NULL.
    """
    c = _col(c)
    low, mid, high = labels
    return F.when(c < lo, F.lit(low)).when(c <= hi, F.lit(mid)).when(c > hi, F.lit(high))


def one_hot(c: Column | str, value: str) -> Column:
    """1 when the value equals ``value`` exactly, else 0 (NULL included)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (``greatest``/``least`` alone skip NULL)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def flag(cond: Column) -> Column:
    """Boolean condition as 1/0; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def bool_to_int(c: Column | str) -> Column:
    """A boolean as 1/0 with NULL kept."""
    return _col(c).cast("int")


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half to even, as pandas and DuckDB's round_even do."""
    return F.bround(_col(c), digits)


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL."""
    c = _col(c)
    return F.when(c != "", c)


def timestamp_text(c: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS', with '.ffffff' appended when microseconds are non-zero."""
    c = _col(c)
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(c.isNotNull(), F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit(""))))


def advice(p: Column | str) -> Column:
    """Pit advice from a pit probability: > 0.7 high confidence, > 0.3 moderate, else stay out."""
    p = _col(p)
    return (
        F.when(p > 0.7, F.lit("HIGH CONFIDENCE"))
        .when(p > 0.3, F.lit("MODERATE"))
        .when(p.isNotNull(), F.lit("STAY OUT"))
    )
