"""Date, math, array and encoding expressions over purchase histories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A fixed instant earlier than any purchase; elapsed days from it are never
# negative, so whole-day truncation equals rounding down.
EPOCH_ANCHOR = "0001-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_volume(volume: Column | str) -> Column:
    """True when a volume is null or NaN (NaN compares greater than 1 in Spark)."""
    v = _col(volume)
    return v.isNull() | F.isnan(v)


def is_incomplete(columns: Iterable[str], volume: str) -> Column:
    """True when any of ``columns`` is null or the volume is NaN."""
    cond = missing_volume(volume)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def volume_class(volume: Column | str, threshold: float = 1.0) -> Column:
    """0 at or below ``threshold``, 1 above it, null for a missing volume."""
    v = _col(volume)
    return F.when(missing_volume(v), F.lit(None)).otherwise((v > F.lit(threshold)).cast("int"))


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour days from ``earlier`` to ``later``, rounded toward zero.

    Works on zone-less timestamps by subtracting them, so a clock change or
    calendar-date boundary never adds a day (19.5 days give 19).
    """
    return F.extract(F.lit("DAY"), _col(later) - _col(earlier)).cast("int")


def anchor_days(time: Column | str) -> Column:
    """Whole days since a fixed early anchor; used to bucket times."""
    return elapsed_days(time, F.lit(EPOCH_ANCHOR).cast("timestamp_ntz"))


def period_number(days: Column | str, period_days: int) -> Column:
    """Days 0..width-1 give period 1, the next width days period 2, and so on."""
    return (F.floor(_col(days) / F.lit(period_days)) + F.lit(1)).cast("int")


def pad_sequence(
    seq: Column | str, max_len: int, padding: str = "post", truncating: str = "pre"
) -> Column:
    """Fixed-length copy of an int array: cut to ``max_len``, then zero-padded.

    ``truncating='pre'`` keeps the last elements (values are not renumbered),
    ``'post'`` the first.  ``padding`` puts the zeros after or before them.
    """
    s = _col(seq)
    n = F.size(s)
    if truncating == "pre":
        kept = F.slice(s, F.greatest(n - F.lit(max_len) + F.lit(1), F.lit(1)), F.lit(max_len))
    elif truncating == "post":
        kept = F.slice(s, F.lit(1), F.lit(max_len))
    else:
        raise ValueError(f"truncating must be 'pre' or 'post', not {truncating!r}")
    zeros = F.array_repeat(F.lit(0), F.lit(max_len) - F.size(kept))
    if padding == "post":
        return F.concat(kept, zeros)
    if padding == "pre":
        return F.concat(zeros, kept)
    raise ValueError(f"padding must be 'pre' or 'post', not {padding!r}")


def to_timesteps(features: Column | str) -> Column:
    """Wrap every element in a one-element array: shape (steps,) -> (steps, 1)."""
    return F.transform(_col(features), lambda x: F.array(x))


def one_hot(index: Column | str, width: int) -> Column:
    """A float indicator array of ``width`` elements, 1.0 at ``index``."""
    idx = _col(index)
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)), lambda i: (i == idx).cast("float")
    )
