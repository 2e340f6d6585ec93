"""Scalar column expressions: NaN handling, status flags, fills, clipping and binning.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values that count as a classified finish; anything else, a missing status included,
# is a non-finish.
FINISHED_STATUSES = ("Finished", "Lapped", "+1 Lap", "+2 Laps", "+3 Laps", "+4 Laps", "+5 Laps")

# The status of an entrant who never took the start; such rows are removed when cleaning.
NON_STARTER_STATUS = "Did not start"

# Sample weight of each training season; other seasons get no weight.
SEASON_WEIGHTS = {2022: 0.2, 2023: 0.5, 2024: 1.0}

# Position given to a missing grid or finish position: the size of a full field.
FIELD_SIZE = 20


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL, so that aggregates and casts treat it as missing."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def dnf_flag(status: str | Column = "status") -> Column:
    """1 unless the status is exactly one of the finishing statuses; a NULL status is 1."""
    s = col(status)
    return F.when(s.isNotNull() & s.isin(*FINISHED_STATUSES), F.lit(0)).otherwise(F.lit(1))


def is_not_non_starter(status: str | Column = "status") -> Column:
    """True for every row except exact 'Did not start'; a NULL status is kept."""
    return ~col(status).eqNullSafe(F.lit(NON_STARTER_STATUS))


def fill_position(c: str | Column, field_size: int = FIELD_SIZE) -> Column:
    """A missing (NULL or NaN) position becomes the field size; others are truncated to int."""
    return F.coalesce(nan_to_null(c), F.lit(float(field_size))).cast("int")


def clip(c: str | Column, lo: float = 1.0, hi: float = 20.0) -> Column:
    """Bound a value to [lo, hi]; NULL stays NULL (least/greatest would skip it)."""
    c = col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def season_weight(season: str | Column = "season", weights: dict[int, float] | None = None) -> Column:
    """Sample weight looked up by season; NULL for seasons without a weight."""
    weights = SEASON_WEIGHTS if weights is None else weights
    pairs = []
    for k, v in weights.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), col(season))


def equal_width_bin(x: str | Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based bin of x among `bins` bins [lo + (i-1)w, lo + iw); the top edge joins the last bin.

    The quotient gives a first guess that is corrected against the stated edges, so a value
    that sits on an edge lands in the same bin as the edges say, whatever the rounding.
    """
    x = col(x)
    guess = F.floor((x - lo) / width).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    lower = lo + (guess - 1) * width
    upper = lo + guess * width
    fixed = (
        F.when((x < lower) & (guess > 1), guess - 1)
        .when((x >= upper) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    return fixed
