"""Conformed labels and measures shared by every mart and analysis.

These expressions define the vocabulary of the gold layer: how a weapon
label is chosen, which defaults fill blank dimensions, how a target scope
is classified and how percentages are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default labels for blank dimensions.
UNKNOWN_MODEL_LABEL = "Unknown"
UNKNOWN_MODEL_KEY = "unknown"
UNKNOWN_CATEGORY = "Unknown category"
UNKNOWN_TYPE = "Unknown type"
UNKNOWN_MACRO = "unknown"
MIXED_CATEGORY = "Mixed"
MIXED_TYPE = "Mixed/Various"
MIXED_MACRO = "Mixed"

# Direction macro areas (the points of the compass used by reports).
DIRECTION_MACROS = (
    "north",
    "south",
    "east",
    "west",
    "center",
    "north-east",
    "south-east",
    "center-east",
    "center-west",
)

# Target scopes in order of precedence.
SCOPE_NATIONWIDE = "nationwide"
SCOPE_SPECIFIC = "specific_area_rows"
SCOPE_UNKNOWN = "unknown"
SCOPE_DIRECTIONAL = "directional_or_other_macro"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    return F.coalesce(F.trim(_c(col)), F.lit("")) == ""


def model_label(col: Column | str = "weapon_model") -> Column:
    """'Unknown' for blank or 'unknown...' model text (any case), else the text as written."""
    c = _c(col)
    return F.when(is_blank(c) | F.lower(c).startswith("unknown"), F.lit(UNKNOWN_MODEL_LABEL)).otherwise(c)


def model_key_label(col: Column | str = "weapon_model_key") -> Column:
    """Model key with blank mapped to 'unknown'."""
    c = _c(col)
    return F.when(is_blank(c), F.lit(UNKNOWN_MODEL_KEY)).otherwise(c)


def or_default(col: Column | str, default: str) -> Column:
    """Blank or null text replaced by a default label."""
    c = _c(col)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def category_label(col: Column | str = "weapon_category") -> Column:
    return or_default(col, UNKNOWN_CATEGORY)


def type_label(col: Column | str = "weapon_type") -> Column:
    return or_default(col, UNKNOWN_TYPE)


def macro_label(col: Column | str = "area_macro") -> Column:
    return or_default(col, UNKNOWN_MACRO)


def target_scope(macro: Column | str = "area_macro", area_count: Column | str = "area_count") -> Column:
    """Nationwide > specific areas > unknown > directional or other macro."""
    m = macro_label(macro)
    return (
        F.when(m == SCOPE_NATIONWIDE, F.lit(SCOPE_NATIONWIDE))
        .when(F.coalesce(_c(area_count), F.lit(0)) > 0, F.lit(SCOPE_SPECIFIC))
        .when(m == UNKNOWN_MACRO, F.lit(SCOPE_UNKNOWN))
        .otherwise(F.lit(SCOPE_DIRECTIONAL))
    )


def zero_if_null(col: Column | str) -> Column:
    return F.coalesce(_c(col), F.lit(0).cast("bigint"))


def single_or_value(lo: Column, hi: Column, mixed: str) -> Column:
    """The single value of a group from its min and max, else ``mixed`` (all-null groups are mixed).

    Using min/max instead of a distinct count keeps the aggregate algebraic
    (partial aggregation, no distinct expansion).
    """
    return F.when(lo.isNotNull() & (lo == hi), lo).otherwise(F.lit(mixed))


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round half away from zero on the scaled double (as SQL engines do)."""
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even on the scaled double (as data-frame libraries do)."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pct(numer: Column, denom: Column) -> Column:
    """100 * a / b rounded half away from zero to 2 places; null when b is 0 or null."""
    return round_half_up(F.lit(100.0) * numer.cast("double") / F.nullif(denom.cast("double"), F.lit(0.0)))


def share_even(numer: Column, denom: Column, zero: float | None = 0.0) -> Column:
    """100 * a / b rounded half to even to 2 places; ``zero`` when b is 0."""
    value = round_half_even(F.lit(100.0) * numer.cast("double") / F.nullif(denom.cast("double"), F.lit(0.0)))
    if zero is None:
        return value
    return F.when(F.coalesce(denom.cast("double"), F.lit(0.0)) == 0.0, F.lit(zero)).otherwise(value)
