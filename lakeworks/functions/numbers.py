"""Numeric parsing, bucketing, rounding and exact summation."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bround,
    coalesce,
    count_if,
    floor,
    isnan,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rint,
    struct,
    try_add,
    try_divide,
    when,
    zeroifnull,
)

from lakeworks.functions.text import empty_to_null

PLAIN_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
SCIENTIFIC_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_DECIMAL_TYPE = "decimal(37,18)"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    return when(~isnan(value), value)


def spelled_number(text: Column, pattern: str = SCIENTIFIC_NUMBER_PATTERN) -> Column:
    """Parse the text as a double if it fully matches ``pattern``, otherwise return null."""
    return empty_to_null(regexp_extract(text, rf"\A(?:{pattern})\z", 0)).try_cast(
        "double"
    )


def parse_number(text: Column) -> Column:
    """Parse a number from formatted text such as ``$1,204.50`` or ``3.5 hrs``, or return null."""
    return regexp_replace(text, r"[^0-9.-]+", "").try_cast("double")


def round_measure(value: Column, scale: int, half_even: bool = False) -> Column:
    """Round half away from zero, or half to even if ``half_even`` is set."""
    return bround(value, scale) if half_even else F.round(value, scale)


def assign_tier(value: Column, thresholds: Mapping[str, float], default: str) -> Column:
    """Return the highest tier whose threshold the value strictly exceeds. Null gets the default."""
    tiers_desc = sorted(thresholds, key=thresholds.get, reverse=True)
    matches = [when(value > thresholds[tier], tier) for tier in tiers_desc]
    return coalesce(*matches, lit(default))


def _split_decimal_residual(
    value: Column, decimal_type: str = _DECIMAL_TYPE
) -> tuple[Column, Column]:
    """Split a double into the part that fits ``decimal_type`` and a residual (nearly always 0)."""
    decimal_part = coalesce(value.try_cast(decimal_type), lit(0).cast(decimal_type))
    return decimal_part, value - decimal_part.cast("double")


def _sum_decimal_and_residual(
    value: Column, window: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Return the sum as a decimal, and a double residual for anything outside its scale or range.

    Casting a double to a decimal is slow. Exact multiples of 1e-6 with a magnitude below 1e9 take
    a fast path: they are summed as integer units and millionths, which is exact in doubles.
    """

    def sum_part(part: Column) -> Column:
        return F.sum(part).over(window) if window else F.sum(part)

    def sum_where(condition: Column, part: Column, decimal_type: str) -> Column:
        return coalesce(sum_part(when(condition, part)), lit(0)).cast(decimal_type)

    units = rint(value)
    millionths = rint(value * 1e6)
    use_fast_path = (millionths / 1e6 == value) & (F.abs(value) < 1e9)
    decimal_part, residual = _split_decimal_residual(value)
    # Sum the integer and fractional parts separately so neither overflows at any row count.
    integer_sum = sum_where(use_fast_path, units, "decimal(35,0)")
    integer_sum += sum_where(~use_fast_path, floor(decimal_part), "decimal(35,0)")
    fraction_sum = sum_where(
        use_fast_path, millionths - units * 1e6, "decimal(17,0)"
    ) * Decimal("1e-6")
    fraction_sum += sum_where(
        ~use_fast_path, pmod(decimal_part, lit(1)), "decimal(35,18)"
    )

    total = (integer_sum.try_cast("decimal(18,0)") + fraction_sum).try_cast(
        _DECIMAL_TYPE
    )
    overflow = when(
        total.isNull(), integer_sum.cast("double") + fraction_sum.cast("double")
    ).otherwise(0)
    residual_sum = sum_part(when(use_fast_path, 0.0).otherwise(residual)) + overflow
    return coalesce(total, lit(0).cast(_DECIMAL_TYPE)), residual_sum


def exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum doubles using decimal arithmetic, so the total does not depend on row order.

    Inputs are not rounded. Digits beyond the 18th decimal place, and values of 1e19 or more, are
    accumulated as doubles.
    """
    total, residual = _sum_decimal_and_residual(value, window)
    return total.cast("double") + residual


def exact_add(left: Column, right: Column) -> Column:
    """Add two doubles using decimal arithmetic. See :func:`exact_sum`."""
    (left_decimal, left_residual), (right_decimal, right_residual) = (
        _split_decimal_residual(left),
        _split_decimal_residual(right),
    )
    return (left_decimal + right_decimal).cast("double") + (
        left_residual + right_residual
    )


def exact_mean(value: Column, count: Column | None = None) -> Column:
    """Average doubles using decimal arithmetic. See :func:`exact_sum`.

    If the values are subtotals, ``count`` is the aggregate that counts their underlying items.
    """
    count = nullif(F.count(value) if count is None else count, lit(0))
    total, residual = _sum_decimal_and_residual(value)
    remainder = total % (count.cast("decimal(18,0)") * Decimal("1e-18"))
    quotient = (total - remainder) / count
    return quotient.cast("double") + (remainder.cast("double") + residual) / count


def money_sum(value: Column, if_none: float | None = None) -> Column:
    """Return the exact sum rounded to cents, or ``if_none`` if there are no non-null values."""
    return coalesce(F.round(exact_sum(value), 2), lit(if_none))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in a group that meet the condition, treating null as false."""
    return try_divide(count_if(condition), F.count("*"))


def array_length(items: Column) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def sum_item_costs(items: Column, quantity_field: str, price_field: str) -> Column:
    """Sum quantity times price over an array of structs, rounded to cents.

    Items missing either value are skipped. The sum uses decimal arithmetic, so 3 x 0.335 gives
    1.01. Anything that does not fit a decimal is kept as a residual, and only the total is rounded.
    """

    def add_item(acc: Column, item: Column) -> Column:
        quantity, price = (
            item[name].try_cast("double") for name in (quantity_field, price_field)
        )
        quantity_decimal, quantity_residual = _split_decimal_residual(
            quantity, "decimal(13,3)"
        )
        price_decimal, price_residual = _split_decimal_residual(price, "decimal(23,15)")
        new_total = try_add(acc["total"], quantity_decimal * price_decimal).try_cast(
            _DECIMAL_TYPE
        )
        product_residual = (
            quantity * price_residual + quantity_residual * price_decimal.cast("double")
        )
        residual = when(new_total.isNull(), quantity * price).otherwise(
            product_residual
        )
        return make_accumulator(
            coalesce(new_total, acc["total"]), acc["beyond"] + zeroifnull(residual)
        )

    def make_accumulator(total: Column, residual: Column) -> Column:
        return struct(total.alias("total"), residual.alias("beyond"))

    initial = make_accumulator(lit(0).cast(_DECIMAL_TYPE), lit(0.0))
    total_cost = aggregate(
        items,
        initial,
        add_item,
        lambda acc: acc["total"].cast("double") + acc["beyond"],
    )
    return zeroifnull(F.round(total_cost, 2))
