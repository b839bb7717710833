"""Exact decimal arithmetic for prices and index levels.

Prices arrive as doubles and index levels as two-place decimals. Reports
round means and volume-weighted ratios to whole cents, half away from zero.
Rounding a double lands on the wrong side of a half cent whenever the binary
value sits just below it (1.005 is stored as 1.00499...), and Spark's decimal
division rounds the quotient to a fixed scale before any later rounding. So
ratios are rounded with integral division on decimals, which is exact:

    cents = (200 * |N| + |D|) div (2 * |D|),  with the sign of N / D

All of it stays inside whole-stage code generation; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for prices read from doubles: enough for any quoted price, small
# enough that sums over billions of legs stay within decimal(38, 6).
PRICE_DECIMAL = "decimal(20,6)"
PRICE_UNITS_PER_DOLLAR = 1_000_000


def price_decimal(col: Column) -> Column:
    """A double price as the decimal it was quoted as (nearest 1e-6)."""
    return col.cast(PRICE_DECIMAL)


def price_units(col: Column) -> Column:
    """A double price as a whole number of millionths (exact for prices quoted to 6 places)."""
    return F.round(col * F.lit(float(PRICE_UNITS_PER_DOLLAR))).cast("bigint")


# Prices from here on, infinite ones and NaN are no prices.
PRICE_LIMIT = 1e21
# Dollars of a leg up to which its millionths are counted in 64 bits.
_COUNTED_NOTIONAL = 9e12


def usable_price(price: Column) -> Column:
    """A price that can be summed exactly; infinite, NaN and absurd prices read as NULL."""
    return F.when(F.abs(price) < PRICE_LIMIT, price)


def _counted(shares: Column, price: Column) -> Column:
    return F.greatest(F.abs(shares.cast("double")), F.lit(1.0)) * F.abs(price) < _COUNTED_NOTIONAL


def large_notional(shares: Column, price: Column) -> Column:
    """shares x price as a decimal for the rare leg that `notional_limbs` leaves out, else NULL."""
    return F.when(~_counted(shares, price), shares.cast("decimal(11,0)") * price.cast("decimal(27,6)"))


def notional_units(shares: Column, price: Column) -> Column:
    """shares x price in millionths, as decimal(38,0) so sums cannot overflow.

    The product is a 64-bit integer multiplication (no decimal arithmetic
    per row); it stays exact while |shares x price| < 9.2e12 per leg.
    """
    return (shares.cast("bigint") * price_units(price)).cast("decimal(38,0)")


# Notional sums are carried as three 21-bit limbs of the per-leg product:
# each limb sum stays within 64 bits for up to 2^42 (4.4 trillion) legs in
# one group, and 64-bit sums are cheaper than 38-digit decimal sums.
LIMB_BITS = 21
_LIMB_MASK = (1 << LIMB_BITS) - 1


def notional_limbs(shares: Column, price: Column) -> tuple[Column, Column, Column]:
    """shares x price in millionths, split as high * 2^42 + mid * 2^21 + low.

    The high limb keeps the sign; mid and low are in [0, 2^21). Sum each limb
    with a plain 64-bit sum and rebuild the exact total with `limbs_to_decimal`.
    NULL for legs of 9 trillion dollars or more, which `large_notional` holds.
    """
    product = F.when(_counted(shares, price), shares.cast("bigint") * price_units(price))
    high = F.shiftright(product, 2 * LIMB_BITS)
    mid = F.shiftright(product, LIMB_BITS).bitwiseAND(F.lit(_LIMB_MASK))
    low = product.bitwiseAND(F.lit(_LIMB_MASK))
    return high, mid, low


def limbs_to_decimal(high: Column, mid: Column, low: Column, large: Column | None = None) -> Column:
    """Summed limbs and large legs as an exact decimal amount with 6 places (NULL when all are NULL)."""
    def dec(c: Column) -> Column:
        return c.cast("decimal(38,0)")

    units = (
        dec(high) * dec(F.lit(1 << (2 * LIMB_BITS)))
        + dec(mid) * dec(F.lit(1 << LIMB_BITS))
        + dec(low)
    )
    counted = units_to_decimal(units)
    if large is None:
        return counted
    return F.coalesce((counted + large).cast("decimal(38,6)"), counted, large.cast("decimal(38,6)"))


def units_to_decimal(units: Column) -> Column:
    """A sum of millionths back as a decimal amount with 6 places."""
    return (units / F.lit(PRICE_UNITS_PER_DOLLAR)).cast("decimal(38,6)")


def to_cents_decimal(col: Column) -> Column:
    """A double that holds a two-place value (for example a rounded price) as decimal(20,2)."""
    return col.cast("decimal(20,2)")


def ratio_round_half_away(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded half away from zero to `places`, computed exactly.

    num and den are decimal or integral columns. The result is a decimal with
    `places` fractional digits; it is NULL when either side is NULL or den is 0.
    """
    scale = 10**places
    n = F.abs(num)
    d = F.abs(den)
    units = F.call_function("div", n * (2 * scale) + d, d * 2)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -units).otherwise(units)
    value = (signed.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal(38,{places})")
    return F.when(den != 0, value)


def exact_mean_2(total: Column, count: Column) -> Column:
    """Mean from a decimal sum and a count, rounded half away from zero to cents, as double."""
    return ratio_round_half_away(total, count, 2).cast("double")
