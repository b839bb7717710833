"""Column expressions shared by the operators."""

from tickledger.functions.numeric import (
    exact_mean_2,
    limbs_to_decimal,
    notional_limbs,
    notional_units,
    price_decimal,
    price_units,
    ratio_round_half_away,
    to_cents_decimal,
    units_to_decimal,
)
from tickledger.functions.timefmt import (
    day_label,
    hour_label,
    hour_start,
    month_label,
    order_time,
    quarter_label,
)

__all__ = [
    "day_label",
    "exact_mean_2",
    "hour_label",
    "hour_start",
    "limbs_to_decimal",
    "month_label",
    "notional_limbs",
    "notional_units",
    "order_time",
    "price_decimal",
    "price_units",
    "quarter_label",
    "ratio_round_half_away",
    "to_cents_decimal",
    "units_to_decimal",
]
