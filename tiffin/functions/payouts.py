"""Fee and payout calculations in exact decimal arithmetic.

Calculations return unrounded amounts. Callers round once, with `to_money`.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, lit, when

from tiffin.functions.payloads import MONEY

TOTAL_TYPE = "decimal(24,2)"

# The platform's share of each order, and the courier's share of tips.
PROCESSING_FEE = Decimal("0.25")
TIP_SHARE = Decimal("0.95")


@dataclass(frozen=True)
class Tier:
    """Pay tier for ratings of `from_rating` or higher: `share` of an order, at least `minimum`."""

    from_rating: Decimal
    share: Decimal
    minimum: Decimal


@dataclass(frozen=True)
class PayScale:
    """Rating tiers, lowest first, and whether the minimum applies per delivery or per month."""

    tiers: tuple[Tier, ...]
    minimum_per_delivery: bool = False


# The active pay scale: the minimum is applied to the monthly total.
MONTHLY_SCALE = PayScale(
    tiers=(
        Tier(Decimal("0"), Decimal("0.05"), Decimal("100")),
        Tier(Decimal("4"), Decimal("0.07"), Decimal("150")),
        Tier(Decimal("4.5"), Decimal("0.08"), Decimal("175")),
        Tier(Decimal("4.8"), Decimal("0.10"), Decimal("200")),
    )
)

# The pay scale documented for couriers: the minimum is per delivery and the top tier starts at 4.9.
PER_DELIVERY_SCALE = PayScale(
    tiers=(
        Tier(Decimal("0"), Decimal("0.05"), Decimal("100")),
        Tier(Decimal("4"), Decimal("0.07"), Decimal("150")),
        Tier(Decimal("4.5"), Decimal("0.08"), Decimal("175")),
        Tier(Decimal("4.9"), Decimal("0.10"), Decimal("200")),
    ),
    minimum_per_delivery=True,
)


def to_money(amount: Column) -> Column:
    """Round to two decimal places, half away from zero; null on overflow."""
    return amount.try_cast(MONEY)


def total(amount: str | Column) -> Column:
    """Sum a money column, limiting its precision so that later multiplications stay exact."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(amount: str | Column) -> Column:
    """Replace a null total with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def processing_fee(sales: Column, fee_rate: Decimal = PROCESSING_FEE) -> Column:
    """Return the platform's fee on the sales."""
    return sales * lit(fee_rate)


def restaurant_reward(
    sales: Column, bonuses: Column, fee_rate: Decimal = PROCESSING_FEE
) -> Column:
    """Return the restaurant's share of the sales, less the amount paid in bonus points."""
    return sales * lit(1 - fee_rate) - bonuses


def _earnings_in_tier(
    order_sum: Column, tier: Tier, minimum_per_delivery: bool
) -> Column:
    share = lit(tier.share)
    minimum = lit(tier.minimum)
    if minimum_per_delivery:
        return F.sum(greatest(order_sum * share, minimum))
    return greatest(F.sum(order_sum) * share, count("*") * minimum)


def courier_earnings(order_sum: Column, rating: Column, pay_scale: PayScale) -> Column:
    """Aggregate the earnings of a group of deliveries, using the tier of its exact mean rating.

    Earnings are aggregated for every tier and the matching one is selected at the end, which
    avoids a second pass once the mean is known. Comparing sums avoids an inexact division.
    """
    base_tier, *higher_tiers = pay_scale.tiers
    earnings = _earnings_in_tier(order_sum, base_tier, pay_scale.minimum_per_delivery)
    for tier in higher_tiers:
        meets_threshold = F.sum(rating) >= count("*") * lit(tier.from_rating)
        tier_earnings = _earnings_in_tier(
            order_sum, tier, pay_scale.minimum_per_delivery
        )
        earnings = when(meets_threshold, tier_earnings).otherwise(earnings)
    return earnings


def tier_number(rating: Column, pay_scale: PayScale) -> Column:
    """Return an aggregate expression for the 0-based tier index of a group's mean rating."""
    threshold_flags = [
        (F.sum(rating) >= count("*") * lit(tier.from_rating)).cast("int")
        for tier in pay_scale.tiers[1:]
    ]
    return sum(threshold_flags, lit(0))


def courier_reward(
    earnings: Column, tips: Column, tip_share: Decimal = TIP_SHARE
) -> Column:
    """Return earnings plus tips net of payment costs."""
    return earnings + tips * lit(tip_share)
