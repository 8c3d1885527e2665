"""Map probabilities to risk levels and recommended actions."""

from typing import NamedTuple

from ordersentry.functions.sql import literal


class Tier(NamedTuple):
    """Risk level and action for probabilities from ``floor`` (inclusive) up to the next tier."""

    floor: float
    level: str
    action: str


HIGH_RISK = 0.70

# The scoring service ("api") and the dashboard ("ui") each have their own tiers.
POLICIES = {
    "api": (
        Tier(0.00, "Low", "Standard Process"),
        Tier(0.40, "Medium", "Monitor"),
        Tier(HIGH_RISK, "High", "Manual Review"),
    ),
    "ui": (
        Tier(0.00, "Low", "Normal flow"),
        Tier(0.30, "Medium", "Monitor order"),
        Tier(0.55, "High", "Seller confirmation + delivery follow-up"),
        Tier(0.75, "Critical", "Manual review before order proceeds"),
    ),
}


def _tier_field(probability: str, policy: str, field: str) -> str:
    lowest_tier, *higher_tiers = POLICIES[policy]
    branches = [(f">= {literal(tier.floor)}", tier) for tier in reversed(higher_tiers)]
    when_clauses = (
        f"WHEN {probability} {condition} THEN {literal(getattr(tier, field))}"
        for condition, tier in [*branches, ("IS NOT NULL", lowest_tier)]
    )
    return f"CASE {' '.join(when_clauses)} END"


def risk_level(probability: str, policy: str = "api") -> str:
    """Map a probability to its risk level. Boundary values fall in the higher tier."""
    return _tier_field(probability, policy, "level")


def recommended_action(probability: str, policy: str = "api") -> str:
    """Map an order's probability to the recommended action for operations."""
    return _tier_field(probability, policy, "action")


def decision_label(prediction: str) -> str:
    """Map a 0/1 prediction to its display label."""
    return f"IF({prediction} = 1, 'Problematic Order', 'Normal Order')"
