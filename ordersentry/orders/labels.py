"""The target label and the weak signals derived from order outcomes."""

from pyspark.sql import DataFrame

from ordersentry.columns import TARGET
from ordersentry.functions.sql import with_columns, flag, is_in
from ordersentry.functions.times import days_between
from ordersentry.orders.facts import get_fact_sources, with_facts
from ordersentry.sources.schemas import ORDERS
from ordersentry.sources.shop import Shop
from ordersentry.sources.storage import BucketSpec

# Order statuses, matched exactly. Any other status is neither labelled nor open.
PROBLEM_STATUSES = ("canceled", "unavailable")
LABELLED_STATUSES = ("delivered", *PROBLEM_STATUSES)
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")

IS_LABELLED = is_in("order_status", LABELLED_STATUSES)
IS_OPEN = is_in("order_status", OPEN_STATUSES)
HAS_PROBLEM_STATUS = is_in("order_status", PROBLEM_STATUSES)

UNKNOWN_DELAY_DAYS = 999
_DELAY = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
DELIVERY_OUTCOME = {
    "delivery_delay_days": f"coalesce({_DELAY}, {UNKNOWN_DELAY_DAYS})",
    "is_undelivered": flag("order_delivered_customer_date IS NULL"),
}

# Each signal's condition and risk score weight. A missing review triggers no signal.
SIGNALS = {
    "label_low_review": ("review_score <= 2", 1),
    "label_very_low_review": ("review_score <= 1", 1),
    "label_delivery_delay": ("is_undelivered = 0 AND delivery_delay_days > 7", 2),
    "label_severe_delivery_delay": (
        "is_undelivered = 0 AND delivery_delay_days > 15",
        1,
    ),
    "label_problematic_status": (HAS_PROBLEM_STATUS, 4),
}

# Three definitions of a problem order, each a superset of the previous one.
POLICIES = {
    "status": "label_problematic_status = 1",
    "status_or_severe_delay": "label_problematic_status = 1 OR label_severe_delivery_delay = 1",
    "risk_score": "risk_score >= 2",
}

LABEL_COLUMNS = (*DELIVERY_OUTCOME, *SIGNALS, "risk_score", TARGET)


def build_labelled_orders(
    shop: Shop,
    *facts: str,
    include_open: bool = False,
    policy: str = "status",
    buckets: BucketSpec | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Return orders with a known outcome, with the requested facts and the target for ``policy``.

    With ``include_open``, open orders are included with a null target.
    If given, ``orders`` must contain all of the shop's orders and may already have facts joined.
    """
    statuses = (
        (*LABELLED_STATUSES, *OPEN_STATUSES) if include_open else LABELLED_STATUSES
    )
    is_status_policy = policy == "status"
    facts = (
        facts if is_status_policy else tuple(dict.fromkeys([*facts, "review_score"]))
    )
    shop.validate(ORDERS, *get_fact_sources(facts))
    orders = shop.table(ORDERS) if orders is None else orders
    orders = with_facts(
        orders.filter(is_in("order_status", statuses)), shop, facts, buckets
    )
    is_problem = HAS_PROBLEM_STATUS if is_status_policy else POLICIES[policy]
    target = {TARGET: f"IF({IS_LABELLED}, {flag(is_problem)}, NULL)"}
    return with_columns(orders if is_status_policy else _with_signals(orders), target)


def with_labels(orders: DataFrame, policy: str = "status") -> DataFrame:
    """Filter to orders with a known outcome and add the delay, signals, risk score and target.

    ``orders`` must contain the source order columns and the latest ``review_score``.
    """
    return with_columns(
        _with_signals(orders.filter(IS_LABELLED)), {TARGET: flag(POLICIES[policy])}
    )


def with_policy_metadata(orders: DataFrame, policy: str) -> DataFrame:
    """Record the label policy in the target column's metadata, which is preserved on write."""
    return orders.withMetadata(TARGET, {"label_policy": policy})


def get_label_policy(orders: DataFrame) -> str:
    """Return the label policy recorded by ``with_policy_metadata``, or the default if unset."""
    return orders.schema[TARGET].metadata.get("label_policy", "status")


def _with_signals(orders: DataFrame) -> DataFrame:
    outcomes_df = with_columns(orders, DELIVERY_OUTCOME)
    signals_df = with_columns(
        outcomes_df, {name: flag(condition) for name, (condition, _) in SIGNALS.items()}
    )
    score_expr = " + ".join(
        f"{weight} * {name}" for name, (_, weight) in SIGNALS.items()
    )
    return with_columns(signals_df, {"risk_score": score_expr})
