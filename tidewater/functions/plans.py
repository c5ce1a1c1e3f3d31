"""Subscription plan prices and importance tiers.

Matching is exact and case-sensitive: ``gold`` or ``Premium `` (trailing space) are unknown plans,
priced 0.00 and tiered Low, like NULL and the empty string.  The tier cannot be derived from the
price (Platinum is High at 9.00, Professional is Normal at 17.00), so both rules are kept as data.
Both rules compile to plain ``CASE`` expressions: no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(4,2)"

# List price of each of the fourteen known plans.
PLAN_PRICES: dict[str, str] = {
    "Basic": "6.00",
    "Bronze": "8.00",
    "Business": "10.00",
    "Diamond": "14.00",
    "Essential": "9.00",
    "Free Trial": "0.00",
    "Gold": "25.00",
    "Platinum": "9.00",
    "Premium": "13.00",
    "Professional": "17.00",
    "Silver": "11.00",
    "Standard": "13.00",
    "Starter": "5.00",
    "Student": "2.00",
}

# Plans of the High and Normal tiers; every other value, NULL included, is Low.
HIGH_PLANS = ("Business", "Diamond", "Gold", "Platinum", "Premium")
NORMAL_PLANS = ("Bronze", "Essential", "Professional", "Silver", "Standard")

KNOWN_PLANS = tuple(PLAN_PRICES)


def plan_price(plan: Column | str) -> Column:
    """Price of a plan as decimal(4,2); 0.00 for unknown, empty or NULL plans."""
    plan = F.col(plan) if isinstance(plan, str) else plan
    expr = None
    for name, price in PLAN_PRICES.items():
        value = F.lit(Decimal(price)).cast(PRICE_TYPE)
        expr = F.when(plan == name, value) if expr is None else expr.when(plan == name, value)
    return expr.otherwise(F.lit(Decimal("0.00")).cast(PRICE_TYPE))


def plan_importance(plan: Column | str) -> Column:
    """Tier of a plan: High, Normal or Low."""
    plan = F.col(plan) if isinstance(plan, str) else plan
    return (F.when(plan.isin(*HIGH_PLANS), F.lit("High"))
            .when(plan.isin(*NORMAL_PLANS), F.lit("Normal"))
            .otherwise(F.lit("Low")))


def is_known_plan(plan: Column | str) -> Column:
    """True exactly when the plan is one of the fourteen priced names (NULL gives false)."""
    plan = F.col(plan) if isinstance(plan, str) else plan
    return F.coalesce(plan.isin(*KNOWN_PLANS), F.lit(False))


def _sql_in(names: tuple[str, ...]) -> str:
    return ", ".join("'" + n.replace("'", "''") + "'" for n in names)


def register_sql_importance_function(spark: SparkSession,
                                     name: str = "fn_subscription_importance") -> str:
    """Make the tier rule callable from SQL as ``name(plan)``.

    It is a SQL function, so Catalyst inlines it as a CASE expression and no Python worker runs.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(plan STRING) RETURNS STRING RETURN "
        f"CASE WHEN plan IN ({_sql_in(HIGH_PLANS)}) THEN 'High' "
        f"WHEN plan IN ({_sql_in(NORMAL_PLANS)}) THEN 'Normal' ELSE 'Low' END")
    return name


def plan_price_sql(column: str = "plan") -> str:
    """The price rule as a SQL CASE expression (Spark and DuckDB)."""
    branches = " ".join(f"WHEN {column} = '{n}' THEN CAST({p} AS DECIMAL(4,2))"
                        for n, p in PLAN_PRICES.items())
    return f"(CASE {branches} ELSE CAST(0.00 AS DECIMAL(4,2)) END)"


def plan_importance_sql(column: str = "plan") -> str:
    """The tier rule as a SQL CASE expression (Spark and DuckDB)."""
    return (f"(CASE WHEN {column} IN ({_sql_in(HIGH_PLANS)}) THEN 'High' "
            f"WHEN {column} IN ({_sql_in(NORMAL_PLANS)}) THEN 'Normal' ELSE 'Low' END)")
