from decimal import Decimal

import pytest

from tidewater.functions.plans import (HIGH_PLANS, NORMAL_PLANS, PLAN_PRICES, is_known_plan,
                                       plan_importance, plan_price,
                                       register_sql_importance_function)


def _rows(spark, plans):
    df = spark.createDataFrame([(p,) for p in plans], "plan string")
    return df.select("plan", plan_price("plan").alias("price"),
                     plan_importance("plan").alias("tier"),
                     is_known_plan("plan").alias("known")).collect()


def test_every_known_plan_has_its_price_and_tier(spark):
    for row in _rows(spark, list(PLAN_PRICES)):
        assert row.price == Decimal(PLAN_PRICES[row.plan])
        expected = ("High" if row.plan in HIGH_PLANS
                    else "Normal" if row.plan in NORMAL_PLANS else "Low")
        assert row.tier == expected
        assert row.known


@pytest.mark.parametrize("plan", [None, "", "gold", "Premium ", "Legacy", "PLATINUM"])
def test_unknown_plans_are_free_and_low(spark, plan):
    (row,) = _rows(spark, [plan])
    assert row.price == Decimal("0.00") and row.tier == "Low" and row.known is False


def test_tier_is_not_derived_from_price(spark):
    rows = {r.plan: r for r in _rows(spark, ["Platinum", "Professional"])}
    assert rows["Platinum"].tier == "High" and rows["Platinum"].price == Decimal("9.00")
    assert rows["Professional"].tier == "Normal" and rows["Professional"].price == Decimal("17.00")


def test_sql_function_matches_the_column_rule(spark):
    name = register_sql_importance_function(spark)
    plans = list(PLAN_PRICES) + ["", "gold", "Unknown"]
    df = spark.createDataFrame([(p,) for p in plans] + [(None,)], "plan string")
    df.createOrReplaceTempView("plans_under_test")
    got = spark.sql(f"SELECT plan, {name}(plan) AS tier FROM plans_under_test").collect()
    want = {r.plan: r.tier for r in _rows(spark, plans + [None])}
    assert {r.plan: r.tier for r in got} == want
    plan = spark.sql(f"SELECT {name}(plan) FROM plans_under_test")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
