"""Tests that order lines are shuffled with only the required columns."""

import re

from ordersentry import Shop
from ordersentry.orders import facts
from ordersentry.sources.storage import BucketSpec
from tests.support import assert_same_rows


def test_seller_attributes_are_not_shuffled(spark, awkward_dir, capsys):
    shop = Shop.from_parquet(spark, awkward_dir)
    line_facts_df = facts.get_shop_line_facts(
        shop, facts.LINE_FACTS, BucketSpec("order_id", 2)
    )
    line_facts_df.explain("formatted")
    (shuffled_columns,) = re.findall(
        r"\) Exchange\nInput (.*)", capsys.readouterr().out
    )
    assert "seller_id" in shuffled_columns and "seller_city" not in shuffled_columns
    assert_same_rows(line_facts_df, facts.get_shop_line_facts(shop, facts.LINE_FACTS))
