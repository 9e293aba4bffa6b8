"""Each query with reference SQL returns exactly what the SQL returns, on two table sets."""

import pytest

from compare import assert_same, duck
from conftest import tables_dir
from pricetrail.operators.reference_sql import reference_sql
from pricetrail.plans import jobs

ORDERED = {
    "report_by_category",
    "report_by_promotion_type",
    "report_category_by_type",
    "top_discounts",
    "top_price_changes",
    "top_sellers",
    "current_by_category",
    "daily_collection_health",
    "daily_category_report",
}

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    d = tables_dir(scale)
    df = getattr(jobs, name)(spark, d)
    assert_same(df, duck(d), SQL[name], ordered=name in ORDERED)
