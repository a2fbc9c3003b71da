"""Queries compared with their DuckDB reference statements on the given tables."""

import pytest

from meteolake.queries import blocks, reference_sql as R, zones
from tests.compare import assert_same, duck


@pytest.mark.parametrize("name,query,sql", [
    ("build_trusted", zones.build_trusted, R.BUILD_TRUSTED_SQL),
    ("daily_means", zones.daily_means, R.DAILY_MEANS_SQL),
    ("build_refined", zones.build_refined, R.BUILD_REFINED_SQL),
])
def test_zone_queries_match_at_larger_scale(spark, sf_mid, name, query, sql):
    assert_same(query(spark, sf_mid), duck(sf_mid), sql)


def test_refined_rows_are_in_day_order(spark, sf_small):
    days = [r["fecha"] for r in zones.build_refined(spark, sf_small).collect()]
    assert days == sorted(days)
