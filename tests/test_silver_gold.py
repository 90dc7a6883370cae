"""Silver enrichment and gold scoring against the reference SQL."""

import pytest

from crowdlens.plans import gold, silver
from tests.helpers import assert_same, data_dir, duck, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silver_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same(silver.silver_frame(spark, d), duck(d), silver.SILVER_CONTEXT_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gold_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same(gold.gold_frame(spark, d), duck(d), gold.GOLD_RISK_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(gold.distinct_gold_rows, gold.DISTINCT_GOLD_ROWS_SQL),
                                     (gold.reweighted_risk_levels, gold.REWEIGHTED_RISK_LEVELS_SQL)],
                         ids=["distinct", "reweighted"])
def test_gold_variants_match_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_distinct_rows_are_each_row_once(spark):
    d = data_dir("odd")
    rows, distinct = spark_rows(gold.gold_frame(spark, d))[1], spark_rows(gold.distinct_gold_rows(spark, d))[1]
    assert len(distinct) == len(set(rows)) < len(rows) and set(distinct) == set(rows)


def test_match_context_matches_sql(spark):
    d = data_dir("odd")
    assert_same(silver.match_context(spark, d), duck(d), silver.MATCH_CONTEXT_SQL)
