"""Every query with reference SQL returns the same rows as that SQL on DuckDB."""

import pytest

from conftest import assert_same_rows, rows_of_duckdb, rows_of_spark, sf_dir
from lendscope import jobs
from lendscope.oracles import available, reference_sql

REPORTS = {
    "portfolio_kpis", "ltv_tier_report", "vintage_trend", "stress_flag_report",
    "facility_rankings", "ltv_decile_report", "income_purpose_matrix", "rating_pricing_report",
    "regional_concentration", "management_report", "top_defaulted_exposures", "ifrs9_staging",
    "ecl_provision_report",
}
OTHERS = sorted(set(available()) - REPORTS)


@pytest.mark.parametrize("name", OTHERS)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, sf):
    base = sf_dir(sf)
    df = getattr(jobs, name)(spark, base)
    cols, expected = rows_of_duckdb(reference_sql(name), base)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)
