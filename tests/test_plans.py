"""Physical plans: no Python evaluation, one scan per profile, filters pushed to the scan."""

import pytest

from tablelab.plans import profiles, quotes, retail, scored


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    retail.missing_value_audit, retail.category_frequencies, retail.numeric_correlations, scored.binary_cells,
    retail.column_null_counts, retail.column_variances,
])
def test_single_scan_and_no_python(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    assert text.count("FileScan") == 1
    assert "Python" not in text


@pytest.mark.parametrize("query", [
    profiles.active_age_histogram, quotes.closing_prices, scored.roc_area, retail.numeric_summary,
    profiles.cleaned_about, quotes.calendar,
])
def test_no_python_evaluation(spark, small_dir, query):
    assert "Python" not in plan_text(query(spark, small_dir))


def test_bound_ticker_is_pushed_to_scan(spark, small_dir):
    text = plan_text(quotes.ticker_rows(spark, small_dir, "CUOFE"))
    assert "PushedFilters" in text and "EqualTo(stock,CUOFE)" in text


def test_projection_prunes_columns(spark, small_dir):
    text = plan_text(retail.rows_missing_weight(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "Item_MRP" not in scan and "IsNull(Item_Weight)" in scan
