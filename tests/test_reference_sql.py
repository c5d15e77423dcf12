"""Each query equals its reference SQL on the smallest tables and on the odd tables."""

import os

import pytest

from tablelab.plans import profiles, quotes, readings, retail, scored, specimens, streams, tumour
from tests.compare import assert_same, duckdb_over

CASES = [
    (retail.column_variances, retail.VARIANCES_SQL),
    (retail.column_null_counts, retail.NULL_COUNTS_SQL),
    (retail.category_frequencies, retail.VALUE_FREQUENCIES_SQL),
    (retail.numeric_correlations, retail.PAIR_CORRELATIONS_SQL),
    (retail.outlet_size_values, retail.DISTINCT_VALUES_SQL),
    (retail.item_type_counts, retail.SORTED_COUNTS_SQL),
    (retail.sales_projection, retail.PROJECT_SQL),
    (retail.rows_missing_weight, retail.FILTER_NULL_SQL),
    (retail.complete_rows, retail.COMPLETE_ROWS_SQL),
    (retail.table_shape, retail.SHAPE_SQL),
    (retail.missing_value_audit, retail.NULL_AUDIT_SQL),
    (retail.numeric_summary, retail.SUMMARY_STATS_SQL),
    (retail.exact_distinct, retail.DISTINCT_COUNTS_SQL),
    (retail.weight_mean_fill, retail.IMPUTE_MEAN_SQL),
    (retail.outlet_size_fill, retail.IMPUTE_LOOKUP_SQL),
    (retail.category_indices, retail.INDEX_CATEGORIES_SQL),
    (retail.category_one_hot, retail.ONE_HOT_SQL),
    (retail.assembled_features, retail.ASSEMBLE_FEATURES_SQL),
    (retail.scaled_slice, retail.SLICE_AND_SCALE_SQL),
    (scored.confusion, scored.CONFUSION_SQL),
    (scored.binary_cells, scored.BINARY_METRICS_SQL),
    (scored.roc_area, scored.AREA_UNDER_ROC_SQL),
    (scored.pr_area, scored.AREA_UNDER_PR_SQL),
    (scored.roc_points, scored.ROC_CURVE_SQL),
    (scored.f1_per_threshold, scored.F_MEASURE_SQL),
    (scored.best_f1_threshold, scored.BEST_THRESHOLD_SQL),
    (scored.class_metrics, scored.PER_CLASS_METRICS_SQL),
    (scored.multiclass_summary, scored.MULTICLASS_METRICS_SQL),
    (scored.misclassified_binary_rows, scored.FILTER_COMPARE_SQL),
    (scored.evaluation_report, scored.RUN_EVALUATION_REPORT_SQL),
    (scored.csv_round_trip, scored.CSV_SINK_SQL),
    (streams.hourly_confusion, scored.HOURLY_CONFUSION_SQL),
    (quotes.rows_per_ticker, quotes.GROUP_COUNT_SQL),
    (quotes.parsed_dates, quotes.PARSE_DATES_SQL),
    (quotes.parsed_closes, quotes.PARSE_CURRENCY_SQL),
    (quotes.date_parts, quotes.DATE_PARTS_SQL),
    (quotes.closing_prices, quotes.PRICE_SERIES_SQL),
    (quotes.series_job, quotes.QUOTE_SERIES_SQL),
    (quotes.curated_quotes, quotes.CURATED_QUOTES_SQL),
    (streams.quote_ingest, quotes.CURATED_QUOTES_SQL),
    (quotes.ticker_domain, quotes.CATEGORY_DOMAIN_SQL),
    (quotes.calendar, quotes.CALENDAR_GRID_SQL),
    (quotes.ticker_rows, quotes.SQL_VIEW_SQL),
    (profiles.active_age_histogram, profiles.BUCKET_HISTOGRAM_SQL),
    (profiles.eye_colour_counts, profiles.FILTERED_CATEGORY_COUNT_SQL),
    (profiles.age_buckets, profiles.BUCKETIZE_SQL),
    (profiles.cleaned_about, profiles.CLEAN_TEXT_SQL),
    (profiles.age_histogram_job, profiles.AGE_HISTOGRAM_JOB_SQL),
    (streams.profile_histogram, profiles.PROFILE_HISTOGRAM_STREAM_SQL),
    (profiles.sql_lookups, profiles.SQL_FUNCTIONS_SQL),
    (specimens.species_codes, specimens.ENCODE_DICTIONARY_SQL),
    (specimens.scatter, specimens.SCATTER_SERIES_SQL),
    (specimens.ranges, specimens.AXIS_RANGES_SQL),
    (specimens.encoding_job, specimens.SPECIMEN_ENCODING_SQL),
    (tumour.parsed, tumour.PARSE_RECORDS_SQL),
    (tumour.labelled, tumour.BINARIZE_LABEL_SQL),
    (tumour.class_index, tumour.INDEX_LABEL_SQL),
    (readings.panels, readings.PAIRED_PANELS_SQL),
    (readings.trends, readings.TREND_LINES_SQL),
    (readings.profile, readings.PROFILE_TABLE_SQL),
    (scored.score_thresholds, scored.SCORE_THRESHOLDS_SQL),
    (tumour.quarantine, tumour.QUARANTINE_SQL),
    (retail.extract_drift_job, retail.EXTRACT_DRIFT_SQL),
    (retail.item_catalogue_job, retail.ITEM_CATALOGUE_SQL),
    (specimens.zoom_chart_job, specimens.ZOOM_CHART_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.rsplit('.', 1)[1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables not present")
    assert_same(query(spark, path), duckdb_over(path), sql)
