"""Per-operator jobs against their reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tabprep.plans import listing_jobs as J
from tests.compare import assert_same_rows

CASES = [
    (J.select_columns, J.SELECTED_COLUMNS_SQL),
    (J.drop_columns, J.DROPPED_COLUMNS_SQL),
    (J.nullify_sentinel, J.SENTINEL_NULLED_SQL),
    (J.prepare_stage, J.PREPARED_LISTINGS_SQL),
    (J.drop_missing_rows, J.COMPLETE_LISTINGS_SQL),
    (J.feature_stage, J.FEATURED_LISTINGS_SQL),
    (J.parse_timestamp, J.PARSED_DATES_SQL),
    (J.calendar_parts, J.CALENDAR_PARTS_SQL),
    (J.weekend_flag, J.WEEKEND_FLAGS_SQL),
    (J.days_since, J.LISTING_AGES_SQL),
    (J.date_features, J.DATE_FEATURES_SQL),
    (J.keyword_flags, J.KEYWORD_FLAGS_SQL),
    (J.flags_to_int, J.FLAGS_AS_INT_SQL),
    (J.cast_to_double, J.NUMERIC_AS_DOUBLE_SQL),
    (J.rename_exact, J.ENGLISH_FLAGS_SQL),
    (J.label_encode, J.LABEL_CODES_SQL),
    (J.category_vocabulary, J.CATEGORY_VOCABULARY_SQL),
    (J.apply_saved_vocabulary, J.SAVED_VOCABULARY_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, duck, job, sql):
    assert_same_rows(job(spark, tables), duck, sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_tables, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_duck, sql)
