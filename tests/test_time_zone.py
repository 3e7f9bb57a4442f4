"""Day and time-of-day results do not depend on the session time zone."""

import pytest

from compare import assert_same
from tidemark.plans import aggregates, joins, records


@pytest.mark.parametrize(
    "fn,sql",
    [
        (records.click_file_sink, records.CLICK_FILE_SINK_SQL),
        (aggregates.user_daily_activity, aggregates.USER_DAILY_ACTIVITY_SQL),
        (joins.rule_match_counts_by_day, joins.RULE_MATCH_COUNTS_BY_DAY_SQL),
    ],
    ids=["click_file_sink", "user_daily_activity", "rule_match_counts_by_day"],
)
def test_results_ignore_session_time_zone(spark, sf001, fn, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = fn(spark, sf001)
        assert_same(df, sql, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
