"""Filters on payload columns do not copy the parsing of the payload."""

from __future__ import annotations

import pytest

from wordlake.plans import notifications


def parse_calls(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


@pytest.mark.parametrize(
    "job",
    [
        notifications.finalize_events_for_bucket, notifications.latest_event_per_object, notifications.events_without_object,
        notifications.trigger_dispatch, notifications.job_arguments_from_events, notifications.notification_coverage_per_bucket,
    ],
)
def test_payloads_are_parsed_once(spark, sf0001, job):
    assert 0 < parse_calls(job(spark, sf0001)) <= parse_calls(notifications.decode_notifications(spark, sf0001))
