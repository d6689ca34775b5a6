"""Plan checks: no cartesian products, no Python outside the copy and provider jobs, pushdown reaches scans."""

import contextlib
import io

import pytest

from docketflow.plans import jobs

PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInArrow", "MapInPandas", "PythonUDF"]
CHECKED = [
    "daily_summary_job", "health_report_job", "work_queue_job", "abandoned_report_job", "lane_backlog_job",
    "constraint_violations_job", "archive_links_job", "senate_discovery_job", "house_discovery_job",
    "status_transition_job", "lifecycle_replay_job", "run_log_job", "run_finalize_job", "transfer_failure_rate_job",
    "transcript_coverage_job", "failure_breakdown_job", "source_preflight_job", "transcribe_routing_job",
    "run_error_logs_job", "top_error_messages_job", "listing_page_failures_job", "video_slugs_job",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_is_jvm_only_and_has_no_cartesian(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    for node in PYTHON_NODES:
        assert node not in text, node


def test_time_filter_reaches_the_scan(spark, data_root):
    text = plan_text(jobs.daily_summary_job(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThan(start_time," in text


def test_projection_is_pruned(spark, data_root):
    text = plan_text(jobs.lane_status_counts_job(spark, f"{data_root}/sf0.01"))
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "title" not in read and "last_error" not in read


def test_top_k_is_cut_before_the_shuffle(spark, data_root):
    text = plan_text(jobs.work_queue_job(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in text
