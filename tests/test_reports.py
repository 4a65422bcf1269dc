"""Test the market report, frequent skill sets and the error bounds of approximate aggregates."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from jobtide.errors import RejectedInputError
from jobtide.operators import demand as demand_operators
from jobtide.plans import demand, market, quality
from tests.model.values import group_by
from tests.support import (
    assert_same_rows,
    job_name,
    read_tables,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize("job", [demand.frequent_skill_sets], ids=job_name)
def test_frequent_skill_sets_match_levelwise_search(job, data_dir, result):
    ads = [ad for ad in read_tables(data_dir)["job_ads"] if ad["active_status"]]
    skill_lists = [sorted(set(ad["skills"]) - {None}) for ad in ads]
    candidates = [list(combinations(skills, 2)) for skills in skill_lists]
    expected = []
    while any(candidates):
        counts = Counter(subset for subsets in candidates for subset in subsets)
        frequent = {s: n for s, n in counts.items() if n >= 5 and 200 * n >= len(ads)}
        expected += [
            (subset, len(subset), n, n / len(ads)) for subset, n in frequent.items()
        ]
        candidates = [
            [
                (*s, skill)
                for s in subsets
                if s in frequent
                for skill in skills
                if skill > s[-1]
            ]
            for subsets, skills in zip(candidates, skill_lists, strict=True)
        ]
    assert_same_rows(collect_tuples(result), expected)


@pytest.mark.parametrize("job", [demand.approx_distinct_employers], ids=job_name)
def test_employer_estimates_are_within_five_percent(job, data_dir, result):
    groups = defaultdict(list)
    for ad in read_tables(data_dir)["job_ads"]:
        groups["month", ad["role_family"], f"{ad['publication_date']:%Y-%m}"].append(
            ad["employer"]
        )
        groups["family", ad["role_family"], "(all)"].append(ad["employer"])
        groups["total", "(all)", "(all)"].append(ad["employer"])
    rows = collect_tuples(result)
    assert_same_rows(
        [row[:4] for row in rows], [(*key, len(ads)) for key, ads in groups.items()]
    )
    for row in rows:
        assert row[4] == pytest.approx(len(set(groups[row[:3]])), rel=0.05, abs=2)


@pytest.mark.parametrize("job", [quality.approx_ingest_lag], ids=job_name)
def test_lag_percentile_rank_error_is_within_half_a_percent(job, data_dir, result):
    daily_events = group_by(
        read_tables(data_dir)["feed_events"], lambda event: event["ingested_at"].date()
    )
    assert result.num_rows == len(daily_events)
    for date, event_count, untimed_count, *estimates, max_lag in collect_tuples(result):
        timestamped = [
            event for event in daily_events[date] if event["source_updated_at"]
        ]
        lags = sorted(
            (e["ingested_at"] - e["source_updated_at"]).total_seconds()
            for e in timestamped
        )
        assert (event_count, untimed_count) == (
            len(daily_events[date]),
            len(daily_events[date]) - len(lags),
        )
        assert max_lag == max(lags, default=None)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            rank_errors = [
                abs(rank - quantile * len(lags))
                for rank, lag in enumerate(lags, 1)
                if lag == estimate
            ]
            assert (
                min(rank_errors) <= 0.005 * len(lags) + 1 if lags else estimate is None
            )


def test_employer_estimates_are_accurate_at_high_cardinality(spark):
    ads_df = spark.range(300_000).selectExpr(
        "string(id % 3) AS role_family",
        "DATE '2026-01-01' AS publication_date",
        "string(id % 100000) AS employer",
    )
    estimates_df = demand_operators.approx_distinct_employers(ads_df).select(
        "approx_employers"
    )
    assert [count for (count,) in collect_tuples(estimates_df)] == pytest.approx(
        [100_000] * 7, rel=0.05
    )


def test_report_rejects_duplicate_keys_and_null_required_fields(
    spark, data_dirs, tmp_path
):
    ad = read_tables(data_dirs["awkward"])["job_ads"][0]
    data_dir = write_tables(
        tmp_path, job_ads=[ad | {"city": None}, ad | {"title": None}]
    )
    with pytest.raises(RejectedInputError) as exc_info:
        market.market_analysis_report(spark, data_dir)
    assert exc_info.value.counts == {
        "job_ads.duplicate_key": 2,
        "job_ads.null_required": 1,
    }
