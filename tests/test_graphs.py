"""Tests for graph operators on long chains that span multiple Spark tasks."""

from jobtide.operators import graphs
from tests.model.values import group_by
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_isolated_session,
    collect_tuples,
)


def test_resolves_out_of_order_page_chains_across_batches(spark):
    session = make_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    )
    last_links = "map('feed_end', NULL, 'gap', 'absent', 'loop', '40')"
    pages = session.range(100).selectExpr(
        "id", f"explode({last_links}) AS (feed_name, last_link)"
    )
    validated_pages = pages.selectExpr(
        "feed_name",
        "'accepted' AS outcome",
        "xxhash64(id, feed_name) AS page_seq",
        "string(id) AS resolved_url",
        "IF(id < 99, string(id + 1), last_link) AS next_url",
    )
    expected = [
        (end, str(n), end, "99", 99 - n)
        for end in ("feed_end", "gap")
        for n in range(100)
    ]
    expected += [("loop", str(n), "loop", None, None) for n in range(100)]
    assert_same_rows(
        collect_tuples(graphs.resolve_page_chains(validated_pages)), expected
    )


def test_long_paths_and_large_star_each_form_one_connected_component(spark):
    path_edges = (
        spark.range(1_000).where("id != 499").selectExpr("string(id)", "string(id + 1)")
    )
    star_edges = spark.range(2_000, 2_500).selectExpr("'3000'", "string(id)")
    components = group_by(
        collect_dicts(graphs.connected_components(path_edges.union(star_edges))),
        "component",
    )
    members = sorted(
        sorted(int(row["node"]) for row in rows) for rows in components.values()
    )
    assert members == [
        [*range(500)],
        [*range(500, 1_001)],
        [*range(2_000, 2_500), 3_000],
    ]
