import random
from collections import defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from jobtide.llm.tiles import iter_row_pairs, assign_tiles, map_tiles
from jobtide.operators.graphs import connected_components
from jobtide.sources.scratch import scratch_folder
from tests.llm.corpus import find_connected_components
from tests.support import LARGE_DATA_SETTINGS, make_isolated_session, collect_tuples


def test_connected_components_match_reference(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(150)),
        *((1_000, leaf) for leaf in range(1_001, 1_700)),
        *(
            (rng.randrange(5_000, 5_300), rng.randrange(5_300, 5_600))
            for _ in range(300)
        ),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (9, 9), (None, 3)], "x long, y long"
    )
    with scratch_folder(spark, "test") as scratch_dir:
        labelled = collect_tuples(connected_components(edges_df, scratch_dir))
    actual = defaultdict(set)
    for node, component in labelled:
        actual[component].add(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(labelled) == len(expected)
    assert all(members == expected[component] for component, members in actual.items())


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_skewed_bucket_yields_each_pair_once_with_bounded_tile_size(spark, settings):
    session = make_isolated_session(
        spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    entries_df = session.range(120).selectExpr(
        "IF(id < 90, -1, id DIV 3) AS bucket", "id AS member"
    )

    def list_pairs(batch):
        members = batch["member"].to_numpy()
        pairs = [
            sorted(pair)
            for a, b in iter_row_pairs(batch)
            for pair in zip(members[a], members[b])
        ]
        return pa.record_batch({"pair": pa.array(pairs, pa.list_(pa.int64()))})

    with scratch_folder(session, "test") as scratch_dir:
        tiles_df = assign_tiles(entries_df, scratch_dir, block_rows=10)
        max_tile_size = max(
            size for _, size in collect_tuples(tiles_df.groupBy("tile").count())
        )
        actual_pairs = [
            tuple(pair)
            for (pair,) in collect_tuples(
                map_tiles(tiles_df, list_pairs, "pair array<long>")
            )
        ]
    assert max_tile_size < 40
    assert sorted(actual_pairs) == [
        (a, b) for a, b in combinations(range(120), 2) if b < 90 or a // 3 == b // 3
    ]
