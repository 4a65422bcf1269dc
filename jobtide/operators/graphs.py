"""Chain resolution and connected components in a logarithmic number of iterations."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobtide.functions.expressions import aliased_columns
from jobtide.operators.joins import salted_join
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize


def resolve_page_chains(validated_pages: DataFrame) -> DataFrame:
    """Follow next links from every accepted page to the end of the feed, a gap or a cycle.

    Uses pointer jumping: each page tracks the last page reached, and every iteration appends the
    whole chain of the next page. If no chain resolves in an iteration, only cycles remain.
    """
    pages = (
        validated_pages.where("outcome = 'accepted'")
        .groupBy("feed_name", *aliased_columns(page_url="resolved_url"))
        .agg(
            *aliased_columns(
                link="max_by(next_url, page_seq)", first_fetch="min(page_seq)"
            )
        )
    )
    # Pages are mostly fetched in link order, so most links can be resolved within a partition.
    chains = materialize(
        pages.repartitionByRange("feed_name", "first_fetch")
        .sortWithinPartitions("feed_name", "first_fetch")
        .mapInPandas(
            _walk_within_batches,
            "feed_name string, page_url string, end_url string, hops long, link string",
        )
        .select("*", *aliased_columns(ending="IF(link IS NULL, 'feed_end', NULL)"))
    )
    resolved = [chains.where("ending IS NOT NULL")]
    pending = chains.where("ending IS NULL")
    while True:
        extended = materialize(
            _extend_walks(pending, reduce(DataFrame.union, resolved, pending))
        )
        resolved.append(extended.where("ending IS NOT NULL"))
        pending = extended.where("ending IS NULL")
        chain_count, resolved_count = extended.selectExpr(
            "count(*)", "count(ending)"
        ).first()
        if resolved_count in (0, chain_count):
            break
    return reduce(DataFrame.union, resolved, pending).selectExpr(
        "feed_name",
        "page_url",
        "coalesce(ending, 'loop') AS ending",
        "nvl2(ending, end_url, NULL) AS end_url",
        "nvl2(ending, hops, NULL) AS hops",
    )


def _walk_within_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        index = pd.MultiIndex.from_frame(pages[["feed_name", "page_url"]])
        next_idx = index.get_indexer(
            pd.MultiIndex.from_frame(pages[["feed_name", "link"]])
        )
        is_local = (next_idx >= 0) & pages["link"].notna().to_numpy()
        end_idx = np.where(is_local, next_idx, np.arange(len(pages)))
        hops = is_local.astype("int64")
        for _ in range(len(pages).bit_length()):
            hops = hops + hops[end_idx]
            end_idx = end_idx[end_idx]
        yield pages[["feed_name", "page_url"]].assign(
            end_url=pages["page_url"].to_numpy()[end_idx],
            hops=hops,
            link=pages["link"].to_numpy()[end_idx],
        )


def _extend_walks(pending: DataFrame, all_chains: DataFrame) -> DataFrame:
    successors = all_chains.selectExpr(
        "feed_name", "struct(end_url, hops, link, ending) AS onward", "page_url AS link"
    )
    return salted_join(pending, successors, ["feed_name", "link"]).selectExpr(
        "feed_name",
        "page_url",
        "coalesce(onward.end_url, end_url) AS end_url",
        "hops + coalesce(onward.hops + 1, 0) AS hops",
        "onward.link",
        "IF(onward IS NULL, 'gap', onward.ending) AS ending",
    )


def connected_components(edges: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by a member.

    Implements randomised contraction (Bögeholz, Brand and Todor, 2020) with the DataFrame API only.
    Each iteration merges nodes into nearby representatives, chosen by a reseeded hash. A star
    contracts in one iteration and any other graph shrinks by a constant factor on average. Each
    iteration is materialized in ``scratch``, which the result reads from. Self-loops and edges
    with a null endpoint are ignored.
    """
    edges = materialize(_normalise_edges(edges), scratch)
    contractions = []
    while not edges.isEmpty():
        leaders = materialize(_leaders(edges, len(contractions), scratch), scratch)
        contractions.append(leaders)
        half_merged = salted_join(edges, leaders.toDF("a", "of_a"), "a").select(
            "b", "of_a"
        )
        merged = salted_join(
            materialize(half_merged, scratch), leaders.toDF("b", "of_b"), "b"
        )
        edges = materialize(_normalise_edges(merged.select("of_a", "of_b")), scratch)

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for leaders in reversed(contractions):
        joined = salted_join(leaders, components.toDF("component", "root"), "component")
        components = joined.selectExpr("node", "coalesce(root, component) AS component")
    return components


def _normalise_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").where("a != b")
    return valid_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _leaders(edges: DataFrame, seed: int, scratch: Folder | None) -> DataFrame:
    """Map each node to its lowest-hash neighbour, or to that neighbour's if it hashes lower."""
    min_neighbours = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, near)")
        .groupBy("node")
        .agg(expr(f"min_by(near, xxhash64({seed}, near)) AS near")),
        scratch,
    )
    return salted_join(
        min_neighbours, min_neighbours.toDF("near", "far"), "near"
    ).selectExpr(
        "node",
        f"IF(xxhash64({seed}, far) < xxhash64({seed}, near), far, near) AS component",
    )
