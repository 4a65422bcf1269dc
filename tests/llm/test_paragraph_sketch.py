import random
from collections import Counter

import pyarrow as pa
import pytest

from jobtide.llm import jobs
from jobtide.llm import paragraph_sketch as sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_long_text,
    count_paragraphs,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts

VERSIONS_SCHEMA = pa.schema({"old": pa.string(), "new": pa.string()})


def make_versions_df(spark, pairs):
    rows = [{"old": old, "new": new} for old, new in pairs]
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(rows, VERSIONS_SCHEMA)
    ).coalesce(2)


def test_sketch_decoding_recovers_exactly_the_changed_paragraphs(spark):
    rng = random.Random(0)
    texts = [row["text"] for row in sample_rows()]
    pairs = [
        *((old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS),
        *zip(texts, texts[1:]),
        *(
            (text, "\n".join(rng.choices(text.split("\n"), k=6)) + "\nnew")
            for text in texts
        ),
        (make_long_text(2_500_000), make_long_text(2_000_000) + "\nend"),
    ]
    comparison_df = make_versions_df(spark, pairs).select(
        "old",
        "new",
        sketch.paragraph_digests("old").alias("before"),
        sketch.paragraph_digests("new").alias("after"),
        sketch.fingerprint("new").alias("print"),
        sketch.compare_versions("old", "new").alias("changes"),
    )
    rows = collect_dicts(comparison_df)
    for row in rows:
        changes = row["changes"]
        before = Counter(row["before"])
        after = Counter(row["after"])
        old, new = count_paragraphs(row["old"]), count_paragraphs(row["new"])
        assert changes["removed"] == sorted(before - after)
        assert changes["added"] == sorted(after - before)
        assert len(changes["added"]) == (new - old).total()
        assert changes["likeness"] == (
            (old & new).total() / (old | new).total() if old | new else 1
        )
        assert changes["new_fingerprint"] == row["print"]
        assert (changes["old_fingerprint"] == row["print"]) == (old == new)
    cell_counts = {row["changes"]["cells"] for row in rows}
    assert (
        len(rows) == len(pairs)
        and min(cell_counts) == sketch.CELLS
        and max(cell_counts) > 1_000
    )


def test_stored_fingerprints_recover_small_diffs_in_long_texts(spark):
    lines = [f"line {i}" for i in range(5_000)]
    pairs = [
        ("\n".join(lines), "\n".join(new))
        for new in (lines[1:] + ["more"], lines[200:])
    ]
    fingerprints_df = make_versions_df(spark, pairs).select(
        *(sketch.fingerprint(c).alias(c) for c in ("old", "new"))
    )
    fingerprints_df = fingerprints_df.union(
        spark.createDataFrame([(None, None)], "old string, new string")
    )
    small_diff, large_diff, null_input_diff = collect_dicts(
        fingerprints_df.select(sketch.compare_fingerprints("old", "new").alias("c"))
    )
    assert small_diff["c"]["likeness"] == 4_999 / 5_001
    assert len(small_diff["c"]["removed"]) == len(small_diff["c"]["added"]) == 1
    assert large_diff["c"] is None
    assert null_input_diff["c"] == {"likeness": 1.0, "removed": [], "added": []}


def test_edit_similarity_is_reproducible_from_decodable_fingerprints(spark):
    def compute_jaccard(old, new):
        old = count_paragraphs(old)
        new = count_paragraphs(new)
        return (old & new).total() / (old | new).total() if old | new else 1

    single_line_text = make_long_text(20_000).replace("\n", " ")
    texts = [
        single_line_text,
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in sample_rows()),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "edited": text and text[: len(text) * 3 // 4]}
        | {"next_text": texts[doc_id - 1]}
        for doc_id, text in enumerate(texts)
    ]
    similarity_df = jobs.compute_edit_similarity(
        with_conflicting_columns(spark, pa.Table.from_pylist(rows)).coalesce(2)
    )
    comparison_cols = {
        "peeled": sketch.compare_fingerprints(
            "peeled_fingerprint", "peeled_edited_fingerprint"
        ),
        "mixed": sketch.compare_fingerprints(
            "fingerprint", "peeled_edited_fingerprint"
        ),
    }
    actual = sorted(
        collect_dicts(similarity_df.withColumns(comparison_cols)),
        key=lambda row: row["doc_id"],
    )
    for row, input_row in zip(actual, rows, strict=True):
        assert row["near_edited"] == compute_jaccard(
            input_row["text"], input_row["edited"]
        )
        assert row["near_next"] == compute_jaccard(
            input_row["text"], input_row["next_text"]
        )
        assert row["peeled"]["likeness"] == row["near_edited"]
        assert (row["mixed"] is None) == (row["cells"] > sketch.CELLS)
    assert actual[0]["near_edited"] > 0.6 and actual[0]["cells"] > sketch.CELLS


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(
            make_versions_df(spark, []).select(sketch.compare_versions("old", "new"))
        )
        == []
    )


def test_cell_count_must_be_a_multiple_of_three():
    with pytest.raises(ValueError, match="multiple of 3"):
        sketch.fingerprint("text", cells=10)
