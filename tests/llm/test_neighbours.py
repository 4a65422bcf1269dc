import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from jobtide.llm.neighbours import with_next_text
from tests.llm.corpus import make_edge_case_rows, documents, make_document_rows
from tests.support import collect_tuples


@pytest.mark.parametrize("count", [0, 1, 100])
def test_pairs_each_row_with_next_text(spark, count):
    rows = [row for row in make_edge_case_rows() if row["doc_id"] != -(2**63)][:count]
    ordered = sorted(
        (row["doc_id"] is not None, row["doc_id"], row["text"] or "") for row in rows
    )
    expected = [
        (*row[1:], next_row[2])
        for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    actual = collect_tuples(with_next_text(documents(spark, rows)))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_partitions_are_balanced_by_bytes_when_long_texts_have_adjacent_ids(spark):
    texts = ["long " * 2_000] * 300 + ["short"] * 3_000
    paired_df = with_next_text(
        documents(spark, make_document_rows(texts)), task_bytes=200_000
    )
    partition_sizes = collect_tuples(
        paired_df.groupBy(spark_partition_id()).agg(F.sum(length("text")))
    )
    assert (
        len(partition_sizes) >= 15
        and max(size for _, size in partition_sizes) < 500_000
    )
