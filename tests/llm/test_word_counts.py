from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from jobtide.llm.word_counts import aggregate_word_counts
from tests.support import collect_tuples

TEXTS = [
    "",
    " ",
    "é 😀 \0 é",
    *(f"common w{number % 40} only{number}" for number in range(200)),
]


@pytest.mark.parametrize(
    ("texts", "buckets"), [(TEXTS, 1), (TEXTS, 5), ([" "], 2), ([], 1)]
)
def test_totals_match_counter_for_any_bucket_count(spark, texts, buckets):
    def count_words(batch):
        counts = Counter(" ".join(batch.to_pylist()).split())
        return pa.array(list(counts), pa.string()), np.outer(
            list(counts.values()), [1, 10**7]
        )

    def to_record_batch(words, totals):
        return pa.record_batch([words, *totals.T], ["word", "uses", "scaled"])

    texts_df = spark.createDataFrame(
        pa.table({"text": pa.array(texts * 3, pa.string())})
    )
    schema = "word string, uses long, scaled long"
    totals_df = aggregate_word_counts(
        texts_df.repartition(3), buckets, count_words, to_record_batch, schema
    )
    expected = Counter(" ".join(texts * 3).split())
    assert sorted(collect_tuples(totals_df)) == sorted(
        (word, n, n * 10**7) for word, n in expected.items()
    )
