"""Sample and edge-case documents, and reference implementations of shared operator logic."""

import re
from collections import Counter
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from jobtide.llm import equivalent_sql
from tests.support import sample_dir

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  ÀB  İx\u00a0y\u2003 z\u0085 \x1c it's 'tis  we'LL \n\n\nend  ",
    "12 34 !!! ...",
    "e\u0301 a\u0301b 𠀀𠀁 🦜 中文 ΟΔΟΣ. \x00 x",
    "before <|endoftext|> after<|startoftext|>",
    "same line\nsame line\nother\n\nsame line\r\n",
    "ab" * 400,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "count score fingerprint component component_id start length ids offset row word piece lot "
    "member digest host path rule verdict links node first _salt shard phrase words doc term "
    "position window vector norm cell tag rank"
).split()


@cache
def sample_rows(table="documents", scale="sf0.001"):
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def run_sql(name, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(equivalent_sql(name)).to_arrow_table()


def make_long_text(length):
    sample_text = "\n".join(row["text"] for row in sample_rows())
    return (sample_text * (length // len(sample_text) + 1))[:length]


def make_document_rows(texts, start_id=0):
    return [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, start_id)
    ]


def make_edge_case_rows(long_text_length=200_000):
    """Build rows with edge-case and long texts, extreme and null IDs, and duplicate rows and IDs."""
    return [
        *make_document_rows(
            [*EDGE_CASE_TEXTS, make_long_text(long_text_length)], 10_000
        ),
        {"doc_id": -(2**63), "text": "the lowest id of them all"},
        {"doc_id": 2**63 - 1, "text": "and here comes the highest id"},
        {"doc_id": None, "text": "a row without any id at all"},
        *[{"doc_id": 20_000, "text": "this row comes twice in the table"}] * 2,
        {"doc_id": 20_000, "text": "while another text shares its id"},
    ]


def with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def documents(spark, rows):
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    ).coalesce(3)


def write_documents(folder, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())


def count_paragraphs(text):
    lines = (line.strip() for line in (text or "").encode().split(b"\n"))
    matches_by_line = (
        re.findall(rb"(?s)(.{200,}?[.!?]) |(.+)", line) for line in lines
    )
    return Counter(
        chunk or remainder
        for matches in matches_by_line
        for chunk, remainder in matches
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
