"""Test table store commits, upserts and scratch folders."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pyarrow as pa
import pytest

from jobtide.errors import ConcurrentCommitError, JobtideError
from jobtide.session import BROADCAST_BYTES
from jobtide.sources.files import Folder
from jobtide.sources.scratch import materialize, scratch_folder
from jobtide.sources.store import TableStore, without_payload
from jobtide.sources.tables import FEED_EVENTS
from tests.support import get_broadcast_keys, make_isolated_session, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def make_key_value_df(spark, **values):
    return spark.createDataFrame(
        pa.table({"key": list(values), "value": list(values.values())})
    )


def test_transaction_commits_writes_atomically(spark, store):
    with store.transaction() as txn:
        txn.append("first", make_key_value_df(spark, a=1))
        txn.replace("second", txn.read("first"))
        txn.position["done"] = 7
        assert store.snapshot().table_names == []
    assert store.snapshot().table_names == ["first", "second"]
    assert store.snapshot().position == {"done": 7}


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with store.transaction() as txn:
        txn.append("rows", make_key_value_df(spark, a=1))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append("rows", make_key_value_df(spark, b=2))
        raise ZeroDivisionError
    assert collect_tuples(store.read("rows")) == [("a", 1)]


def test_second_concurrent_commit_is_rejected(store):
    with pytest.raises(ConcurrentCommitError), store.transaction():
        with store.transaction() as txn:
            txn.position["winner"] = 1
    assert store.snapshot().position == {"winner": 1}


def test_exactly_one_concurrent_writer_publishes(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a folder"))
    texts = list("abcdefgh")
    with ThreadPoolExecutor(len(texts)) as pool:
        for name in map(str, range(10)):
            published = list(pool.map(partial(folder.publish_text, name), texts))
            assert (
                sum(published) == 1
                and folder.read_text(name) == texts[published.index(True)]
            )


def test_snapshot_reads_latest_commit(store):
    for version in range(20):
        assert store.snapshot().version == version
        with store.transaction():
            pass


def test_upserts_update_and_delete_keys_with_bounded_folder_count(spark, store):
    rng, expected = random.Random(0), {f"k{index}": -1 for index in range(300)}
    with store.transaction() as txn:
        txn.upsert("rows", make_key_value_df(spark, **expected), ["key"])
    for batch in range(7):
        updates, deletes = (
            {f"k{rng.randrange(20)}": batch for _ in range(3)} for _ in "12"
        )
        with store.transaction() as txn:
            written_df = txn.upsert(
                "rows",
                make_key_value_df(spark, **updates),
                ["key"],
                make_key_value_df(spark, **deletes),
            )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | updates
        assert dict(collect_tuples(written_df)) == updates
        assert sorted(collect_tuples(store.read("rows"))) == sorted(expected.items())
        assert len({Path(file).parent for file in store.read("rows").inputFiles()}) <= 2


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    with store.transaction() as txn:
        txn.append("rows", make_key_value_df(spark, a=1))
    copied_store = TableStore(spark, str(copytree(store.root, tmp_path / "copy")))
    assert all("/copy/" in path for path in copied_store.read("rows").inputFiles())


def test_missing_data_folder_raises_without_committing(store, tmp_path):
    with pytest.raises(JobtideError, match="feed_events"):
        store.starting_from(str(tmp_path / "mistyped"), FEED_EVENTS)
    assert store.snapshot().version == 0


def test_scratch_cleanup_removes_only_its_checkpoint_subfolder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_folder(spark, "test") as scratch:
        assert collect_tuples(materialize(make_key_value_df(spark, a=1), scratch)) == [
            ("a", 1)
        ]
        assert Path(scratch.path).parent == checkpoint_dir
    assert checkpoint_dir.exists() and not Path(scratch.path).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobtideError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


@pytest.mark.parametrize(
    "changed, is_broadcast, folders", [(5, True, 2), (100, False, 2), (500, False, 1)]
)
def test_small_upserts_are_broadcast_and_large_ones_compacted(
    spark, changed, is_broadcast, folders
):
    session = make_isolated_session(spark, {BROADCAST_BYTES: 20_000})
    with TableStore(session).transaction() as txn:
        txn.replace("rows", session.range(1_000).selectExpr("id", "'old' AS payload"))
        updates_df = session.range(1, changed).selectExpr("id", "'new' AS payload")
        txn.upsert("rows", updates_df, ["id"], removed=session.range(1))
        assert get_broadcast_keys(txn.read("rows")) == {"id"}
        assert (
            bool(get_broadcast_keys(txn.read("rows", without_payload))) == is_broadcast
        )
        txn.settle("rows")
    result_df = txn.read("rows")
    assert len({Path(file).parent for file in result_df.inputFiles()}) == folders
    assert sorted(collect_tuples(result_df)) == [
        (n, "new" if n < changed else "old") for n in range(1, 1_000)
    ]
