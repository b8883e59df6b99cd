"""Test that the custom data sources work from any thread, e.g. when a caller runs jobs concurrently."""

from heliovane.sources.objects import ObjectTree
from heliovane.sources.record_store import RecordStore
from tests.support import collect_column, run_together


def run_in_thread(func):
    return run_together(func, [()])[()].result()


def test_record_store_append_commits_from_worker_thread(spark, tmp_path):
    store = RecordStore(str(tmp_path))
    run_in_thread(lambda: store.append(spark.range(3, numPartitions=1)))
    assert collect_column(store.read(spark, "id BIGINT"), "id", "id") == [0, 1, 2]


def test_object_tree_lists_files_from_worker_thread(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x")
    files_df = run_in_thread(lambda: ObjectTree(str(tmp_path)).listing(spark))
    assert collect_column(files_df, "object_key", "object_key") == ["a.csv"]
