"""Tests for file-backed object trees: prefix listing, byte-range reads and streaming.

All files here, including the truncated ones, are synthetic test data.
"""

from itertools import chain

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, StringEndsWith, StringStartsWith

from heliovane.operators.objects import WEATHER_FEED, empty_files, parse_lines
from heliovane.plans.storage import bucket_inventory, weather_file_load
from heliovane.sources.buckets import Bucket
from heliovane.sources.inputs import Inputs
from heliovane.sources.object_listing import FILES_PER_PAGE, ListingReader
from heliovane.sources.objects import ObjectTree, object_store
from heliovane.sources.tables import Table
from heliovane.streaming.weather import weather_file_stream
from tests.support import assert_same_rows, at, write_inputs, write_objects

HEADER = "station_code,date_time,version,city"
TIMES = "2025-05-01 00:00:00,2025-04-30 08:00:00"
KEY = ("object_key",)


def files(contents, hours=0):
    return [
        {"object_key": key, "modified_time": at(hours), "content": text}
        for key, text in contents.items()
    ]


@pytest.mark.parametrize("split_bytes", [1, 37, 500])
def test_byte_range_reads_preserve_lines_and_line_numbers(spark, tmp_path, split_bytes):
    lines = [
        f"{n},{TIMES},{'风城' * (n % 5 * 9)}" if n % 4 else "cut" * (n % 8)
        for n in range(14)
    ]
    objects = files(
        {
            "weather/unix.csv": "\n".join([HEADER, *lines]),
            "weather/windows.csv": "\r\n".join([f"﻿{HEADER}", *lines, "", ""]),
            "weather/header.csv": HEADER,
            "weather/blank.csv": f"{HEADER}\n\n\r\n",
            "weather/empty.csv": "",
        }
    )
    tree = ObjectTree(write_objects(tmp_path / "tree", objects), split_bytes)
    table = object_store(Inputs(spark, write_inputs(tmp_path, bucket_objects=objects)))
    split_df, unsplit_df = (
        store.pieces(store.listing(spark)) for store in (tree, table)
    )
    assert_same_rows(
        parse_lines(split_df, WEATHER_FEED).toArrow(),
        parse_lines(unsplit_df, WEATHER_FEED).toArrow(),
    )
    assert_same_rows(empty_files(split_df).toArrow(), empty_files(unsplit_df).toArrow())
    assert (
        split_df.filter("object_key = 'weather/unix.csv'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_prefix_listing_prunes_non_matching_directories(spark, tmp_path):
    keys = [
        "power/2025/a.csv",
        "power/2025/deep/b.csv",
        "power/2026.csv",
        "power/1999/c.csv",
        "powerless/d.csv",
    ]
    tree = ObjectTree(write_objects(tmp_path, files(dict.fromkeys(keys))))
    inputs = Inputs(spark, "nowhere", {"bucket_objects": tree})
    # Add symlink loops so that any attempt to list these directories fails.
    for folder in ("power/1999", "powerless"):
        (tmp_path / folder / "loop").symlink_to("loop")
    assert (
        sorted(
            row.object_key
            for row in bucket_inventory(spark, inputs, prefix="power/202").collect()
        )
        == keys[:3]
    )
    with pytest.raises(Exception, match="symbolic links"):
        bucket_inventory(spark, inputs)


def test_listing_is_partitioned_by_subtree_and_paginated(tmp_path):
    flat = [f"flat/{n}" for n in range(FILES_PER_PAGE + 1)]
    nested = [f"nested/{n}/x/y" for n in range(9)]
    write_objects(tmp_path, files(dict.fromkeys([*flat, *nested, "nested/top"])))

    def run_listing(*filters):
        reader = ListingReader(f"file:{tmp_path}", tasks=4)
        unpushed = reader.pushFilters(list(filters))
        partitions = reader.partitions()
        return unpushed, [
            [page["object_key"].to_pylist() for page in reader.read(part)]
            for part in partitions
        ]

    unpushed_filters, (pages,) = run_listing(
        StringStartsWith(KEY, "fl"),
        StringStartsWith(KEY, "flat/"),
        StringEndsWith(KEY, "7"),
    )
    assert unpushed_filters == [StringEndsWith(KEY, "7")] and list(map(len, pages)) == [
        FILES_PER_PAGE,
        1,
    ]
    task_pages = run_listing(StringStartsWith(KEY, "nested"))[1]
    assert (
        len(task_pages) == 4
        and all(task_pages)
        and sorted(chain(*chain(*task_pages))) == [*nested, "nested/top"]
    )
    assert run_listing(EqualTo(KEY, "nested/top"))[1] == [[["nested/top"]]]
    assert all(
        run_listing(StringStartsWith(KEY, prefix))[1] == [[]]
        for prefix in ("absent/x", "flat/../nested/", "nested/top/")
    )


def test_listing_is_consistent_across_file_systems(tmp_path):
    root = write_objects(tmp_path, files({"a/_b": "text", "a/.c/d": "", "e": "x"}))
    local = Bucket(f"file:{root}")
    subtree = Bucket(f"file:{root.lstrip('/')}")
    subtree.store = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    assert (
        sorted(subtree.files("a")) == sorted(local.files("a"))
        and len(list(local.files("a"))) == 2
    )


def test_stream_matches_batch_load_for_special_file_names_and_after_crash(
    spark, tmp_path, monkeypatch
):
    def add_files(hours, *names):
        write_objects(
            tmp_path / "tree",
            files(
                {f"weather/{n}": f"{HEADER}\n{n},{TIMES},c\ncut" for n in names}, hours
            ),
        )

    def run_stream():
        df = weather_file_stream(
            spark, inputs, out_dir=str(tmp_path / "out"), files_per_batch=2
        )
        return sorted(row.station_code for row in df.collect())

    def fail_after_first_batch(table, df, days, batch=None):
        if table.days():
            raise RuntimeError("power cut")
        return original_replace_days(table, df, days, batch)

    (tmp_path / "tree").mkdir()
    inputs = Inputs(
        spark, "nowhere", {"bucket_objects": ObjectTree(f"{tmp_path}/tree")}
    )
    original_replace_days = Table.replace_days
    assert run_stream() == []
    add_files(0, "a.csv", "_b.csv", ".c.csv")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "replace_days", fail_after_first_batch)
        run_stream()
    add_files(-9000, "_old/late [1] %20.csv", "d.csv.tmp")
    expected = sorted(
        row.station_code for row in weather_file_load(spark, inputs).collect()
    )
    assert (
        run_stream()
        == expected
        == [".c.csv", "_b.csv", "_old/late [1] %20.csv", "a.csv"]
    )

    write_dirs = set(tmp_path.glob("out/*/write=*"))
    assert (
        run_stream() == expected and set(tmp_path.glob("out/*/write=*")) == write_dirs
    )
    assert Table(spark, f"{tmp_path}/out/bad_lines").read().count() == 4
