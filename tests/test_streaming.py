"""Streaming jobs: resuming from their checkpoints gives the batch result, nothing twice."""

from __future__ import annotations

import collections
import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from weft.operators import graph as G
from weft.operators import text_stats
from weft.plans import stream_jobs as sj
from weft.session import machine_local
from weft.sources.tables import SCHEMAS, read_table
from weft.streaming import jobs

T0 = datetime.datetime(2026, 1, 1)


def land(spark, data_dir, name, rows):
    """Land ``rows`` as one more Parquet file in the table's folder."""
    path = os.path.join(data_dir, f"{name}.parquet")
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(path)


def places(scratch, name):
    return os.path.join(scratch, name, "table"), os.path.join(scratch, name, "checkpoint")


def text_row(i, line):
    return (i, "f.txt", i, line, T0)


def test_word_count_resumes_without_recounting(spark, scratch):
    data = os.path.join(scratch, "data")
    target, ck = places(scratch, "wc")
    land(spark, data, "text_lines", [text_row(1, "Don't stop"), text_row(2, None), text_row(3, "café au lait")])
    first = sj.streaming_word_count(spark, data, target, ck, max_files_per_trigger=1)
    assert dict(rows_of_spark(first)) == {"don": 1, "t": 1, "stop": 1, "caf": 1, "au": 1, "lait": 1}
    land(spark, data, "text_lines", [text_row(4, "stop  STOP\tstop"), text_row(5, "Don't stop")])
    land(spark, data, "text_lines", [text_row(6, ""), text_row(7, "Don't stop")])
    final = sj.streaming_word_count(spark, data, target, ck, max_files_per_trigger=1)
    batch = text_stats.word_count(read_table(spark, data, "text_lines"))
    assert rows_of_spark(final) == rows_of_spark(batch)
    assert dict(rows_of_spark(final))["stop"] == 6


def link(i, src, dst, minute=0):
    return (i, src, dst, 1, "follows", T0 + datetime.timedelta(minutes=minute))


def test_in_degrees_count_redelivered_links_once(spark, scratch):
    data = os.path.join(scratch, "data")
    target, ck = places(scratch, "deg")
    land(spark, data, "member_links", [link(1, 5, 1), link(2, 6, 1), link(2, 6, 1), link(3, 1, 6)])
    assert dict(rows_of_spark(sj.streaming_in_degrees(spark, data, target, ck))) == {1: 2, 6: 1}
    # Link 2 delivered again in a later file, plus a late new link.
    land(spark, data, "member_links", [link(2, 6, 1), link(4, 7, 1, minute=-90)])
    final = sj.streaming_in_degrees(spark, data, target, ck, max_files_per_trigger=1)
    batch = G.in_degrees(read_table(spark, data, "member_links").dropDuplicates(["link_id"]))
    assert rows_of_spark(final) == rows_of_spark(batch) == [(1, 3), (6, 1)]


def test_link_upsert_inserts_each_link_once(spark, scratch):
    data = os.path.join(scratch, "data")
    target, ck = places(scratch, "links")
    land(spark, data, "member_links", [link(1, 5, 1), link(1, 5, 1), link(2, 6, 1)])
    sj.streaming_link_upsert(spark, data, target, ck)
    land(spark, data, "member_links", [link(2, 6, 1), link(3, 7, 7)])
    land(spark, data, "member_links", [link(3, 7, 7), link(1, 5, 1)])
    final = sj.streaming_link_upsert(spark, data, target, ck, max_files_per_trigger=1)
    assert sorted(r.link_id for r in final.collect()) == [1, 2, 3]
    batch = read_table(spark, data, "member_links").dropDuplicates(["link_id"])
    assert rows_of_spark(final) == rows_of_spark(batch)


def test_edge_ingest_appends_each_line_once(spark, scratch):
    data = os.path.join(scratch, "data")
    target, ck = places(scratch, "edges")
    land(spark, data, "edge_lines", [(1, "a", "# comment"), (2, "a", "1\t2"), (3, "a", "")])
    assert rows_of_spark(sj.streaming_edge_list_ingest(spark, data, target, ck)) == [(2, 1, 2)]
    land(spark, data, "edge_lines", [(4, "b", "3 4 9\r"), (5, "b", "  \t"), (6, "b", "5\t \t5")])
    final = sj.streaming_edge_list_ingest(spark, data, target, ck)
    assert rows_of_spark(final) == [(2, 1, 2), (4, 3, 4), (6, 5, 5)]


def test_tables_stored_as_one_file_stream_too(spark, sf0001):
    degrees = sj.streaming_in_degrees(spark, sf0001)
    batch = G.in_degrees(read_table(spark, sf0001, "member_links").dropDuplicates(["link_id"]))
    assert rows_of_spark(degrees) == rows_of_spark(batch)
    assert degrees.where(F.col("degree") <= 0).isEmpty()


def test_a_batch_writes_only_what_changed(spark, scratch):
    data = os.path.join(scratch, "data")
    target, ck = places(scratch, "changes")
    read = lambda: spark.readStream.schema(SCHEMAS["text_lines"]).option("maxFilesPerTrigger", 1).parquet(f"{data}/text_lines.parquet")
    lines = ["a b c d", "a", "b x", "a", "c c", "y", "a"]
    for i, line in enumerate(lines):
        land(spark, data, "text_lines", [text_row(i, line)])
        counts = jobs.running_word_counts(read())
        jobs.write_changes(counts, target, ck, compact_every=3)
        if i == 1:
            assert rows_of_spark(spark.read.parquet(f"{target}/changes/version=1")) == [("a", 2)]
        merged = jobs.read_merged(spark, target, counts.schema)
        assert dict(rows_of_spark(merged)) == dict(collections.Counter(" ".join(lines[:i + 1]).split()))
    assert sorted(os.listdir(f"{target}/whole")) == ["version=2", "version=5"]


def test_a_long_run_removes_merged_changes(spark, scratch):
    data = os.path.join(scratch, "data")
    target, ck = places(scratch, "long")
    for i in range(7):
        land(spark, data, "text_lines", [text_row(i, f"a w{i}")])
    lines = spark.readStream.schema(SCHEMAS["text_lines"]).option("maxFilesPerTrigger", 1).parquet(f"{data}/text_lines.parquet")
    counts = jobs.running_word_counts(lines)
    jobs.write_changes(counts, target, ck, compact_every=2)
    assert dict(rows_of_spark(jobs.read_merged(spark, target, counts.schema))) == {"a": 7} | {f"w{i}": 1 for i in range(7)}
    assert "version=0" not in os.listdir(f"{target}/changes") and "version=5" in os.listdir(f"{target}/whole")


def test_a_table_refuses_the_checkpoint_of_another_one(spark, scratch):
    data = os.path.join(scratch, "data")
    land(spark, data, "edge_lines", [(1, "a", "1 2"), (2, "a", "3 4")])
    (one, ck), (other, other_ck) = places(scratch, "one"), places(scratch, "other")
    sj.streaming_edge_list_ingest(spark, data, one, ck)
    sj.streaming_edge_list_ingest(spark, data, other, other_ck)
    with pytest.raises(ValueError, match="another checkpoint"):
        sj.streaming_edge_list_ingest(spark, data, one, other_ck)
    land(spark, data, "edge_lines", [(3, "a", "5 6")])
    assert sj.streaming_edge_list_ingest(spark, data, one, ck).count() == 3


@pytest.mark.parametrize("master, folder, default_fs, refused", [
    ("yarn", "file:/tmp/warehouse", "hdfs://nn", True), ("yarn", "/tmp/warehouse", "file:///", True),
    ("yarn", "/warehouse", "hdfs://nn", False), ("spark://h:7077", "s3a://bucket/x", "file:///", False),
    ("local[4]", "file:/tmp/warehouse", "file:///", False)])
def test_machine_local_folders(master, folder, default_fs, refused):
    assert machine_local(master, folder, default_fs) is refused


def test_text_files_are_taken_in_once_with_every_line_in_its_place(spark, scratch):
    folder, target, ck = f"{scratch}/files", *places(scratch, "lines")
    os.makedirs(folder)
    texts = {"a.txt": b"one\r\ntwo\rthree\n\n  \none\n" + b"".join(b"%d\n" % i for i in range(3000)), "b.txt": b"no end", "c.txt": b""}

    def take_in(*names):
        for name in names:
            with open(f"{folder}/{name}", "wb") as f:
                f.write(texts[name])
        table = jobs.take_in_text_files(spark, folder, target, ck)
        return sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in table.collect())

    def expected(*names):
        return sorted((n, i, x.decode()) for n in names for i, x in enumerate(texts[n].splitlines(), 1))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # many blocks in a file
    try:
        assert take_in("c.txt") == []
        assert take_in("a.txt") == expected("a.txt")
        assert take_in("b.txt") == expected("a.txt", "b.txt")
        assert take_in() == expected("a.txt", "b.txt")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
