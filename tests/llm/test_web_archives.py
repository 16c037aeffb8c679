"""Exact round trips through web archive bundles."""

import base64
import hashlib
import io
import os

import zstandard
from pyspark.sql import functions as F

from payscope.llm.web_archives import archived_pages, read_records, shared_path, write_bundles

SCHEMA = "page_id long, url string, html string, first string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_and_random_access(spark, scratch):
    big = "<p>é \r\n\r\n WARC/1.1</p>" * 120_000
    pages = [(3, "http://a.org/x y\r\nz", "<a>"), (1, None, "<a>"), (2, "b", None), (9, "b", ""), (5, "c", big),
             (6, "c", big), (7, "d", "<b>"), (7, "d", "<b>"), (None, "e", "<a>"), (None, "e", "only")]
    df = spark.createDataFrame([(*p, "x") for p in pages], SCHEMA).repartition(3)
    index = write_bundles(df, scratch)
    rows = read_records(index).collect()
    got = sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows], key=str)
    first = {"<a>": 1, None: 2, "": 2, big: 5, "<b>": 7, "only": None}
    want = sorted([(i, len((h or "").encode()), digest(h), *(("response", None) if first[h] in (i, None) else
                                                             ("revisit", first[h]))) for i, _, h in pages], key=str)
    assert got == want
    assert [bytes(r.payload).decode() for r in read_records(index.filter("page_id = 5")).collect()] == [big]
    total = 0
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name), "rb") as f:
            text = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        total += io.BytesIO(text).read().count(b"WARC-Type: ")
    assert total == len(pages)


def test_empty_table(spark, scratch):
    assert read_records(write_bundles(spark.createDataFrame([], SCHEMA), scratch)).count() == 0


def test_sample_pages(spark, tables):
    pages = spark.read.parquet(os.path.join(tables, "pages.parquet"))
    found = archived_pages(spark, tables).join(pages, "page_id")
    assert found.count() == pages.count()
    assert all(r.payload_digest == digest(r.html) for r in found.collect())
    assert found.filter(F.col("payload_bytes") != F.octet_length("html")).count() == 0


def test_paths_without_a_scheme_are_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        assert shared_path(spark, "/some/folder") == "file:/some/folder"
        conf.set("fs.defaultFS", "viewfs://cluster/")
        conf.set("fs.viewfs.mounttable.cluster.link./some", "file:///tmp")
        assert shared_path(spark, "/some/folder") == "viewfs://cluster/some/folder"
    finally:
        conf.set("fs.defaultFS", before)
