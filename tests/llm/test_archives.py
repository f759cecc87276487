"""Archives: round trip, and an audit that finds exactly the damage done by the test."""

import glob
import os

from huddle.llm import archives
from huddle.llm.shared_files import new_folder


def test_round_trip_and_audit(spark, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 1000)
    rows = [(i, f"https://example.org/{i}", f"<p>page {i} é</p>" * (i % 50)) for i in range(600)]
    rows += [(1000, None, "x"), (1001, "u", None), (1002, "two\r\nlines", ""), (1003, "big", "long text " * 300_000), (1, "again", "again")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, offset string").repartition(3)
    left, right = new_folder(spark, "left"), new_folder(spark, "right")
    index = archives.write_archives(pages, left)
    back = archives.read_archives(index, left).collect()
    assert sorted((r["page_id"], r["html"]) for r in back) == sorted((i, h or "") for i, _, h in rows)
    archives_of = {os.path.basename(p): open(p, "rb").read() for p in glob.glob(f"{left}/*.warc.gz")}
    os.makedirs(right)
    places = {r["page_id"]: r for r in index.where("page_id != 1").collect()}
    gone = sorted(archives_of)[0]
    damaged = {i for i, r in places.items() if r["archive"] == gone or i % 97 == 5}
    for name, data in archives_of.items():
        data = bytearray(data)
        for i in damaged:
            if places[i]["archive"] == name:
                data[places[i]["offset"] + places[i]["size"] // 2] ^= 1
        if name != gone:
            open(f"{right}/{name}", "wb").write(data)
    assert archives.audit(index, left, left).count() == 0
    found = archives.audit(index.where("page_id != 1"), left, right).collect()
    assert {r["page_id"] for r in found} == damaged
    assert {r["page_id"] for r in found if r["right_hash"] == "missing"} == {i for i, r in places.items() if r["archive"] == gone}


def test_no_pages(spark):
    folder = new_folder(spark, "none")
    index = archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert archives.read_archives(index, folder).count() == 0
    assert archives.audit(index, folder, folder).count() == 0


def test_audit_finds_added_bytes_and_files_in_any_order_of_the_index(spark):
    pages = spark.createDataFrame([(i, f"u{i}", f"page {i} " * 9) for i in range(90)], "page_id long, url string, html string").repartition(3)
    left, right = new_folder(spark, "left"), new_folder(spark, "right")
    index = archives.write_archives(pages, left)
    os.makedirs(right)
    names = sorted(os.path.basename(p) for p in glob.glob(f"{left}/*.warc.gz"))
    for name in names[1:]:
        open(f"{right}/{name}", "wb").write(open(f"{left}/{name}", "rb").read() + b"added" * (name == names[1]))
    open(f"{right}/other.warc.gz", "wb").write(b"other")
    found = archives.audit(index.coalesce(1).sortWithinPartitions("page_id"), left, right).collect()
    assert {r["page_id"] for r in found if r["page_id"] is not None} == {r["page_id"] for r in index.where(index.archive == names[0]).collect()}
    assert {(r["archive"], r["left_hash"]) for r in found if r["page_id"] is None} == {(names[1], "missing"), ("other.warc.gz", "missing")}
