import hashlib
import zlib

from canteenwatch.llm import shards, url_filter, warc


def test_archives_give_back_every_page(spark, tmp_path):
    # Made-up pages: copies below and above the size from which they are stored once
    large, small = "é<p>" * 400, "tiny"
    pages = [(1, "http://a/ b", large), (2, None, large), (3, "http://c", small), (4, "http://d", small),
             (5, "http://e", None), (7, "http://f\r\nX: y", large + "!")]
    folder = f"file://{tmp_path}/archives"
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert warc.write_archives(warc.plan_records(table), folder).collect()
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
        assert found[page_id].payload == (None if page_id == 1 else payload)
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {1: ("revisit", 2)}


def test_archives_keep_large_ids(spark, tmp_path):
    # Made-up pages: one payload under two ids that a floating-point number cannot hold, and a page without an id
    first = 2**60 + 1
    table = spark.createDataFrame([(first, None, "x" * 2000), (first + 2, None, "x" * 2000), (None, None, "y")],
                                  "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    assert warc.write_archives(warc.plan_records(table), folder).collect()
    assert {(r.page_id, r.refers_to) for r in warc.read_archives(spark, folder).collect()} == {
        (first, first + 2), (first + 2, None), (None, None)}
    assert warc.write_archives(warc.plan_records(table.limit(0)), folder + "_none").count() == 0


def test_shards_are_contiguous_and_even(spark):
    rows = [(i // 2, "é" * (i % 50) if i % 9 else None) for i in range(1000)]
    found = shards.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert len(found) == len(rows)
    by_shard = {s: sorted((r.slot, r.doc_id, r.size) for r in found if r.shard == s) for s in range(8)}
    sizes = [sum(size for _, _, size in part) for part in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * 108
    assert all([slot for slot, _, _ in part] == list(range(len(part))) for part in by_shard.values())
    ids = [doc_id for s in range(8) for _, doc_id, _ in by_shard[s]]
    assert ids == sorted(ids)
    assert {(r.doc_id, r.text_crc32) for r in found} == {(i, zlib.crc32((t or "").encode())) for i, t in rows}
    assert shards.balanced_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_url_verdicts(spark):
    urls = [None, "no address", "HTTP://WWW.Example.ORG/es/1?x", "http://example.org/en/12", "http://notexample.org/en/1",
            "https://a.com/fr/x#y", "https://a.com/de/", "http://org", "http://free-casino-bonus.net/slots",
            "http://www.village-school.net/timetable"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, url_filter.train_url_model(spark)).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert [found[i][2] for i in range(3, 8)] == ["example.org/en/1", "org/", "com/fr/", "com/de/", None]
    assert [found[i][3] for i in (8, 9)] == ["block", "allow"]
