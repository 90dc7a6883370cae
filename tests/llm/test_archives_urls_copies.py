"""Archives, URL rules and exact copies against plain Python versions."""

import hashlib
import re
from collections import defaultdict

from crowdlens.llm import content_sort, url_filter, warc
from tests.helpers import settings_of

# Made-up payloads: separators, copies, empty, null, long and non-ASCII ones.
PAYLOADS = [None, "", "a\r\n\r\nb", "\r\n\r\n", "x\r\n", "é" * 300, "é" * 300, "short", "short",
            "WARC/1.1\r\n\r\n" * 40, "z" * 5000 + "\r\n", "\r\n" * 90, "\n" + "q" * 250, "é" * 300]


def test_archives_return_every_payload(spark, tmp_path):
    rows = [(i, f"http://h/{i}\n" if i % 3 else None, p, "extra") for i, p in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "record_id bigint, url string, payload string, digest string")
    for size in (64, 1 << 20):
        path = str(tmp_path / str(size))
        warc.write_archives(df.repartition(3), path, chunk_bytes=size)
        chunks = warc.read_chunks(spark, path).collect()
        texts, ends = defaultdict(bytes), {}
        for c in sorted(chunks, key=lambda c: (c.record_id, c.chunk_no)):
            texts[c.record_id] += bytes(c.data)
            assert len(c.data) <= size
            if c.is_last:
                ends[c.record_id] = c
        assert sorted(ends) == list(range(len(PAYLOADS)))
        for i, payload in enumerate(PAYLOADS):
            full, end = (payload or "").encode(), ends[i]
            first = PAYLOADS.index(payload)
            repeats = len(full) >= 100 and first != i
            assert texts[i] == (b"" if repeats else full)
            assert (end.payload_bytes, end.payload_digest) == (len(full), hashlib.sha256(full).hexdigest())
            assert (end.record_type, end.refers_to) == (("revisit", first) if repeats else ("response", None))


def test_empty_archive(spark, tmp_path):
    df = spark.createDataFrame([], "record_id bigint, url string, payload string")
    warc.write_archives(df, str(tmp_path / "none"))
    assert warc.read_chunks(spark, str(tmp_path / "none")).count() == 0


def test_longest_rule_decides(spark):
    urls = ["http://example.com/en/1", "https://WWW.Example.com/en/", "http://a.www.example.com/en/x?q#f",
            "http://example.com", "http://example.com/?a=/en/", "http://net/es/1", "http://xnet/es/1", "ftp://a.net/fr/",
            "no scheme", None, "", "http://b.net/FR/", "http://a.com?x=http://b.net/es/", "http://example.com/en/1",
            "http://" + "a." * 3000 + "net/es/" + "p" * 9000, "x\ny://b.net/es/\n"]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "id int, url string, host string")
    rules = spark.createDataFrame(list(url_filter.CRAWL_RULES), "verdict string, host string, path string")

    def want(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in url_filter.CRAWL_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, rules, keep=["id"]).collect()}
    assert got == {i: want(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(df.limit(0), rules, keep=["id"]).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(df, rules.limit(0), default="block").collect()} == {"block"}


def test_copies_are_found_across_range_borders(spark):
    texts = ["same  text", "sametext", None, "", " \n", "é", "e", "x" * 50_000, "x" * 50_000 + " ", "other"]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(400)] + [(None, "other", "clash"), (3, "", "clash")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, content string").repartition(5)
    with settings_of(spark, spark__sql__adaptive__coalescePartitions__enabled="false"):
        got = content_sort.content_groups(df).collect()
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", t or "")].append((-len(t or ""), -1 if i is None else i))
    by_digest = defaultdict(list)
    for r in got:
        by_digest[r.text_sha256].append(r)
    assert len(got) == len(rows) and len(by_digest) == len(groups)
    for text, members in groups.items():
        same = by_digest[hashlib.sha256(text.encode()).hexdigest()]
        stays = min(members)[1]
        assert {(-1 if r.keep_id is None else r.keep_id, r.group_size) for r in same} == {(stays, len(members))}
        assert [-1 if r.doc_id is None else r.doc_id for r in same if r.kept] == [stays]
    assert content_sort.content_groups(df.limit(0)).count() == 0


def test_one_row_stays_for_each_text(spark):
    rows = [(None, "same  text"), (None, "sametext"), (None, "same  text"), (1, "other"), (1, "other"), (1, "third"),
            (2, None), (3, " "), (4, "third"), (5, "x" * 40_000)]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id bigint, text string, row string").repartition(3)
    kept = content_sort.drop_copies(df)
    assert kept.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(None, "same  text"), (1, "other"), (1, "third"), (3, " "), (5, "x" * 40_000)], key=str)


def test_pages_without_identifier_are_archived(spark, tmp_path):
    page = "p" * 5000
    df = spark.createDataFrame([(None, None, page), (2, "http://a", page), (3, "http://b", page)],
                               "record_id bigint, url string, payload string")
    warc.write_archives(df, str(tmp_path / "w"), chunk_bytes=1000)
    got = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes)
           for r in warc.read_chunks(spark, str(tmp_path / "w")).where("is_last").collect()]
    assert sorted(got, key=str) == sorted(
        [(None, "response", None, 5000), (2, "response", None, 5000), (3, "revisit", 2, 5000)], key=str)
