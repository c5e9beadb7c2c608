"""URL filter, web archives and their index."""

import hashlib
import random

from jobsight.llm.url_filter import Rule, _merge, judge_urls
from jobsight.llm.web_archive import CaptureIndex, find_captures, read_captures, write_archives

RULES = [Rule("allow", "com", "/"), Rule("block", "a.com", "/en/"), Rule("allow", "www.a.com", "/en/")]


def test_rules_and_odd_urls(spark):
    urls = {"http://www.a.com/en/1": ("www.a.com", "/en/1", "www.a.com/en/", "allow"),
            "http://X.A.COM/en/1?q#f": ("x.a.com", "/en/1", "a.com/en/", "block"),
            "http://ba.com/en/1": ("ba.com", "/en/1", "com/", "allow"),
            "http://a.com?x=/en/": ("a.com", "", None, "allow"),
            "a.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "x://É.org/a://b/\n": ("É.org", "/a://b/\n", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_template_learned_from_other_hosts(spark):
    rows = [f"http://h{i % 3}.a.com/en/{i}.html" for i in range(60)]  # blocked by rule
    rows += [f"http://h{i % 3}.b.com/de/{i}.html" for i in range(60)]  # allowed by rule
    rows += [f"http://n.org/{lang}/{i}.html" for lang in ("en", "de") for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    judged = {(r.path[:4], r.verdict) for r in judge_urls(pages, RULES).where("host = 'n.org'").collect()}
    assert judged == {("/en/", "block"), ("/de/", "allow")}


def verdicts(spark, rows, host):
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    return {r.path: r.verdict for r in judge_urls(pages, RULES).where(f"host = '{host}'").collect()}


def branches(spark, counts):
    """Which of the sibling branches, given as name: (known, blocked), are merged."""
    table = spark.createDataFrame([("h", "", name, *own) for name, own in counts.items()],
                                  "host string, template string, name string, known long, blocked long")
    return {r.name: r.branch for r in _merge(table).collect()}


def test_only_branches_blocked_alike_are_merged(spark):
    found = branches(spark, {"?": (100, 100), "a": (100, 5), "b": (100, 5), "c": (0, 0), "d": (100, 50)})
    assert found["a"] == found["b"] and len({found[n] for n in "?acd"}) == 4 and found["c"] == "c"
    found = branches(spark, {"a": (20, 20), "b": (20, 20), "c": (20, 1)})
    assert found["a"] == found["b"] != found["c"]


def test_deep_segments_decide(spark):
    deep = "/".join("abcdefg")
    rows = [f"http://h{i % 3}.a.com/en/{deep}/bad/{i}" for i in range(40)]  # blocked by rule
    rows += [f"http://www.a.com/en/{deep}/good/{i}" for i in range(40)]  # allowed by rule
    rows += [f"http://n.org/en/{deep}/{kind}/{i}" for kind in ("bad", "good") for i in range(20)]
    assert {(path.split("/")[9], verdict) for path, verdict in verdicts(spark, rows, "n.org").items()} == \
        {("bad", "block"), ("good", "allow")}


def test_pages_that_share_a_key_keep_their_payloads(spark):
    rows = [(1, "http://h.test/a", "x" * 2000), (1, "http://h.test/a", "y" * 2000), (2, "http://h.test/b", "x" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_captures(write_archives(pages)).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload_digest) for r in found) == sorted([
        (1, "revisit", 2, hashlib.sha1(b"x" * 2000).hexdigest()), (1, "response", None, hashlib.sha1(b"y" * 2000).hexdigest()),
        (2, "response", None, hashlib.sha1(b"x" * 2000).hexdigest())], key=lambda r: tuple(map(str, r)))


def test_archives_give_back_every_page(spark):
    rng = random.Random(9)
    big = ["é" * 500, "b" * 1000, "\r\n\r\n" * 300]
    rows = [(i, f"http://h{rng.randrange(4)}.test/{rng.randrange(30)}",
             rng.choice([*big, "short", None, f"own {i} " * 300])) for i in range(700)]
    rows += [(None, "http://h1.test/3", big[0]), (701, None, "x"), (702, "two\nlines", "")]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, page string")
    archives = write_archives(pages)
    got = {r.page_id: r for r in read_captures(archives).collect()}
    first = {html: max(k for k, _, h in rows if h == html and k is not None) for html in big}
    for key, _, html in rows:
        content, original = (html or "").encode(), first.get(html, key)
        r = got[key]
        revisit = key is not None and original != key
        assert (r.payload_bytes, r.payload_digest) == (len(content), hashlib.sha1(content).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", original) if revisit else ("response", None))
        assert r.payload == (None if revisit else content)
    wanted = spark.createDataFrame([("http://h1.test/3",), ("http://h2.test/7",), ("http://none.test/",)], "url string")
    found = {r.page_id for r in find_captures(archives, wanted).collect()}
    assert found == {k for k, u, _ in rows if u in ("http://h1.test/3", "http://h2.test/7")}
    assert read_captures(write_archives(pages.limit(0))).count() == 0


def test_index_finds_keys_over_block_ends(tmp_path):
    from jobsight.llm.web_archive import BLOCK_CAPTURES, _write_index

    keys = sorted(f"k{i // 300:03}" for i in range(3 * BLOCK_CAPTURES + 5))
    with open(tmp_path / "index", "wb") as stream:
        _write_index(stream, ([key, n, 1] for n, key in enumerate(keys)))
    with open(tmp_path / "index", "rb") as file:
        index = CaptureIndex(file, (tmp_path / "index").stat().st_size)
        for key in {*keys, "a", "k0005", "z"}:
            assert [at for at, _ in index.find(key)] == [n for n, k in enumerate(keys) if k == key]
