import base64
import hashlib
import random

import pytest

from ledgerlake.llm.html_extraction import main_text, page_blocks
from ledgerlake.llm.url_filter import judge_urls
from ledgerlake.llm.warc_archive import HTTP_HEADER, read_payloads, read_records, write_archive


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><h2>Site</h2></header><nav><ul><li>Menu</li></ul></nav>
      <div class="cookie-notice">We use cookies</div><script>var t="</p>";</script><form><p>Search</p></form>
      <article><h1>A &amp; B</h1><p>One  <b>two</b>
three<p>Four<br>five &eacute;<!-- </p> --><aside>More</aside><ul><li>x<li>y</ul><section class="comments"><p>First!</p></section></article>
      <div id="sidebar">Side</div><footer>&copy; site</footer></body></html>"""
    pages = spark.createDataFrame([(1, "http://a.example/1", page, 5), (2, None, None, 5), (3, "x", "", 5), (4, "http://a.example/2", "plain <i>text</i>", 5)],
                                  "page_id long, url string, html string, n_chars int")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text(pages).collect()}
    text = "A & B\nOne two three\nFour five é\nx\ny"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("plain text", 10)}
    assert main_text(pages.limit(0)).count() == 0


def test_texts_that_a_site_repeats_are_removed(spark):
    rows = [(i, f"http://s.example/{i}", f"<body><div class='top'>Welcome to us</div><div class='story'><p>Story {i}</p><p>More of {i}</p></div></body>") for i in range(20)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\nMore of {i}" for i in range(20)}


def test_copies_of_a_page_are_not_its_template(spark):
    rows = [(i, f"http://s.example/{i}", f"<body><div class='top'>Welcome</div><div class='story'><p>Story {max(i, 90)}</p></div></body>") for i in range(101)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {max(i, 90)}" for i in range(101)}


def test_adverts_that_change_from_page_to_page_are_removed(spark):
    """Made-up sites whose class names say nothing; the last one has two pages."""
    adverts = [f"Buy number {i} now" for i in range(10)]
    page = "<body><div class='b1'>{}</div><div class='b2'><p>Story {}</p></div><div class='b3'>{}</div></body>"
    rows = [(i, f"http://s{i % 6 if i < 298 else 9}.example/{i}", page.format(adverts[i * 7 % 10], i // 2, adverts[i * 3 % 10])) for i in range(300)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i // 2}" for i in range(300)}


def test_names_do_not_drop_the_article():
    def text(html):
        return [text for _, text, named in page_blocks(html) if not named]

    assert text("<div class='content no-sidebar'><h1>Title</h1><p>A long story</p></div><div class='ad'>Buy</div>") == ["Title", "A long story"]
    assert text("<div class='no-sidebar'><article><div class='entry-header'><h1>Title</h1></div><p>Story</p></article></div>") == ["Title", "Story"]
    assert text("<div class='ad'>A long advert, longer than the story</div><article><p>Story</p><div class='comments'>First</div></article>") == ["Story"]
    assert text("<div class='related'><article>Teaser</article></div><article><p>A longer story</p></article>") == ["A longer story"]


def test_longest_rule_decides(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    urls = {"http://EXAMPLE.com/en/1?q=/x": ("example.com", "/en/1", "example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://a.b.example.com/en/x#y": ("a.b.example.com", "/en/x", "example.com/en/", "block"), "ftp://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "http://x.net/es": ("x.net", "/es", None, "allow"), "http://x.com": ("x.com", "", None, "allow"), "no scheme": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "": ("", "", None, "allow"), "a://b.net/es/://c": ("b.net", "/es/://c", "net/es/", "block")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_archive_returns_the_records(spark, scratch):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "other", 6: "x" * 100_000, 7: "<p>é</p>"}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://a/{i}\r\nX: y", h, "d") for i, h in html.items()], "page_id long, url string, html string, digest string")
    write_archive(pages, f"{scratch}/archive", "2024-05-06T07:08:09Z")
    assert read_payloads(spark, f"{scratch}/archive").count() == 4
    got = {r.id: r for r in read_records(spark, f"{scratch}/archive").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 7), 2: ("revisit", 7), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None), 7: ("response", None)}
    for i, r in got.items():
        payload = (html[i] or "").encode()
        assert bytes(r.payload) == payload and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        header, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and f"\r\nWARC-Payload-Digest: sha1:{r.payload_digest}\r\n".encode() in header
        body = HTTP_HEADER.encode() + (payload if r.record_type == "response" else b"")
        assert block == body + b"\r\n\r\n" and header.endswith(f"Content-Length: {len(body)}".encode())


def test_a_damaged_payload_is_an_error(spark, scratch):
    write_archive(spark.createDataFrame([(1, "http://a/", "text")], "page_id long, url string, html string"), f"{scratch}/archive", "2024-05-06T07:08:09Z")
    damaged = spark.read.parquet(f"{scratch}/archive/payloads").selectExpr("sha2('x', 256) AS hex", "payload").selectExpr("unhex(hex) AS digest", "payload")
    damaged.write.parquet(f"{scratch}/damaged/payloads")
    with pytest.raises(Exception, match="does not match its digest"):
        read_payloads(spark, f"{scratch}/damaged").collect()


def test_rules_equal_a_comparison_with_every_rule(spark):
    """Hosts and rules made up for this test, with many different path lengths."""
    rng = random.Random(1)
    hosts = ["a.com", "b.a.com", "x.b.a.com", "com", "a.net", "", "é.net"]
    rules = {f"{rng.choice(hosts)}/{'ab/é'[: rng.randrange(5)]}{'a' * rng.randrange(40)}": rng.choice(["allow", "block"]) for _ in range(200)}
    urls = [f"http://{rng.choice(['', 'www.', 'b.'])}{rng.choice(hosts)}/{'ab/é'[: rng.randrange(5)]}{'a' * rng.randrange(45)}" for _ in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, list(rules.items())).collect():
        host, path = urls[r.page_id][7:].split("/", 1)
        fitting = [rule for rule in rules if f".{host}".endswith("." + rule.split("/", 1)[0]) and f"/{path}".startswith("/" + rule.split("/", 1)[1])]
        best = max(fitting, key=lambda rule: (len(rule.encode()), -len(rule.split("/", 1)[0])), default=None)
        assert (r.rule, r.verdict) == (best, rules.get(best, "allow"))
