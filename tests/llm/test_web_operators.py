"""Page wrappers and archive conversion on pages built by the tests."""

import gzip
import hashlib
from random import Random

from pyspark.sql import functions as F

from fathom.llm.archives import payload_digest, read_arc, read_warc, to_warc, write_warc
from fathom.llm.wrappers import align, extract_texts, main_text, page_wrapper, parse_page


def test_article_without_everything_around_it(spark):
    around = ('<html><head><title>T</title><script>var a="</p><article>";</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav>'
              '<div class="cookie-notice">We use cookies</div><main><article><header><h1>Big &amp; new</h1></header><p><b>First\n  line<br>goes on<p>Second&nbsp;one'
              '<div class="ad">Buy</div><form>Name <input></form><ul><li>a<li>b</ul><section id="comments"><p>Nice!</p></section></article></main>'
              '<aside>Also</aside><footer>End</footer>')
    rows = [(1, "https://a.example/1", around), (2, None, None), (3, "bad url", ""), (1, "https://a.example/1", around), (4, "http://a.example", "just text"),
            (5, "http://long.example", "<p>" + "word " * 200_000)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("host", F.lit("mine"))
    got = {r.page_id: r.main_text for r in extract_texts(pages).collect()}
    assert got[1] == "Big & new\nFirst line goes on\nSecond one\na\nb"
    assert (got[2], got[3], got[4], len(got[5])) == ("", "", "just text", 999_999)
    assert extract_texts(pages.limit(0)).count() == 0


def test_no_article_is_lost_by_the_names_around_it():
    text = "<p>The story</p>"
    for page in (f'<body class="single has-sidebar"><article>{text}</article>', f'<body class="search">{text}',
                 f'<article class="post comments-open">{text}</article>', f'<main class="widget">{text}</main>',
                 f'<form id="page"><div class="search"><main>{text}</main></div></form>', f'<div class="ad-free no-comments">{text}</div>',
                 f'<article>{text}<div class="comments"><article class="comment"><p>Nice!</p></article></div></article>'):
        assert main_text(page, None) == "The story"


def test_template_texts_are_told_from_slots_without_any_marks(spark):
    def page(i):
        more = "".join(f"<p>Paragraph {i}-{k}</p>" for k in range(1 + i % 4))
        return f"<div>Welcome to our site</div><table><tr><td>Shop</td></tr></table>{'<h4>Breaking</h4>' * (i % 2)}<div><h2>Title {i}</h2>{more}</div><div><i>All rights reserved</i></div>"

    pages = spark.createDataFrame([(i, "http://b.example/x", page(i)) for i in range(12)], "page_id int, url string, html string").repartition(4)
    for r in extract_texts(pages).collect():
        assert r.main_text.split("\n") == [f"Title {r.page_id}", *(f"Paragraph {r.page_id}-{k}" for k in range(1 + r.page_id % 4))]


def test_template_texts_within_articles_are_left_out(spark):
    def page(i):
        extra = "<h3>Editor's choice</h3>" * (i % 2)
        return (f"<nav>Menu {i}</nav><article><h1>Title {i}</h1>{extra}<p>First {i}</p><p>Second {i}</p><div>Read our other stories</div></article>")

    same = "<article><h1>Equal</h1><p>on all pages</p></article>"
    rows = [(i, "http://d.example/x", page(i)) for i in range(8)] + [(i, "http://e.example/x", f"<div>{i}</div>{same}") for i in (8, 9)]
    got = {r.page_id: r.main_text for r in extract_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    choice = {1: "Editor's choice\n", 0: ""}  # a heading belongs to its article, however many pages have it
    assert got == {i: f"Title {i}\n{choice[i % 2]}First {i}\nSecond {i}" for i in range(8)} | {i: "Equal\non all pages" for i in (8, 9)}


def test_titles_and_bylines_that_pages_share_stay(spark):
    def page(i):
        return f'<article><h1>Weekly report</h1><div class="byline">By A. Writer</div><p>Text {i}</p><table><tr><td>Number {i}</td></tr></table></article>'

    rows = [(i, f"http://{'two' if i < 2 else 'many'}.example/x", page(i)) for i in range(12)]
    for r in extract_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect():
        assert r.main_text == f"Weekly report\nBy A. Writer\nText {r.page_id}\nNumber {r.page_id}"


def test_nothing_is_lost_to_deep_or_empty_elements():
    deep = "<div>" * 5000
    assert main_text(f"{deep}<article><p>far down</p>{deep}<p>and further</p></article>", None) == "far down\nand further"
    assert main_text(f"{deep}<article><p>a</p></article>", page_wrapper(parse_page(f"{deep}<article><p>a</p></article>"))) == "a"
    assert main_text('<article><svg class="x"/><p>after the icon</p><svg><text>no</text></svg></article>', None) == "after the icon"


def test_any_order_of_the_pages_gives_the_same_texts(spark):
    parts = ["<div>Offers</div>", "<p>Text {}</p>", "<table><tr><td>Shop</td></tr></table>", "<section><p>More {}</p></section>", "<h4>News</h4>", "<ul><li>a{}<li>b</ul>"]
    random = Random(3)
    rows = [(i, "http://o.example/x", "".join(random.choices(parts, k=random.randint(1, 7))).replace("{}", str(i % 9))) for i in range(60)]
    texts = []
    for tasks in (1, 3, 7):
        random.shuffle(rows)
        pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(tasks)
        texts.append({r.page_id: r.main_text for r in extract_texts(pages).collect()})
        assert len(texts[-1]) == 60 and texts[-1] == texts[0]
    assert any("Offers" in page and "Offers" not in texts[0][i] for i, _, page in rows)


def test_alignment_makes_optional_and_repeated_parts():
    wrap = lambda html: page_wrapper(parse_page(html))
    both = align(wrap("<h1>a</h1><p>x</p><p>y</p>"), wrap("<h1>a</h1><h3>n</h3><p>z</p>"))
    assert [p[0] for p in both[2]] == ["h1", "h3", "p"] and both[3] == "1?+"
    assert both[2][0][1] not in ("", None) and both[2][2][1] is None
    pairs = wrap("<dt>a</dt><dd>b</dd>" * 5)
    assert [p[0] for p in pairs[2]] == ["dt", "dd"] and pairs[3] == "++"


def test_archives_round_trip(spark, tmp_path):
    payloads = [b"<p>one</p>", b"", b"two\r\n\r\nWARC/1.0\r\n\r\n", "é\n".encode(), b"<p>one</p>", b"", b"\xff\xfe latin"]
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    (tmp_path / "arc").mkdir()
    for version in (1, 2):
        about = f"{version} 0 test\n{fields[version]}\n".encode()
        extra = b"200 - - 0 f " * (version == 2)
        out = b"filedesc://f 0.0.0.0 20240101000000 text/plain " + extra + str(len(about)).encode() + b"\n" + about + b"\n"
        for i, payload in enumerate(payloads):
            if i % 2 == version - 1:
                block = f"HTTP/1.1 200 OK\r\nX-Id: {i}\r\n\r\n".encode() + payload
                out += f"http://c.example/{i} 192.0.2.1 2024010203040{i} text/html ".encode() + extra + str(len(block)).encode() + b"\n" + block + b"\n"
        (tmp_path / "arc" / f"{version}.arc").write_bytes(gzip.compress(out) if version == 2 else out)
    number = F.regexp_extract("head", r"X-Id: (\d+)", 1).cast("int")
    write_warc(to_warc(read_arc(spark, str(tmp_path / "arc")), number), str(tmp_path / "warc"))
    got = {r.i: r for r in read_warc(spark, str(tmp_path / "warc")).withColumn("i", number).collect()}
    assert len(got) == len(payloads) and len({r.record_id for r in got.values()}) == len(payloads)
    for i, payload in enumerate(payloads):
        first = payloads.index(payload)
        r = got[i]
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", got[first].record_id))
        assert bytes(r.payload) == (payload if first == i else b"") and r.payload_digest == payload_digest(payload)
        assert (r.url, r.date) == (f"http://c.example/{i}", f"2024-01-02T03:04:0{i}Z")
    small = to_warc(read_arc(spark, str(tmp_path / "arc")), number, min_bytes=1).filter("record_type = 'revisit'")
    assert [r.i for r in small.select(number.alias("i")).collect()] == [4]
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").hexdigest().startswith("da39")
