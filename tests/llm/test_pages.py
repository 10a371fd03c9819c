"""URL rules and page text. All pages are made up for the tests."""

from pyspark.sql import functions as F

from vellum.llm import html_text, url_filter
from vellum.llm.url_filter import Rule

RULES = [Rule("allow", "org/"), Rule("block", "site.org/en/"), Rule("block", "com/de/")]


def test_rules_then_list(spark):
    urls = {
        None: (None, "allow"), "": (None, "allow"), "no scheme": (None, "allow"),
        "http://site.org/en/1": ("site.org/en/", "block"), "https://WWW.Site.ORG/en/1?q": ("site.org/en/", "block"),
        "http://mysite.org/en/1": ("org/", "allow"), "http://site.org": (None, "allow"),
        "http://bad.net/page/?utm=1": (None, "block"), "https://BAD.net/page#top": (None, "block"),
        "http://bad.net/pages": (None, "allow"), "http://a.com/de/x": ("com/de/", "block"),
    }
    pages = spark.createDataFrame([(i, url, "kept?") for i, url in enumerate(urls)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("https://bad.net/page",), ("https://bad.net/page",), (None,)], "url string")
    judged = {row.url: (row.rule, row.verdict) for row in url_filter.judge_urls(pages.union(pages), listed, RULES).collect()}
    assert judged == urls
    assert url_filter.judge_urls(pages, listed.limit(0), RULES).where("verdict = 'block'").count() == 3


def page(title, body):
    return (f"<html><head><title>{title}</title><script>var a='</p>';</script></head><body><nav><ul><li>Menu {title}</li></ul></nav>"
            f"<div class='top'>Our site</div><article><h1>{title}</h1>{body}</article>"
            f"<div class=\"comments\"><p>Nice {title}</p></div><footer>&copy; {title}</footer></body></html>")


def test_main_text_without_surroundings(spark):
    rows = [(i, "http://a.net/" + str(i), page(f"T{i}", f"<p>One &amp;  <b>two</b>{i}<p>three<br>four</p>")) for i in range(9)]
    rows += [(20, "http://b.net/", None), (21, None, ""), (22, "http://b.net/x", "<p>only < text")]
    rows += [(30 + i, f"http://c.net/{i}", f"<body><div class='top'>Our site</div><div class='text'>Words {i}</div></body>") for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    text = {row.page_id: row.text for row in html_text.extract_text(pages, url_filter.url_host(F.col("url"))).collect()}
    assert text[3] == "T3\nOne & two3\nthree four"
    assert (text[20], text[21], text[22]) == ("", "", "only < text")
    assert text[31] == "Words 1"


def test_main_text_inside_containers_with_misleading_names():
    body = "<nav>Menu</nav><div class='text'><p>Some words that matter, and some more of them</div><footer>End</footer>"
    for page in (f"<body class='has-sidebar'>{body}</body>", f"<body><form>{body}</form></body>",
                 f"<body class='has-sidebar'><form>{body.replace('div', 'article')}</form></body>"):
        assert html_text.main_text(page) == "Some words that matter, and some more of them"
    assert html_text.main_text("<body><nav><ul><li>Menu</ul></nav><footer>End</footer></body>") == ""


def test_template_decides_inside_and_without_articles(spark):
    body = "<div class='path'>Section {0}</div><{1} class='x'><h1>Title {2}</h1>Long text number {2}<div class='by'>By author {0}</div></{1}>"
    pages = spark.createDataFrame([(i, f"http://{tag}.net/{i}", f"<body>{body.format(i % 3, tag, i)}</body>")
                                   for tag in ("article", "div") for i in range(12)], "page_id long, url string, html string")
    for row in html_text.extract_text(pages, url_filter.url_host(F.col("url"))).collect():
        assert row.text == f"Title {row.page_id}\nLong text number {row.page_id}"


def test_repeated_and_mirrored_pages_keep_their_lists(spark):
    page = lambda i: (f"<body><nav>Home</nav><article><p>Story {i} begins here and goes on.</p><ul><li>point {i} of it</li>"
                      f"<li>last {i}</li></ul></article><footer>Imprint</footer></body>")
    rows = [(copy, f"https://site.example/{mirror}/{i}", page(i)) for i in range(12) for mirror in "ab" for copy in range(2)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = html_text.extract_text(table, F.lit("site.example")).collect()
    assert len(found) == len(rows)
    for row in found:
        i = row.url.rsplit("/", 1)[1]
        assert row.text == f"Story {i} begins here and goes on.\npoint {i} of it\nlast {i}"
