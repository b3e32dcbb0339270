"""Main text of pages made up here, and line alignment against a plain table."""

from __future__ import annotations

import os
import random

from crossreg.llm.page_text import _nearest, common_lines, main_text, page_lines


def test_longest_common_lines():
    r = random.Random(3)
    for _ in range(300):
        a, b = (r.choices("abcdef", k=r.randrange(12)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = common_lines(a, b)
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in sorted(found)), (a, b, found)


def test_pages(spark):
    article = ("<html><head><title>T</title></head><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
               "<p>One\n <b>two</b>three<p>four<script>x='</p>'</script></article><footer>&copy;</footer></body>")
    plain = "<div>Site name</div><p>{}</p><p>Shared words</p><div>All rights</div>"
    rows = [(1, "http://a.org/x/1", article), (2, "http://a.org/x/1", article), (3, None, None), (4, "http://b.org/p/10", plain.format("first")),
            (5, "http://b.org/p/11?q=1", plain.format("second")), (6, "http://c.org", plain.format("alone")), (None, "", "<p>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    assert got == {1: "A & B One twothree four", 2: "A & B One twothree four", 3: "", 4: "first", 5: "second",
                   6: "Site name alone Shared words All rights", None: "deep"}
    assert main_text(pages.limit(0)).collect() == []


def test_names_are_only_hints():
    side = f"<div class='sidebar'>{'See also. ' * 20}</div>"
    pages = [f"<body class='post has-sidebar'><p>{'Main text. ' * 20}</p>{side}</body>", f"<div class='page no-comments'><p>{'Main text. ' * 9}</p>{side}</div>",
             f"<form><nav>Menu</nav><p>Main text</p><div class='comments'>{'I agree. ' * 50}</div></form>",
             f"<article class='post social'><p>Main text</p></article>{side}", f"<article>Main text</article>{side}",
             "<article><h1>Main</h1><section id='search-results'><p>text of the page</p></section></article>",
             "<p>Main text of the page</p><article class='ad'>Buy this</article>"]
    for page in pages:
        text = " ".join(line for line, _ in page_lines(page))
        assert text.startswith("Main") and "See" not in text and "agree" not in text and "Buy" not in text, page


def test_neighbours_without_articles(spark):
    page = "<div>Site name</div><p>{}</p><div>{} footer</div>"
    rows = [(1, "http://a.org/n/10", page.format("one", "News")), (2, "http://a.org/n/10?print=1", page.format("one", "News")),
            (2, "http://a.org/n/10?print=1", page.format("one", "News")), (3, "http://a.org/n/2000", page.format("two", "News")),
            (4, "http://a.org/a", page.format("first", "Start")), (5, "http://a.org/s/77", page.format("three", "Shop")),
            (6, "http://a.org/s/8123", page.format("four", "Shop")), (7, "http://b.org/1", page.format("copy", "B")),
            (8, "http://b.org/2", page.format("copy", "B"))]
    want = [(1, "one"), (2, "one"), (2, "one"), (3, "two"), (4, "first Start footer"), (5, "three"), (6, "four"),
            (7, "Site name copy B footer"), (8, "Site name copy B footer")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    assert sorted((r.page_id, r.text) for r in main_text(pages).collect()) == want


def test_nearest_page_across_ranges(spark, scratch):
    r = random.Random(5)
    rows = [(i, r.choice("ab"), "/".join(r.choices("xyz", k=r.randrange(1, 6))), r.choice([0, 0, 0, 1, 2])) for i in range(400)]
    found = _nearest(spark.createDataFrame(rows, "key long, host string, path string, look long"), scratch)
    near = {x.key: x.near for x in found.collect()}

    def shared(a, b):
        return len(a) + 1 if a == b else len(os.path.commonprefix([a, b]))

    for key, host, path, look in rows:
        _, near_host, near_path, near_look = rows[near[key]]
        assert near_host == host and near_look != look
        assert shared(path, near_path) == max(shared(path, p) for _, h, p, k in rows if h == host and k != look)


def test_articles_are_compared_too(spark):
    teaser = "<article>Read this</article><div>Site name</div><p>The long main text of page {}</p>"
    inside = "<main><div>Site name</div><p>The long main text of page {}</p><div>Follow us</div></main>"
    copy = "<div>Site name</div><article><p>The same long story</p><p>{}</p></article>"
    rows = [(10 * i + n, f"http://{i}.org/{n}", html.format(n)) for i, html in enumerate((teaser, inside, copy)) for n in (1, 2)]
    pages = spark.createDataFrame([*rows, (30, "http://3.org", teaser.format(3))], "page_id long, url string, html string")
    want = {**{10 * i + n: f"The long main text of page {n}" for i in (0, 1) for n in (1, 2)},
            21: "The same long story 1", 22: "The same long story 2", 30: "Read this Site name The long main text of page 3"}
    assert {r.page_id: r.text for r in main_text(pages).collect()} == want
