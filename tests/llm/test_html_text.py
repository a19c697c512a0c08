"""Main texts of made-up pages."""

from __future__ import annotations

import random

from cohortkit.llm import html_text
from cohortkit.llm.html_text import common_lines, extract_text

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><a href="/">Home</a></nav><div class="ad">Buy</div>
<article><header><h1>Tea &amp; cake %d</h1></header><p><b>Fi</b>rst   line.<br>Second&nbsp;line.<p>%s</p>
<div class="share-box">Share</div><ul><li>One<li>Two</ul></article>
<section id="comments"><p>Nice!</p></section><aside>More</aside><form><p>Name</p></form><footer>&copy; us</footer></body></html>"""
PLAIN = "<body><div>Welcome to our site</div><div>Story %d</div><div>%s</div><div>Visit us soon</div></body>"


def expected_lcs(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(500):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        found = sorted(common_lines(a, b))
        assert len(found) == expected_lcs(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in found)


def test_pages(spark):
    long = "Words of a story that is told here. " * 5
    rows = [(1, "http://a.example/x/1", ARTICLE % (1, "Same paragraph."), "x"),
            (2, "http://a.example/x/2#top", ARTICLE % (2, "Same paragraph."), "x"),
            (3, "http://b.example/1", PLAIN % (1, long + "1"), "x"),
            (4, "http://b.example/2", PLAIN % (2, long + "2"), "x"),
            (5, "http://c.example/1", PLAIN % (1, long), "x"),
            (6, "http://c.example/1?copy", PLAIN % (1, long), "x"),
            (7, None, None, "x"), (8, "no url", "", "x"), (9, "http://d.example/", "<p>Cut off &lt; he<a hre", "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)
    found = {r.page_id: r.text for r in extract_text(frame).coalesce(1).collect()}
    for i in (1, 2):
        assert found[i] == f"Tea & cake {i} First line. Second line. Same paragraph. One Two"
    assert found[5] == found[6] == f"Welcome to our site Story 1 {long.strip()} Visit us soon"
    assert (found[7], found[8], found[9]) == ("", "", "Cut off < he")
    assert found[3].endswith("1") or "Visit" in found[3]
    assert len(found) == len(rows)
    assert extract_text(frame.limit(0)).collect() == []


def test_neighbours_take_the_template_away(spark):
    from cohortkit.llm.html_text import main_text, page_lines
    pages = [page_lines(PLAIN % (i, f"A long story number {i}, unlike all the others on this site.")) for i in range(3)]
    assert main_text(pages[1], [pages[0], pages[2]]) == "Story 1 A long story number 1, unlike all the others on this site."


def texts(spark, pages):
    rows = [(i, f"http://a.example/{i:03}", p) for i, p in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_copies_and_short_stories(spark):
    copy = "<article><h1>Title</h1><div>Body</div></article>"
    assert texts(spark, [copy, copy]) == ["Title Body"] * 2
    numbers = [1, 2, 2, 2, 3]
    assert texts(spark, [PLAIN % (i, f"Short {i}.") for i in numbers]) == [f"Story {i} Short {i}." for i in numbers]


def test_template_inside_the_article_goes_and_quotations_stay(spark):
    page = "<main><ul><li>Home</li></ul><p>Story %d</p><p>%s</p><p>We use cookies</p></main>"
    said = ["Quoted", "Quoted", "Own", "Other"]
    assert texts(spark, [page % (i, x) for i, x in enumerate(said)]) == [f"Story {i} {x}" for i, x in enumerate(said)]


def test_texts_do_not_depend_on_the_ranges(spark, monkeypatch):
    pages = [PLAIN % (i // 3 if i < 20 else 7, "Once.") for i in range(40)] + [PLAIN % (8, "Twice."), None, PLAIN % (9, "")]
    whole = texts(spark, pages)
    monkeypatch.setattr(html_text, "RANGE_SIZE", 1)
    assert texts(spark, pages) == whole
    assert not any("Welcome" in t for t in whole)
    assert texts(spark, [PLAIN % (i, i) for i in range(2)]) == ["Story 0 0", "Story 1 1"]


def test_versions_of_one_story_keep_it(spark):
    page = ("<nav>Menu</nav><div class='top'>Welcome</div><article><h1>Storm over the bay</h1><p>It rained all night.</p>"
            "<p>Boats stayed in the harbour until noon.</p><p>Version %d</p></article>")
    told = "Storm over the bay It rained all night. Boats stayed in the harbour until noon."
    assert texts(spark, [page % i for i in range(4)]) == [f"{told} Version {i}" for i in range(4)]
    long = "Boats stayed in the harbour until noon, and nobody on the pier remembered such a night. " * 3
    plain = f"<div>{long}</div><div>Version %d</div>"
    assert [t.startswith("Boats") for t in texts(spark, [plain % i for i in range(4)])] == [True] * 4


def test_stories_that_end_alike_stay_whole(spark):
    page = "<article><h1>Title %d</h1><p>%s</p><p>Free to share.</p></article>"
    pages = [page % (i, f"Story {i}, unlike the others.") if i % 3 else f"<article><h1>Title {i}</h1><p>Own.</p></article>" for i in range(9)]
    assert sum(t.endswith("Free to share.") for t in texts(spark, pages)) == 6


def test_forms_comments_and_names(spark):
    from cohortkit.llm.html_text import page_lines

    def text(markup):
        return " ".join(line.text for line in page_lines(markup))

    story = "<p>A story in a page of an old framework.</p>" * 5
    assert text(f"<body><form>{story}<label>Search</label><input></form><p>(c)</p></body>").startswith("A story")
    assert text("<form><p>Name</p><article><p>Story</p></article><p>Send</p></form>") == "Story"
    assert text(f"<article><p>Story</p></article><form>{story}</form>") == "Story"
    assert text("<article><p>Story</p></article><article class='comment odd'><p>First!</p></article>") == "Story"
    assert text("<article><div id='search-methods'>How</div><p class='related-work'>Others</p><div class='related-posts'>More</div>"
                "<div class='share'>Share</div></article>") == "How Others"
