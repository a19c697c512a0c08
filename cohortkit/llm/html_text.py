"""Extract the main text of web pages by comparing each with its neighbours.

Pages of one host share their template: menus, notices, adverts.  So the pages
are ordered by host and URL path, each is parsed into lines of text, and it is
aligned with the nearest different pages before and after it by their longest
common subsequences.  Lines that two of them share are deleted.  What only one
has too may be a copy of the story, so it goes only if the host has no third
page to tell.

Text in a ``nav`` or a ``div class="ad"`` says what it is and goes without
comparison.  Running text, which an ``article`` or a long line is, may be
shared for other reasons: stories quote each other, end with the same licence,
or appear in several versions.  So it goes only if every different story
around has it at the same place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.config import ensure_checkpoint_dir

# Elements without text of the page, and those that hold what surrounds an article.
DROPPED = set("head title script style noscript template iframe object svg canvas audio video map nav footer aside "
              "button select option textarea label fieldset dialog menu".split())
DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
# Words in class names and ids that mark the same.
DROPPED_NAMES = set("ad ads advert adverts advertisement advertising sponsor sponsored banner promo promotion "
                    "menu nav navbar navigation breadcrumb breadcrumbs footer sidebar widget related recommended "
                    "share sharing social comment comments disqus replies cookie cookies consent notice alert gdpr "
                    "newsletter subscribe signup login popup modal overlay search pagination pager copyright "
                    "disclaimer".split())
# Words that may stand beside them in a name inside an article, where "related-work" is a chapter.
HOLDERS = set("area bar block box button buttons container form icons inner items links list panel post posts section "
              "stories tools wrap wrapper".split())
COMMENTS = {"comment", "comments", "reply", "replies"}
MAIN = {"article", "main"}
BLOCKS = MAIN | DROPPED | set("html body form div section header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote "
                              "table thead tbody tfoot tr td th caption figure figcaption address details summary hr br".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
CLOSED_BY_THEIR_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                        "td": {"td", "th"}, "th": {"td", "th"}}
UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")  # a tag where the page was cut off
AROUND = 2  # different pages on either side that a page is compared with
RANGE_SIZE = 8_000_000  # characters of markup, at least, that a task reads
PLACE = ["host", "path", "name", "digest"]  # order of the pages; those in the same place are equal
TEMPLATE = 2  # so many of them share what belongs to the template
LONG = 150  # characters of a line that is running text wherever it stands
SAME_STORY = 0.8  # of a page's running text, in a page that tells the same story


class Line(NamedTuple):
    text: str
    running: bool  # text, as part of an article or by its length


class Element(NamedTuple):
    tag: str
    dropped: bool
    main: bool
    form: bool  # in a form, and in no article inside it


class PageLines(HTMLParser):
    """Collects the lines of a page that are not dropped by their markup."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, False)]
        self.lines: list[Line] = []
        self.form_lines: list[Line] = []
        self.has_main = False
        self.text: list[str] = []

    def end_line(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.has_main |= self.open[-1].main
                lines = self.form_lines if self.open[-1].form else self.lines
                lines.append(Line(text, self.open[-1].main or len(text) >= LONG))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            return
        closed = CLOSED_BY_THEIR_KIND.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in closed:
                del self.open[i:]
                break
            if self.open[i].tag in BLOCKS:
                break
        above = self.open[-1]
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower().split()
        parts = [set(filter(None, re.split(r"[^a-z]+", name))) for name in names]
        if tag in MAIN | {"body", "html"}:
            named = tag == "article" and any(p & COMMENTS for p in parts)
        elif above.main:
            named = any(p & DROPPED_NAMES and p <= DROPPED_NAMES | HOLDERS for p in parts)
        else:
            named = any(p & (DROPPED_NAMES | {"header", "masthead"}) for p in parts)
        dropped = (above.dropped or tag in DROPPED or "hidden" in given or given.get("role") in DROPPED_ROLES or named
                   or not above.main and tag == "header" or "display:none" in given.get("style", "").replace(" ", ""))
        self.open.append(Element(tag, dropped, above.main or tag in MAIN, tag not in MAIN and (tag == "form" or above.form)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.text.append(data)


def page_lines(html: str) -> list[Line]:
    parser = PageLines()
    parser.feed(UNFINISHED.sub("", html))
    parser.close()
    parser.end_line()
    # Some sites wrap the whole page in a form; then it has more to say than what is around it.
    inside, outside = (sum(len(line.text) for line in lines) for lines in (parser.form_lines, parser.lines))
    return parser.form_lines if inside > max(outside, LONG) and not parser.has_main else parser.lines


def common_lines(a: list[str], b: list[str]) -> dict[int, int]:
    """Places in ``a`` and ``b`` of a longest common subsequence, found with rows of bits."""
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]  # a bit is 0 where the subsequence grows
    for line in a:
        row = rows[-1]
        hit = row & places.get(line, 0)
        rows.append(((row + hit) | (row - hit)) & full)
    found, i, j = {}, len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> (j - 1) & 1:
                j -= 1
                found[i] = j
    return found


def main_text(lines: list[Line], neighbours: list[list[Line]]) -> str:
    """The lines without those of the template, which the neighbours share.

    Neighbours with nearly all running text of the page tell the same story,
    so what they share of it proves nothing.
    """
    running = sum(len(line.text) for line in lines if line.running)
    stories, shared = [], Counter()
    fixed: Counter = Counter()  # at the same place, from the start or from the end
    for other in neighbours:
        common = common_lines([line.text for line in lines], [line.text for line in other])
        if running and sum(len(lines[i].text) for i in common if lines[i].running) >= SAME_STORY * running:
            continue
        stories.append(other)
        shared.update(common.keys())
        fixed.update(i for i, j in common.items() if i == j or len(lines) - i == len(other) - j)
    if not stories:  # only menus and the like can be told from the story
        for other in neighbours:
            shared.update(common_lines([line.text for line in lines], [line.text for line in other]).keys())
    enough = min(TEMPLATE, max(len(stories or neighbours), 1))
    everywhere = max(len(stories), TEMPLATE)
    return " ".join(line.text for i, line in enumerate(lines)
                    if (fixed[i] < everywhere if line.running else shared[i] < enough))


class Page:
    """The lines of a page and of its copies nearby."""

    def __init__(self, lines: list[Line]):
        self.lines = lines


class Host:
    """Takes the pages of a host in order, and gives their texts when enough different pages around them are known."""

    def __init__(self, name: str | None = None):
        self.name = name
        self.recent: list[Page] = []  # all different, the latest last
        # Rows by their page and the different pages before and after it; few, however many copies there are.
        self.waiting: dict[tuple[Page, tuple[Page, ...], tuple[Page, ...]], list[tuple]] = {}

    def add(self, lines: list[Line], rows: list[tuple]) -> list[tuple]:
        """Finished rows, each with its text, after another page with its ``rows``."""
        if not lines:
            return [(*row, "") for row in rows]
        page = next((p for p in self.recent if p.lines == lines), None) or Page(lines)
        before = [p for p in self.recent if p is not page][-AROUND:]
        self.recent = [*before, page]
        found, waiting = [], {}
        for (own, earlier, later), held in [*self.waiting.items(), ((page, tuple(before), ()), rows)]:
            if page is not own and page not in later:
                later = (*later, page)
            if len(later) == AROUND:
                found += self.texts(own, earlier, later, held)
            elif (own, earlier, later) in waiting:
                waiting[own, earlier, later] += held
            else:
                waiting[own, earlier, later] = held
        self.waiting = waiting
        return found

    def end(self) -> list[tuple]:
        return [row for state, held in self.waiting.items() for row in self.texts(*state, held)]

    @staticmethod
    def texts(page: Page, earlier: tuple[Page, ...], later: tuple[Page, ...], rows: list[tuple]) -> list[tuple]:
        text = main_text(page.lines, [p.lines for p in dict.fromkeys(earlier + later)]) if rows else ""
        return [(*row, text) for row in rows]


def latest(pages: list[tuple]) -> list[tuple]:
    """The last different pages, as many as a range needs from beyond its border; each ends with a digest of its lines."""
    found: dict[str, tuple] = {}
    for page in reversed(pages):
        if len(found) <= AROUND:
            found.setdefault(page[-1], page)
    return list(found.values())[::-1]


def ranges(placed: DataFrame) -> tuple[list[tuple], list[tuple]]:
    """Cut the ordered pages into ranges of similar size.

    Returns the places where all ranges but the first start, and the places of
    pages that a range needs from beyond its borders, each with its number.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            markup = [m or "" for m in batch.column("html").to_pylist()]
            lines = [repr([tuple(x) for x in found]) if (found := page_lines(m)) else "" for m in markup]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in PLACE], pa.array(list(map(len, markup)), pa.int64()),
                 pa.array([x and blake2b(x.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest() for x in lines],
                          pa.string())], [*PLACE, "size", "lines"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, size, head, tail = None, 0, [], []
        for batch in batches:
            for *place, length, lines in zip(*[c.to_pylist() for c in batch.columns]):
                start = start or place
                size += length
                if tail and tail[0][0] != place[0]:
                    tail = []
                if lines:
                    page = (*place, lines)
                    tail = latest([*tail, page])
                    if place[0] == start[0] and len(head) <= AROUND and lines not in [p[-1] for p in head]:
                        head.append(page)
        if start:
            rows = [("start", *start, "", size), *[("head", *p, 0) for p in head], *[("tail", *p, 0) for p in tail]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["edge", *PLACE, "lines", "size"])

    spark = placed.sparkSession
    place = "host string, path string, name string, digest long"
    light = placed.select(*PLACE, "html").mapInArrow(digests, f"{place}, size long, lines string").checkpoint()
    found = (light.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *PLACE)
             .sortWithinPartitions(*PLACE).mapInArrow(edges, f"edge string, {place}, lines string, size long")
             .withColumn("at", F.spark_partition_id()).collect())  # at most seven rows for each partition
    pieces: dict[int, dict[str, list]] = {}
    for row in sorted(found, key=lambda r: r["at"]):
        pieces.setdefault(row["at"], {"start": [], "head": [], "tail": []})[row["edge"]].append(tuple(row)[1:6])
    sizes = {row["at"]: row["size"] for row in found if row["edge"] == "start"}
    order = list(pieces)
    hosts = [pieces[at]["start"][0][0] for at in order]
    before: list[list[tuple]] = [[]]  # of each piece, on the host with which it starts
    for i in range(1, len(order)):
        known = [*(before[-1] if hosts[i - 1] == hosts[i] else []), *pieces[order[i - 1]]["tail"]]
        before.append(latest([p for p in known if p[0] == hosts[i]]))
    after: list[list[tuple]] = []  # from the start of each piece on, the last piece first
    for i in range(len(order) - 1, -1, -1):
        more = after[-1] if after and hosts[i + 1] == hosts[i] else []
        after.append(latest([*pieces[order[i]]["head"], *more][::-1])[::-1])
    after.reverse()
    starts, loans, size = [], [], 0
    for i, at in enumerate(order):
        if size >= RANGE_SIZE:
            loans += [(*p[:-1], len(starts)) for p in after[i]] + [(*p[:-1], len(starts) + 1) for p in before[i]]
            starts.append(pieces[at]["start"][0][:-1])
            size = 0
        size += sizes[at]
    return starts, loans


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text) with the main text of every page, its blocks joined by single spaces.

    Pages are spread over tasks by ranges of host and path, so a large host is
    split.  Each range also gets the different pages next to it, so the texts
    do not depend on where it ends.

    A null or empty page has an empty text.  Null URLs count as one host.
    Repeated pages are copies of each other and keep their text, and so do
    several versions of one story.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    kind = dict(pages.dtypes)[key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host = Host()
        for batch in batches:
            rows = []
            for name, page, address, markup, lent in zip(*[batch.column(c).to_pylist()
                                                           for c in ("host", "key", "url", "html", "lent")]):
                if name != host.name:
                    rows += host.end()
                    host = Host(name)
                rows += host.add(page_lines(markup or ""), [] if lent else [(page, address)])
            yield to_batch(rows)
        yield to_batch(host.end())

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        keys, urls, texts = zip(*rows) if rows else ((), (), ())
        names = {"long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array(keys, names[kind]), pa.array(urls, pa.string()),
                                           pa.array(texts, pa.string())], ["key", "url", "text"])

    address = F.coalesce(F.col(url), F.lit(""))
    placed = pages.select(F.lower(F.regexp_extract(address, r"^\w+://([^/?#]*)", 1)).alias("host"),
                          F.regexp_extract(address, r"^\w+://[^/?#]*([^?#]*)", 1).alias("path"),
                          F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.xxhash64(html).alias("digest"),
                          F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"))
    starts, loans = ranges(placed)
    part = F.lit(0)
    if starts:
        bounds = F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip(PLACE, start)]) for start in starts])
        part = F.size(F.filter(bounds, lambda b: b <= F.struct(*PLACE)))
    lent = pages.sparkSession.createDataFrame(loans, "host string, path string, name string, digest long, part int")
    lent = lent.groupBy(*PLACE).agg(F.collect_set("part").alias("parts"))
    own = F.array(F.struct(part.alias("part"), F.lit(False).alias("lent")))
    others = F.transform("parts", lambda p: F.struct(p.alias("part"), F.lit(True).alias("lent")))
    return (placed.join(F.broadcast(lent), PLACE, "left")
            .select(*PLACE, "key", "url", "html", F.inline(F.concat(own, F.coalesce(others, F.array()))))
            .repartitionById(len(starts) + 1, F.col("part")).sortWithinPartitions(*PLACE)
            .mapInArrow(run, f"key {kind}, url string, text string")
            .select(F.col("key").alias(key), F.col("url").alias(url), "text"))
