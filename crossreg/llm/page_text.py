"""The main text of web pages, by markup and by differencing neighbouring pages.

A page is read as lines: the texts of its blocks. Lines in menus, headers,
footers, forms, adverts, comments and the like are left out by their markup.
The others are aligned, by longest common subsequence, with those of the page
that shares the longest URL path on the same host, and lines that both pages
share are site furniture and go. Pages with the same lines are copies of each
other and say nothing about furniture, so the nearest page with other lines is
taken. An article element that holds most of a page's text is a further hint:
where the neighbour has most of the same article, the article stays.

Defined cases: a null or empty page has empty text; a page without another on
its host keeps such an article, or else all its lines; rows with equal ids are
pages of their own; pages without URL share one host.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossreg.session import new_run_dir, staged

_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset("head script style noscript template svg iframe object nav header footer aside button "
                      "select textarea dialog menu figure".split())
_CONTENT = frozenset(("article", "main"))
#: Class names that say what the page has or lacks, not what the element is.
_STATE = re.compile(r"(?:^|(?<=\s))(?:has|with|no|not|without|is|hide|hides)[_-]\S*", re.I)
_COMMENTS = re.compile(r"(?:^|[\s_-])(comments?|replies|disqus)(?=$|[\s_-])", re.I)
#: Words in an element's class, id or role that mark site furniture.
_FURNITURE = re.compile(r"(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|"
                        r"menu|breadcrumbs?|sidebar|footer|masthead|comments?|replies|disqus|share|social|related|"
                        r"newsletter|subscribe|pagination|complementary|contentinfo|search)(?=$|[\s_-])", re.I)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")


class _Reader(HTMLParser):
    """Collects a page's lines, whether each is content of an article, and the marked elements it is in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, tuple[int, ...]]] = []  # tag, left out, content, marked elements
        self.parts: list[str] = []
        self.lines: list[tuple[str, bool, tuple[int, ...]]] = []
        self.comments: list[bool] = []  # of each marked element

    def _end_line(self) -> None:
        line = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
        if line:
            self.lines.append((line, *(self.open[-1][2:] if self.open else (False, ()))))
        self.parts = []

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self._end_line()
        if tag in _VOID:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        _, out, content, marks = self.open[-1] if self.open else ("", False, False, ())
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        left_out = tag in _LEFT_OUT and not (content and tag in ("header", "figure")) or named == "hidden"
        marked = tag == "form" or bool(_FURNITURE.search(_STATE.sub("", named)))
        if tag in _CONTENT and not left_out and not marked and not content:
            out, marks = False, ()  # an article ends a menu that was never closed
        if marked and tag in _INLINE:
            left_out = True
        elif marked:
            marks = (*marks, len(self.comments))
            self.comments.append(bool(_COMMENTS.search(_STATE.sub("", named))))
        self.open.append((tag, out or left_out, content or tag in _CONTENT, marks))

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The lines of a page that its markup doesn't rule out, and whether an article holds them.

    Names are only hints: an element that is named like site furniture, or a
    form, stays if it holds most of the page's text and hardly any is elsewhere, or
    if it holds the only article and more than all unnamed elements. Comments always go.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader._end_line()
    size, articles = Counter(), Counter()
    for line, content, marks in reader.lines:
        if not any(reader.comments[m] for m in marks):
            for m in ("page", *(marks or ["unnamed"])):
                size[m] += len(line)
                articles[m] += content
    stays = {m for m in size if 2 * size[m] > size["page"] and (articles[m] or not articles["page"] and size[m] > 10 * size["unnamed"])
             or articles[m] == articles["page"] > 0 and size[m] > size["unnamed"]}
    return [(line, content) for line, content, marks in reader.lines if stays.issuperset(marks)]


def common_lines(a: list, b: list) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both, by bit-parallel rows."""
    both = set(a) & set(b)
    at = [i for i, x in enumerate(a) if x in both]
    b = [x for x in b if x in both]
    where: dict = {}
    for j, x in enumerate(b):
        where[x] = where.get(x, 0) | 1 << j
    full, row, rows = (1 << len(b)) - 1, (1 << len(b)) - 1, []
    for i in at:
        rows.append(row)
        hit = row & where[a[i]]
        row = (row + hit | row - hit) & full
    found, end = set(), len(b)
    for k in range(len(at) - 1, -1, -1):
        mask = (1 << end) - 1
        if (~row & mask).bit_count() > (~rows[k] & mask).bit_count():
            # the last place in b that this line can take in the subsequence
            found.add(at[k])
            length = (~row & mask).bit_count()
            while end and (~row & (1 << end) - 1).bit_count() == length:
                end -= 1
        row = rows[k]
    return found


def own_text(lines: list[str], article: list[bool], marks: list[int], near: list[int] | None) -> list[str]:
    """The lines of a page that its neighbour doesn't share, by the lines' marks.

    An article with most of the page's text is a hint: it is the main text of a
    page without neighbour, and if the neighbour has most of it too, that page
    is a copy and the article stays whole.
    """
    def size(places) -> int:
        return sum(len(lines[i]) for i in places)

    inside = {i for i, held in enumerate(article) if held}
    if 2 * size(inside) <= size(range(len(lines))):
        inside = set()
    if near is None:
        return [x for i, x in enumerate(lines) if i in inside or not inside]
    shared = common_lines(marks, near)
    if 2 * size(inside & shared) > size(inside):
        shared -= inside
    return [x for i, x in enumerate(lines) if i not in shared]


def _nearest(pages: DataFrame, path: str) -> DataFrame:
    """Per key of ``pages(key, host, path, look)``: ``near``, the key of the nearest page of its host.

    In order of path the nearest page stands next to a page, before or after it.
    Pages that look the same are passed over. Hosts are read in ranges of paths,
    and the ends of the ranges are then compared with each other.
    """
    def beside(rows: DataFrame, *group: str) -> DataFrame:
        for name, order in (("before", F.asc("at")), ("after", F.desc("at"))):
            near = Window.partitionBy(*group).orderBy(order)
            rows = rows.withColumn("last", F.lag("at").over(near))
            other = F.when(F.col("last.look") != F.col("at.look"), F.col("last"))
            rows = rows.withColumn(name, F.last(other, ignorenulls=True).over(near.rowsBetween(Window.unboundedPreceding, 0)))
        return rows.drop("last")

    ranges = (pages.select("host", F.struct("path", "look", "key").alias("at")).repartitionByRange("host", "at")
              .withColumn("range", F.spark_partition_id()))
    rows = beside(staged(ranges, f"{path}/ranges"), "host", "range")
    ends = rows.groupBy("host", "range").agg(F.array_distinct(F.array_compact(F.array(
        F.min("at"), F.min_by("after", "at"), F.max_by("before", "at"), F.max("at")))).alias("ends"))
    outer = (beside(ends.select("host", "range", F.explode("ends").alias("at")), "host").groupBy("host", "range")
             .agg(F.min_by("before", "at").alias("outer_before"), F.max_by("after", "at").alias("outer_after")))

    def shared(other: str) -> Column:
        same = F.zip_with(F.split("at.path", ""), F.split(f"{other}.path", ""), lambda x, y: x.eqNullSafe(y))
        return F.when(F.col("at.path") == F.col(f"{other}.path"), F.lit(2**31)).otherwise(F.array_position(same, False))

    rows = (rows.join(outer, ["host", "range"])
            .withColumns({"before": F.coalesce("before", "outer_before"), "after": F.coalesce("after", "outer_after")}))
    near = F.when(F.col("before").isNull() | (shared("after") > shared("before")), F.col("after.key")).otherwise(F.col("before.key"))
    return rows.select("at.key", near.alias("near")).where("near is not null")


def main_text(pages: DataFrame, html: str = "html", url: str = "url", page_id: str = "page_id") -> DataFrame:
    """Per page: page_id, url and text, its main text with blocks joined by one space."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lines = [page_lines(h.as_py() or "") for h in part.column(3)]
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:3], pa.array([[t for t, _ in x] for x in lines], pa.list_(pa.string())),
                    pa.array([[c for _, c in x] for x in lines], pa.list_(pa.bool_()))],
                    names=["key", "page_id", "url", "lines", "article"])

    # pages with equal URL and source have one key, and one text
    address, source = F.col(url).cast("string"), F.col(html).cast("string")
    rows = (pages.select(F.xxhash64(F.coalesce(address, F.lit("")), F.coalesce(source, F.lit(""))).alias("key"),
                         F.col(page_id).cast("long").alias("page_id"), address.alias("url"), source.alias("html"))
            .mapInArrow(read, "key long, page_id long, url string, lines array<string>, article array<boolean>"))
    marks = F.transform("lines", lambda line: F.xxhash64(line))

    path = new_run_dir(pages.sparkSession, "page_text")
    place = F.coalesce(F.regexp_replace(F.regexp_replace("url", r"^[a-zA-Z]+://", ""), r"[?#].*$", ""), F.lit(""))
    known = staged(rows.select("key", F.lower(F.substring_index(place, "/", 1)).alias("host"), place.alias("path"), marks.alias("marks"))
                   .dropDuplicates(["key"]), f"{path}/marks")
    near = _nearest(known.select("key", "host", "path", F.xxhash64("marks").alias("look")), path)
    near = near.join(known.select(F.col("key").alias("near"), F.col("marks").alias("near_marks")), "near").drop("near")

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [" ".join(own_text(*page)) for page in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(kept, pa.string())],
                                             names=["page_id", "url", "text"])

    return (rows.join(near, "key", "left").select("page_id", "url", "lines", "article", marks.alias("marks"), "near_marks")
            .mapInArrow(differ, "page_id long, url string, text string"))
