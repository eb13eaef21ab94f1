"""The main text of web pages, by comparing each page with its nearest neighbour.

Pages of a site share their frame. Pages are ordered by host and URL path, each
is paired with the closer of its neighbours of the same host, their lines are
aligned by longest common subsequence, and shared lines are deleted.

Markup is heard first, where it speaks: menus, headers, footers, sidebars,
forms and elements named as advertisements, notices or comments never count,
since their text may be new on every page; and lines of an article element
always count, since sites also repeat articles and passages.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.storage import table

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                  r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
#: Elements that are never part of the main text.
_FRAME = frozenset("head nav header footer aside form button select iframe object svg canvas dialog menu".split())
#: Elements that do not end a line.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Share of equal lines from which on two pages are copies, which tell nothing about their frame.
COPY = 0.9
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words in an element's class, id or role that mark it as no part of the main text.
_FRAME_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice pagination popup promo
    promoted related search share sharing sidebar social sponsored subscribe toolbar widget""".split())


def _is_frame(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of the main text, by its kind or by what it is called.

    Outside articles one word of a class or id is enough. Articles have parts
    such as ``article-header``, so there only a whole name counts, and a header
    holds the title.
    """
    if name in _FRAME:
        return not (in_article and name == "header")
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    cut = r"\s+" if in_article else r"[^a-z]+"
    return any(word in _FRAME_NAMES for found in _NAMED.findall(attributes) for word in re.split(cut, "".join(found).lower()))


def page_lines(page: str | None) -> list[tuple[str, bool]]:
    """The lines of a page outside its frame, and whether each lies in an article element.

    Character references are decoded and white space within a line becomes one
    space. Layout elements are often named after a part of the frame that they
    also hold, so an article inside an element that only its name marks as frame
    counts if the page has no other.
    """
    page = page or ""
    open_: list[str] = []
    frame_at = article_at = outer = None  # depth of the outermost open frame and article element, and of the frame around the article
    named = inner = False  # whether the open frame is one by name only, and the open article lies in one
    out: list[tuple[str, bool]] = []
    held: list[tuple[str, bool]] = []  # lines of articles inside named frames
    line: list[str] = []

    def end_line() -> None:
        text = " ".join(entities.unescape("".join(line)).split())
        if text:
            (held if inner else out).append((text, article_at is not None))
        line.clear()

    at = 0
    for tag in _TAG.finditer(page):
        if frame_at is None and tag.start() > at:
            line.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE and frame_at is None:
            end_line()
        if not tag[2]:
            if name in _VOID or tag[4].endswith("/"):
                continue
            if frame_at is None and _is_frame(name, tag[4], article_at is not None):
                end_line()
                frame_at, named = len(open_), name not in _FRAME and article_at is None
            elif name in ("article", "main") and article_at is None and (frame_at is None or named):
                article_at, inner = len(open_), frame_at is not None
                outer, frame_at = frame_at, None
            open_.append(name)
        elif name in open_:
            while open_.pop() != name:
                pass
            if frame_at is not None and len(open_) <= frame_at:
                frame_at = None
            if article_at is not None and len(open_) <= article_at:
                article_at, frame_at = None, outer if inner and len(open_) > outer else None
                named, inner = frame_at is not None, False
    if frame_at is None:
        line.append(page[at:])
        end_line()
    return out if any(sure for _, sure in out) else out + held


def shared_lines(left: list[str], right: list[str]) -> set[int]:
    """Numbers of the lines of ``left`` in a longest common subsequence with ``right``.

    Equal lines of a page are told apart by how often they occurred before, so
    the subsequence is a longest increasing one, found in n log n steps.
    """

    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    place = {line: i for i, line in enumerate(numbered(right))}
    ends: list[int] = []
    last: list[int] = []
    before: dict[int, int] = {}
    for i, line in enumerate(numbered(left)):
        if (j := place.get(line)) is not None:
            size = bisect_left(ends, j)
            before[i] = last[size - 1] if size else -1
            ends[size : size + 1], last[size : size + 1] = [j], [i]
    out, i = set(), last[-1] if last else -1
    while i >= 0:
        out.add(i)
        i = before[i]
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            found = [page_lines(page) for page in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                *(rows.column(c) for c in ("page_id", "url", "host", "path")),
                pa.array([[text for text, _ in x] for x in found], pa.list_(pa.string())),
                pa.array([[sure for _, sure in x] for x in found], pa.list_(pa.bool_()))],
                ["page_id", "url", "host", "path", "lines", "sure"])


def _closeness(a: dict, b: dict | None) -> int:
    """Length of the common beginning of two URL paths; -1 for pages of different hosts or without text."""
    if b is None or not b["lines"] or a["host"] != b["host"]:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a["path"], b["path"])) if x != y), min(len(a["path"]), len(b["path"])))


def _main_text(page: dict, others: list[dict | None]) -> str:
    """The page's text without the lines of the nearest of ``others`` that isn't a copy of it."""
    lines = page["lines"]
    if any(page["sure"]):
        return " ".join(text for text, sure in zip(lines, page["sure"]) if sure)
    for other in sorted(others, key=lambda other: -_closeness(page, other)):
        if _closeness(page, other) >= 0:
            shared = shared_lines(lines, other["lines"])
            if len(shared) < COPY * len(lines):
                return " ".join(text for i, text in enumerate(lines) if i not in shared)
    return " ".join(lines)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main texts of pages that arrive in the order of host and path."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def out(page: dict, *others: dict | None) -> dict:
        return {"page_id": page["page_id"], "url": page["url"], "text": _main_text(page, list(others))}

    page = before = earlier = None  # earlier: the last page before whose lines are not those of before
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            done = []
            for after in batch.slice(at, 500).to_pylist():
                if page is not None:
                    done.append(out(page, before, earlier, after))
                    if page["lines"]:
                        if before is not None and before["lines"] != page["lines"]:
                            earlier = before
                        before = page
                page = after
            yield pa.RecordBatch.from_pylist(done, schema)
    if page is not None:
        yield pa.RecordBatch.from_pylist([out(page, before, earlier)], schema)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of (page_id, url, html): the main text, its blocks joined by one space.

    A null or empty page has an empty text. Pages without a URL are compared
    with each other. A page alone on its host, or among copies of itself, keeps
    all lines outside the frame. Pages are range-partitioned by host and path, so a large site is
    spread over many tasks; the page at the edge of a task is compared with its
    neighbour on the other side.
    """
    url = F.lower(F.coalesce(F.col("url").cast("string"), F.lit("")))
    host = F.regexp_extract(url, r"^[a-z]+://(?:www\.|m\.)?([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^[a-z]+://[^/?#]*([^?#]*)", 1)
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), host.alias("host"),
                          path.alias("path"), F.col("html").cast("string").alias("html"))
    lines = source.mapInArrow(_read, "page_id long, url string, host string, path string, lines array<string>, sure array<boolean>")
    ordered = lines.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(_compared, "page_id long, url string, text string")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return main_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
