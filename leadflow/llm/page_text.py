"""Extract the main text of web pages by differencing each page with its nearest URLs.

Pages of one site share their frame: what a page has in common with its neighbours is layout,
what is left is its own.  Pages are ordered by path within each host, each path's lines are
aligned with those of the paths before and after it (longest common subsequence), and shared
lines are deleted.  Near copies of a page, such as its print version, share its article too, so
the next path that is none takes their place.  This holds for every page.  The markup then corrects
the result where it says what is article and what is frame: passages that two articles share come
back, frames that differ go."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.text_columns import given_back, set_aside
from leadflow.llm.url_filter import host_and_path

ARTICLE, FRAME, PLAIN, MUTED = "article", "frame", "plain", "muted"

# Elements that never hold article text.
FRAME_TAGS = frozenset(("head", "nav", "header", "footer", "aside", "form", "menu", "dialog"))
# Elements that may stand within a paragraph without ending it; their own text is no part of it.
MUTED_TAGS = frozenset((
    "script", "style", "noscript", "template", "button", "select", "textarea", "iframe", "object", "svg", "canvas", "audio", "video"))
# Names in class, id or role that mark an element as frame.
FRAME_WORDS = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner", "cookie",
    "cookies", "consent", "notice", "notices", "alert", "newsletter", "subscribe", "signup", "sidebar", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "footer", "comment", "comments", "disqus", "share",
    "sharing", "social", "related", "widget", "popup", "modal", "contentinfo", "complementary", "search"))
# What such names are combined with: "site-header" is frame, "related-work" is not.
NEUTRAL_WORDS = frozenset((
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "icons", "inner", "item",
    "items", "label", "left", "link", "links", "list", "main", "page", "post", "posts", "primary", "right", "secondary", "section",
    "site", "slot", "text", "top", "unit", "wrap", "wrapper"))
# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset((
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "legend", "li", "main", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "tfoot", "thead", "title", "tr", "ul")) | FRAME_TAGS
SPACE_TAGS = frozenset(("br", "td", "th", "img", "wbr"))
VOID_TAGS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
# Elements that end where the next of their kind begins.
SELF_ENDING = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
               "th": {"td", "th", "tr"}, "option": {"option"}}
_WORDS = re.compile("[a-z]+")


def names_frame(names: str | None) -> bool:
    """Whether one of the names, as a whole, is that of a frame element."""
    for name in (names or "").lower().split():
        words = set(_WORDS.findall(name))
        if words & FRAME_WORDS and words <= FRAME_WORDS | NEUTRAL_WORDS:
            return True
    return False


# Pages that share this part of the longer one's text are near copies.
COPY_SHARE = 0.75
# Places whose neighbours are found together in one task.
BLOCK = 1 << 8


class PageLines(HTMLParser):
    """The text blocks of a page in order, each with the kind of region it lies in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []  # tag and region of each open element
        self.lines: list[tuple[str, str]] = []
        self.parts: list[str] = []

    def region(self) -> str:
        return self.open[-1][1] if self.open else PLAIN

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, next((r for _, r in reversed(self.open) if r != MUTED), PLAIN)))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        region = self.region()
        if region == MUTED:
            if tag not in VOID_TAGS:
                self.open.append((tag, region))
            return
        if tag in SPACE_TAGS:
            self.parts.append(" ")
        if self.open and tag in SELF_ENDING.get(self.open[-1][0], ()):
            self.handle_endtag(self.open[-1][0])
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in VOID_TAGS:
            return
        region, marks = self.region(), dict(attrs)
        outermost = tag in ("html", "body", "main") or tag == "article" and region == PLAIN
        marked = "hidden" in marks or not outermost and any(names_frame(marks.get(a)) for a in ("class", "id", "role"))
        if tag in MUTED_TAGS or marked and tag not in BLOCK_TAGS:
            region = MUTED
        elif region != FRAME:
            if tag in FRAME_TAGS or marked:
                region = FRAME
            elif tag in ("article", "main") or marks.get("role") == "main" or marks.get("itemprop") == "articleBody":
                region = ARTICLE
        if tag not in BLOCK_TAGS and region not in (MUTED, self.region()):
            self.end_block()
        self.open.append((tag, region))

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None:
            return
        if self.open[at][1] != MUTED:
            if tag in SPACE_TAGS:
                self.parts.append(" ")
            if tag in BLOCK_TAGS or self.open[at][1] != (self.open[at - 1][1] if at else PLAIN):
                self.end_block()
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.region() != MUTED:
            self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, str]]:
    """(text, region) of every block with text; white space inside a block is one space."""
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.lines


def shared_lines(own: list[int], other: list[int]) -> list[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``.

    Equal beginnings and ends are paired first; between them, the subsequence is the longest
    rising run of matching positions."""
    first, last = 0, 0
    while first < min(len(own), len(other)) and own[first] == other[first]:
        first += 1
    while last < min(len(own), len(other)) - first and own[-1 - last] == other[-1 - last]:
        last += 1
    places: dict[int, list[int]] = {}
    for j in range(len(other) - last - 1, first - 1, -1):
        places.setdefault(other[j], []).append(j)
    tails, chains = [], []  # smallest end of a run of each length, and the run as a linked list
    for i in range(first, len(own) - last):
        for j in places.get(own[i], ()):
            k = bisect_left(tails, j)
            entry = (i, chains[k - 1] if k else None)
            if k == len(tails):
                tails.append(j)
                chains.append(entry)
            else:
                tails[k], chains[k] = j, entry
    middle, chain = [], chains[-1] if chains else None
    while chain:
        middle.append(chain[0])
        chain = chain[1]
    return [*range(first), *middle[::-1], *range(len(own) - last, len(own))]


def _line_numbers(lines: list[tuple[str, str]]) -> list[int]:
    """A 32-bit number per line: enough to tell apart the lines of a page and its neighbours."""
    return [xxhash.xxh32_intdigest(text) - (1 << 31) for text, _ in lines]


def near_copies(own: list[int], sizes: list[int], other: list[int], other_sizes: list[int]) -> bool:
    """Whether two pages share most of their text; ``sizes`` has the characters of each line."""
    shared = sum(sizes[i] for i in shared_lines(own, other))
    return shared > 0 and shared >= COPY_SHARE * max(sum(sizes), sum(other_sizes))


def main_text(html: str | None, shared: list[set[int]]) -> str:
    """The page's own blocks, joined by an empty line.  ``shared`` holds, per neighbour, the
    numbers of the lines that the alignment found in both.

    Blocks that a neighbour shares are deleted, then the markup is consulted: blocks of an article
    or main element come back, those of frame elements go.  A neighbour that shares all blocks is a
    copy of the page and tells nothing; with no other, blocks outside an article stay only if the
    page has none."""
    found = page_lines(html)
    lines = [(n, text, region) for n, (text, region) in zip(_line_numbers(found), found) if region != FRAME]
    telling = [s for s in shared if not {n for n, _, _ in lines} <= s]
    deleted = set().union(*telling)
    own_stay = bool(telling) or all(region != ARTICLE for _, _, region in lines)
    return "\n\n".join(text for n, text, region in lines if region == ARTICLE or own_stay and n not in deleted)


def _ordered(paths: DataFrame) -> DataFrame:
    """Number (host, path) rows from 1 in order, without gaps.

    Rows are sorted across partitions by range; a partition's first number follows from the
    sizes of those before it, which is one row per partition.  No host is sorted in one task."""
    rows = (paths.repartitionByRange("host", "path").sortWithinPartitions("host", "path")
            .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", 33)
    sizes = (rows.groupBy(part.alias("_part")).count()
             .select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before")))
    return (rows.withColumn("_part", part).join(F.broadcast(sizes), "_part")
            .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_part", "_before"))


def _neighbours(placed: DataFrame) -> DataFrame:
    """Each path with the pages ``before`` and ``after`` it that are no near copies; NULL at the
    ends of a host.

    Near copies at successive places form a run, and the neighbours of a run are those of all its
    paths.  They are looked up within blocks of places; where a run goes on into other blocks, one
    row per block hands them over, so neither a long run nor a host meets in one task."""
    @F.pandas_udf("boolean")
    def copies(own: pd.Series, sizes: pd.Series, other: pd.Series, other_sizes: pd.Series) -> pd.Series:
        return pd.Series([o is not None and near_copies(list(a), list(n), list(o), list(m))
                          for a, n, o, m in zip(own, sizes, other, other_sizes)], dtype=bool)

    def block(place: Column) -> Column:
        return F.floor(place / BLOCK)

    place = F.col("place")
    # The last page of a block also precedes the next one.
    up, down = Window.partitionBy("block").orderBy("place"), Window.partitionBy("block").orderBy(F.desc("place"))
    rows = (placed.select("path", "place", F.struct("host", "lines", "sizes").alias("page"),
                          F.explode(F.sequence(block(place), block(place + 1))).alias("block"))
            .withColumn("last", F.lag("page").over(up)).filter(F.col("block") == block(place))
            .withColumn("begins", ~F.coalesce(F.col("page.host") == F.col("last.host"), F.lit(False))
                        | ~copies("page.lines", "page.sizes", "last.lines", "last.sizes")))
    before, after = F.when(F.col("begins"), F.col("last")), F.when(F.col("begins"), F.col("page"))
    ends = (rows.filter("begins").groupBy("block").agg(F.max_by("last", "place").alias("_last"), F.min_by("page", "place").alias("_first")))
    blocks = placed.select(block(place).alias("block")).distinct().join(ends, "block", "left")
    handed = blocks.select(
        "block", F.last("_last", True).over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.last("_first", True).over(Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)).alias("_after"))
    found = (rows.withColumn("before", F.last(before, True).over(up.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("after", F.last(after, True).over(down.rowsBetween(Window.unboundedPreceding, -1)))
             .join(F.broadcast(handed), "block"))
    host = F.col("page.host")

    def of_host(near: str) -> Column:
        page = F.coalesce(near, f"_{near}")
        return F.when(page["host"] == host, page).alias(near)

    return found.select(host.alias("host"), "path", "page", of_host("before"), of_host("after"))


def extract_pages(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Add each page's main text; empty if it has none or its html is null.

    Several pages of one path (other query strings, repeated rows) share neighbours and are
    never compared with each other.  Pages without a URL have host and path '' and are
    neighbours of nobody.  Other columns stay, a column named ``text`` is replaced."""
    host, path = host_and_path(url)
    kept = [c for c in pages.columns if c != text]

    @F.pandas_udf("lines array<int>, sizes array<int>")
    def outline(htmls: pd.Series) -> pd.DataFrame:
        pages = [page_lines(h) for h in htmls]
        # Frame elements do not count towards the text that pages share.
        return pd.DataFrame({"lines": pd.Series([_line_numbers(p) for p in pages], dtype=object),
                             "sizes": pd.Series([[len(t) if region != FRAME else 0 for t, region in p] for p in pages], dtype=object)})

    # One page stands for its path: the one whose html comes first.
    paths = (pages.select(host.alias("host"), path.alias("path"), F.col(html).alias("html")).filter("host != ''")
             .select("host", "path", F.xxhash64("html").alias("h"), outline("html").alias("o"))
             .groupBy("host", "path").agg(F.min(F.struct("h", "o.lines", "o.sizes")).alias("o"))
             .select("host", "path", "o.lines", "o.sizes"))

    # Lines of frame elements take part in the alignment, but need no verdict.
    @F.pandas_udf("array<array<int>>")
    def align(own: pd.Series, sizes: pd.Series, before: pd.Series, before_sizes: pd.Series,
              after: pd.Series, after_sizes: pd.Series) -> pd.Series:
        return pd.Series([[[a[i] for i in shared_lines(list(a), list(o)) if n[i]] for o, m in ((b, bs), (c, cs))
                           if o is not None and not near_copies(list(a), list(n), list(o), list(m))]
                          for a, n, b, bs, c, cs in zip(own, sizes, before, before_sizes, after, after_sizes)], dtype=object)

    near = _neighbours(_ordered(paths)).select(
        F.col("host").alias("_host"), F.col("path").alias("_path"),
        align(*[f"{p}.{c}" for p in ("page", "before", "after") for c in ("lines", "sizes")]).alias("shared"))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, shared in batches:
            yield pd.Series([main_text(h, [] if s is None else [set(n) for n in s]) for h, s in zip(htmls, shared)],
                            dtype=object)

    return (pages.select(*set_aside(pages, kept), F.col(html).alias("_html"), host.alias("_host"), path.alias("_path"))
            .join(near.hint("shuffle_hash"), ["_host", "_path"], "left")
            .select(*given_back(kept), extract("_html", "shared").alias(text)))
