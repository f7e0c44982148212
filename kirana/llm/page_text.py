"""Main text of web pages, with site templates removed.

Every element outside the article, and every container inside it, gets a hash
of its subtree.  Spark counts on how many pages of each host a subtree occurs;
those on several pages belong to the site's template and are deleted.  Elements
that say what they are (navigation, footers, forms, adverts, comments and so
on) go too where their text differs from page to page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.steps import written

#: A subtree on this many pages of a host, each with other text around it, is template.
LEAST_PAGES = 5

#: Elements that never hold main text.
DROPPED = frozenset((
    "nav footer aside form script style template noscript iframe object svg canvas button select textarea dialog menu head title"
).split())
#: Whole classes, ids and roles that name parts around the main text.
DROPPED_NAMES = frozenset((
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header "
    "masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget complementary contentinfo search "
    "site-header site-footer page-footer site-nav main-nav site-navigation main-navigation nav-menu main-menu cookie-banner "
    "cookie-notice cookie-consent ad-slot ad-container ad-banner comment-list comments-area comment-section related-posts "
    "related-articles share-buttons social-share social-links newsletter-signup widget-area"
).split())
#: Inside an article these names belong to its own title.
TITLE_NAMES = frozenset(("header", "masthead", "banner"))
#: Elements whose text no reader sees as part of the page.
WORDLESS = frozenset("script style template noscript iframe object svg canvas head title".split())
MAIN = frozenset(("article", "main"))
#: Elements inside an article that can belong to the template; paragraphs cannot.
CONTAINERS = frozenset(("div", "section", "aside"))
BLOCKS = frozenset((
    "address article blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul aside"
).split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new one of these ends an open one of the same group.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


def _signed(number: int) -> int:
    return (number & ((1 << 64) - 1)) - (1 << 63)


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    hidden: bool
    #: No text is collected inside.
    silent: bool
    in_main: bool
    counted: bool
    digest: xxhash.xxh3_64 = field(default_factory=xxhash.xxh3_64)
    lines: int = 0
    shown: int = 0
    size: int = 0


class _Page(HTMLParser):
    """Collects text lines, each with the elements that were open around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, tuple[_Element, ...]]] = []
        self.text: list[str] = []
        self.open: list[_Element] = []
        self.silent = 0
        self.main = 0
        #: Hidden elements that hold an article, and whether one lies outside of them.
        self.wrappers: list[_Element] = []
        self.plain_main = False

    def _end_block(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.lines.append((line, tuple(self.open)))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br" and not self.silent:
                self.text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        while self.open and tag in ENDS.get(self._innermost_block(), ()):
            self._close(self._innermost_block())
        if tag in BLOCKS:
            self._end_block()
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        in_main = bool(self.main)
        names = DROPPED_NAMES.intersection(named.replace("_", "-").split())
        hidden = tag in DROPPED or (tag == "header" and not in_main) or (
            tag not in ("html", "body", *MAIN) and bool(names - TITLE_NAMES if in_main else names)
        ) or any(k == "hidden" for k, _ in attrs)
        if tag in MAIN:
            for around in self.open:
                around.counted = False
            wrappers = [e for e in self.open if e.hidden]
            self.wrappers += wrappers
            for around in wrappers:
                around.hidden = around.tag != "form" and tag != "main"
                if around.silent and around.tag not in WORDLESS:
                    around.silent = False
                    self.silent -= 1
            self.plain_main |= not any(e.hidden for e in wrappers)
        element = _Element(
            tag, hidden, tag in WORDLESS or (hidden and tag not in BLOCKS), in_main,
            tag in CONTAINERS if in_main else tag in BLOCKS and tag not in ("html", "body", *MAIN),
        )
        element.digest.update(f"{tag} {named}")
        self.silent += element.silent
        self.main += tag in MAIN
        self.open.append(element)

    def _innermost_block(self) -> str:
        return next((e.tag for e in reversed(self.open) if e.tag in BLOCKS), "")

    def _close(self, tag: str) -> None:
        while self.open:
            if self.open[-1].tag in BLOCKS:
                self._end_block()
            element = self.open.pop()
            self.silent -= element.silent
            self.main -= element.tag in MAIN
            if element.tag == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if any(e.tag == tag for e in self.open):
            self._close(tag)
        elif tag in BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)

    def finish(self) -> tuple[list[tuple[str, list[int]]], list[tuple[int, int]]]:
        self.close()
        while self.open:
            self._close(self.open[-1].tag)
        self._end_block()
        # Beside the page's own article, those in comments or teasers stay hidden.
        if not self.plain_main:
            for element in self.wrappers:
                element.hidden = False
        shown, main_size, blocks, elements = 0, 0, [], {}
        for line, around in self.lines:
            first = next((i for i, e in enumerate(around) if e.hidden), None)
            number = xxhash.xxh3_64_intdigest(line)
            # Hidden text changes from page to page, so it stays out of the hashes around it.
            for element in around[first or 0 :]:
                element.digest.update(f"\n{line}")
                element.size += len(line)
                element.shown += number if first is None else 0
                elements[id(element)] = element
            if first is None:
                shown += number
                main_size += len(line) if any(e.tag in MAIN for e in around) else 0
                blocks.append((line, around))
        # What holds most of an article is its body, not template.
        counted = {
            i: _signed(e.digest.intdigest()) for i, e in elements.items()
            if e.counted and not (e.in_main and 2 * e.size > main_size)
        }
        return (
            [(line, [counted[id(e)] for e in around if id(e) in counted]) for line, around in blocks],
            list({(number, _signed(shown - elements[i].shown)) for i, number in counted.items()}),
        )


def page_blocks(html: str | None) -> tuple[list[tuple[str, list[int]]], list[tuple[int, int]]]:
    """Text blocks in page order with the hashes of the subtrees they lie in, and all subtrees.

    Each subtree comes with a hash of the page's other text, so that copies of
    one page can be told from pages that share a template.  Paragraphs inside
    an article have no hash: passages that an article shares with others are
    still its text.
    """
    page = _Page()
    page.feed(html or "")
    return page.finish()


def _parsed(pages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long = pa.int64()
        blocks = pa.list_(pa.struct([("line", pa.string()), ("within", pa.list_(long))]))
        subtrees = pa.list_(pa.struct([("subtree", long), ("rest", long)]))
        for batch in batches:
            found = [page_blocks(h.as_py()) for h in batch.column(4)]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:4], pa.array([[{"line": a, "within": b} for a, b in f[0]] for f in found], blocks),
                pa.array([[{"subtree": a, "rest": b} for a, b in f[1]] for f in found], subtrees),
            ], ["row", "host", "page_id", "url", "blocks", "subtrees"])

    return pages.mapInArrow(
        run, "row long, host string, page_id long, url string, blocks array<struct<line:string,within:array<long>>>,"
        " subtrees array<struct<subtree:long,rest:long>>",
    )


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for every row; blocks are joined by line breaks.

    Null or empty pages have an empty text.  Pages whose address has no host
    are compared with each other.
    """
    url, html = F.col(url_col).cast("string"), F.col(html_col).cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z]+://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    given = pages.select(
        F.xxhash64(F.col(id_col), url, html).alias("row"), host.alias("host"), F.col(id_col).cast("long").alias("page_id"),
        url.alias("url"), html.alias("html"),
    )
    parsed = written(_parsed(given))
    template = parsed.select("host", F.inline("subtrees")).groupBy("host", "subtree").agg(
        F.countDistinct("rest").alias("n")
    ).where(F.col("n") >= LEAST_PAGES).select("host", "subtree")
    # Only text that names have not hidden already is looked up.
    within = F.array_distinct(F.flatten(F.transform("blocks", lambda b: b["within"])))
    found = parsed.select("row", "host", F.explode(within).alias("subtree")).join(template, ["host", "subtree"])
    # Written first, so that the page texts are only shuffled when this is large.
    gone = written(found.groupBy("row").agg(F.collect_set("subtree").alias("gone")))
    left = F.expr("filter(blocks, b -> gone is null or not arrays_overlap(b.within, gone))")
    return parsed.drop("subtrees").join(gone, "row", "left").select(
        "page_id", "url", F.array_join(F.transform(left, lambda b: b["line"]), "\n").alias("text")
    )
