"""Main text of web pages by consensus of their host.

Pages of one site share a layout. Each page votes for the path (tags and classes
from the root, digits generalised) of its best container, with the size of its
unlinked text: the article element if that holds most of it, else the smallest
container of all text that is not repeated on many pages of the host, as welcome
lines and copyright notices are. The votes of a host are summed in Spark, and every
page is read again from the container that won. A page without that container is
read from its own best one.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out wherever they stand. They are told by their tags and by
the first and last words of their class names. An element with such a name stays if
it holds most of the page's text; reader comments, even those longer than the
article, stay only if there is nothing else. Of a header inside an article, the
headings stay, as they are its title.

White space inside a block becomes one space; blocks are joined in page order by one
space. Null and empty pages have an empty text, an empty table an empty result. Pages
are read whole, however long. Of paths with equal votes the last by name wins. Unclosed
tags, repeated rows, null urls and extra columns of any name are fine; pages without a
host vote together.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscal_lens.llm.text import slices
from fiscal_lens.operators.lookups import attach_lookup
from fiscal_lens.session import materialize

# A comment, a raw-text element with all it holds, a tag, or a declaration.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTAINERS = {"article", "body", "center", "div", "main", "section", "td"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
SKIPPED_TAGS = {"aside", "button", "dialog", "footer", "head", "header", "menu", "nav", "select"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words of class, id and role names that mark what is no part of an article.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies", "reply", "respond"}
SKIPPED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs",
    "complementary", "contentinfo", "cookie", "cookies", "consent", "footer", "form", "gdpr", "header",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification", "pager",
    "pagination", "popup", "promo", "promotion", "related", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words by which a name tells the state or kind of a page, not the role of an element.
STATE_NAMES = {"allow", "category", "closed", "disabled", "enabled", "has", "no", "open", "show", "tag", "with"}
# A text is furniture of a host if at least this many pages have it, and this part of those without a clear article.
REPEATED_PAGES = 3
REPEATED_SHARE = 0.25
# Elements that are left out for no name but one of reader comments.
ARTICLES = {"article", "main"}


@dataclass
class Page:
    # Container paths, which of them are articles, and for each text block the open
    # containers (inmost last), its text and how much of that is linked.
    paths: list[str] = field(default_factory=list)
    articles: set[int] = field(default_factory=set)
    blocks: list[tuple[tuple[int, ...], str, int]] = field(default_factory=list)


def plain_size(block: str, linked: int) -> int:
    """How much a block counts as text; links count against it."""
    return max(0, len(block) - 2 * linked)


@lru_cache(maxsize=1 << 14)
def side_matter(names: str) -> tuple[bool, bool]:
    """Whether class, id and role names are those of side matter, and of reader comments."""
    words = set()
    for name in names.lower().split():
        parts = re.split(r"[-_]+", name)
        if parts[0] not in STATE_NAMES and parts[-1] not in STATE_NAMES:
            words |= {parts[0], parts[-1]}
    comments = not COMMENT_NAMES.isdisjoint(words)
    return comments or not SKIPPED_NAMES.isdisjoint(words), comments


def leave_out(page: Page, marked: list[tuple[int, ...]], within: list[tuple[int, ...]], comments: set[int]) -> None:
    """Drop what is in forms and in elements with the names of side matter.

    ``marked`` has these elements around each block, ``within`` around each container;
    ``comments`` are those of reader comments. They go if there is other text. Of the
    rest, one that holds most of that text stays, unless there is an article outside it.
    """
    plain = [plain_size(block, linked) for _, block, linked in page.blocks]
    if not any(n for n, marks in zip(plain, marked, strict=True) if comments.isdisjoint(marks)):
        comments = set()
    sizes = {m: 0 for marks in marked for m in marks}
    total = 0
    for n, marks in zip(plain, marked, strict=True):
        if comments.isdisjoint(marks):
            total += n
            for m in marks:
                sizes[m] += n
    articles = [k for k in page.articles if comments.isdisjoint(within[k])]
    dropped = comments | {m for m, n in sizes.items() if 2 * n <= total or any(m not in within[k] for k in articles)}
    page.blocks = [b for b, marks in zip(page.blocks, marked, strict=True) if dropped.isdisjoint(marks)]
    page.articles = {k for k in page.articles if dropped.isdisjoint(within[k])}
    page.paths = [p if dropped.isdisjoint(marks) else "" for p, marks in zip(page.paths, within, strict=True)]


def read_page(source: str | None) -> Page:
    """The blocks of a page outside menus and the like, with their containers."""
    page = Page()
    text = source or ""
    open_tags: list[tuple[str, bool, bool]] = []  # tag, whether it is a container, whether it is marked as side matter
    inside: tuple[int, ...] = ()
    marks: tuple[int, ...] = ()  # the open marked elements
    marked: list[tuple[int, ...]] = []  # those around each block
    within: list[tuple[int, ...]] = []  # and around each container
    n_marks = 0
    comments: set[int] = set()
    title_at = 0  # depth at which the header of an article was opened
    skipping = 0  # depth at which the left-out element was opened
    in_link, linked, at = 0, 0, 0
    parts: list[str] = []

    def end_block() -> None:
        nonlocal linked
        if parts:
            block = " ".join(html.unescape("".join(parts)).split())
            if block and (not title_at or any(t[0] in HEADINGS for t in open_tags[title_at:])):
                page.blocks.append((inside, block, linked))
                marked.append(marks)
            parts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal inside, marks, skipping, title_at
        for _, is_container, is_marked in open_tags[depth:]:
            if is_container:
                inside = inside[:-1]
            if is_marked:
                marks = marks[:-1]
        del open_tags[depth:]
        if skipping > depth:
            skipping = 0
        if title_at > depth:
            title_at = 0

    for match in _MARKUP.finditer(text):
        if match.start() > at and not skipping:
            parts.append(text[at : match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag == "a":
            in_link = int(not match[2])
        if tag not in INLINE:
            if not skipping:
                end_block()
        if match[2]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), -1)
            if depth >= 0:
                close(depth)
            continue
        if tag in VOID or tag in INLINE:
            continue
        if tag == "p" and open_tags and open_tags[-1][0] == "p":
            close(len(open_tags) - 1)
        names = " ".join(a or b or c for a, b, c in _CLASS.findall(match[4])) if match[4] else ""
        container = tag in CONTAINERS and not skipping
        named, discussion = side_matter(names) if names and tag != "body" else (False, False)
        side = not skipping and (tag == "form" or discussion or (named and tag not in ARTICLES))
        open_tags.append((tag, container, side))
        if side:
            marks = (*marks, n_marks)
            if discussion:
                comments.add(n_marks)
            n_marks += 1
        if container:
            step = tag + "".join(f".{x}" for x in sorted(set(re.sub(r"\d+", "#", names).split())))
            page.paths.append(f"{page.paths[inside[-1]]}/{step}" if inside else step)
            inside = (*inside, len(page.paths) - 1)
            within.append(marks)
            if tag in ARTICLES:
                page.articles.add(inside[-1])
        if not skipping and tag in SKIPPED_TAGS:
            if tag == "header" and any(t[0] == "article" for t in open_tags):
                title_at = title_at or len(open_tags)
            else:
                skipping = len(open_tags)
    if at < len(text) and not skipping:
        parts.append(text[at:])
    end_block()
    if n_marks:
        leave_out(page, marked, within, comments)
    return page


def fingerprint(block: str) -> int:
    return int.from_bytes(hashlib.blake2b(block.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def clear_article(page: Page) -> tuple[str, float]:
    """The path of the outermost article elements and the size of their unlinked text,
    if that is most of the page's; else an empty path."""
    total, articles = 0, {}
    for inside, block, linked in page.blocks:
        size = plain_size(block, linked)
        total += size
        outermost = next((page.paths[k] for k in inside if k in page.articles), None)
        if outermost and size:
            articles[outermost] = articles.get(outermost, 0) + size
    path, size = min(articles.items(), key=lambda v: (-v[1], v[0]), default=("", 0))
    return (path, float(size)) if 2 * size > total else ("", 0.0)


def best_path(page: Page, repeated: list[int] | None = None) -> tuple[str, float]:
    """The path of the container to read, and the size of the text that speaks for it.

    Without a clear article it is the smallest container of all unlinked text whose
    fingerprints are not in ``repeated``, or of all unlinked text if there is no other.
    """
    path, size = clear_article(page)
    if path:
        return path, size
    blocks = [(inside, block, plain_size(block, linked)) for inside, block, linked in page.blocks]
    blocks = [b for b in blocks if b[2]]
    known = set(repeated or ())
    blocks = [b for b in blocks if known and fingerprint(b[1]) not in known] or blocks
    common = None
    for inside, _, _ in blocks:
        common = inside if common is None else tuple(x for x, y in zip(common, inside, strict=False) if x == y)
    return (page.paths[common[-1]], float(sum(b[2] for b in blocks))) if common else ("", 0.0)


def main_text(page: Page, path: str | None, repeated: list[int] | None = None) -> str:
    """The blocks inside all containers of that path, or of the page's own best one."""
    if path not in page.paths:
        path = best_path(page, repeated)[0]
    if not path:
        return " ".join(block for _, block, _ in page.blocks)
    wanted = {k for k, p in enumerate(page.paths) if p == path}
    return " ".join(block for inside, block, _ in page.blocks if not wanted.isdisjoint(inside))


def host_of(url: Column) -> Column:
    """The host of a url in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def repeated_texts(pages: DataFrame) -> DataFrame:
    """_host, n_rows and repeated: fingerprints of the texts that many pages of a host have.

    Only pages without a clear article are looked at. As each text is on a fixed part of
    them at least, a host has no more than a few times the blocks of a page.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            read = [read_page(h) for h in batch.column("html").to_pylist()]
            found = [None if clear_article(p)[0] else sorted({fingerprint(b[1]) for b in p.blocks}) for p in read]
            yield pa.RecordBatch.from_arrays([batch.column("_host"), pa.array(found, pa.list_(pa.int64()))], ["_host", "blocks"])

    unclear = materialize(pages.select("_host", "html").mapInArrow(blocks, "_host string, blocks array<long>").where("blocks is not null"))
    n_pages = unclear.groupBy("_host").agg(F.count(F.lit(1)).alias("n_pages"))
    counts = unclear.select("_host", F.explode("blocks").alias("block")).groupBy("_host", "block").agg(F.count(F.lit(1)).alias("n"))
    often = (F.col("n") >= REPEATED_PAGES) & (F.col("n") >= F.col("n_pages") * REPEATED_SHARE)
    repeated = counts.join(n_pages, "_host").where(often).groupBy("_host").agg(F.collect_list("block").alias("repeated"))
    return pages.groupBy("_host").agg(F.count(F.lit(1)).alias("n_rows")).join(repeated, "_host", "left")


def host_layouts(pages: DataFrame) -> DataFrame:
    """_host, n_rows and _layout: the container path that most text of a host speaks for,
    and its repeated texts."""

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known = batch.column("repeated").to_pylist()
            best = [best_path(read_page(h), r) for h, r in zip(batch.column("html").to_pylist(), known, strict=True)]
            paths, scores = pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("_host"), paths, scores], ["_host", "path", "score"])

    hosts = materialize(repeated_texts(pages))
    votes = attach_lookup(pages, hosts, ["_host"], "repeated").select("_host", "html", "repeated")
    won = (
        votes.mapInArrow(voted, "_host string, path string, score double")
        .where("score > 0")
        .groupBy("_host", "path")
        .agg(F.sum("score").alias("score"))
        .groupBy("_host")
        .agg(F.max(F.struct("score", "path"))["path"].alias("path"))
    )
    return hosts.join(won, "_host", "left").select("_host", "n_rows", F.struct("path", "repeated").alias("_layout"))


def extract_main_text(pages: DataFrame, out_col: str = "text") -> DataFrame:
    """pages (with url and html) plus the main text of each in ``out_col``,
    which is replaced if it exists."""
    kept = [f for f in pages.schema.fields if f.name != out_col]
    names = [f.name for f in kept]
    # Numbered columns cannot clash with those added here.
    numbered = pages.select(*[pages[f"`{name}`"].alias(f"c{k}") for k, name in enumerate(names)])
    at = names.index("html")
    url, source = F.col(f"c{names.index('url')}"), F.col(f"c{at}")
    located = numbered.withColumns({"_host": host_of(url), "row_id": F.xxhash64(url, source)})
    layouts = materialize(host_layouts(located.select("_host", "row_id", source.alias("html"))))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *columns, paths, repeated = batch.columns
            rows = zip(columns[at].to_pylist(), paths.to_pylist(), repeated.to_pylist(), strict=True)
            texts = [main_text(read_page(h), p, r) for h, p, r in rows]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*names, out_col])

    found = attach_lookup(located, layouts, ["_host"], "_layout").select(*numbered.columns, "_layout.path", "_layout.repeated")
    return found.mapInArrow(extracted, T.StructType([*kept, T.StructField(out_col, T.StringType())]))


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: its main text and the length of that."""
    return extract_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
