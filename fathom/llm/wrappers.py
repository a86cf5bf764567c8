"""Extract the main text of web pages with wrappers inferred from pages of the same host.

A wrapper is a union-free regular expression over a page's tags and texts: a sequence in which a part may be optional
or repeated, and a text is either fixed or a slot. It is inferred by aligning one page after another with it. Where
both agree, the part stays; a part that only one side has becomes optional; neighbours of equal form become a repeated
group; texts that differ become a slot. Fixed texts that many pages share are the site's template, all else is content.

Pages of one shape are joined first, then the shapes in the order of their hashes. So the wrapper, and with it every text,
is the same however the pages are ordered or spread over files.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.staging import staged

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*/>|<(script|style|noscript|template|textarea|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)|<[!?][^>]*>?",
                    re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements within a line of text; they don't end a block. Links count as text too.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q rp rt ruby s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base col embed hr link meta param source track".split())
# Elements that end an open one of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Parts of pages that aren't the article, by element and by class, id or role. These are compared whole: "has-sidebar" is no sidebar.
_ASIDE_TAGS = frozenset("nav footer aside form head button dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disclaimer disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper comment-form comment-list comments-area comments-section cookie-banner cookie-bar cookie-consent "
    "cookie-notice cookie-popup disqus_thread footer-widgets main-menu main-nav main-navigation nav-bar nav-menu newsletter-signup page-footer "
    "post-navigation related-articles related-posts search-form share-buttons sharing-buttons side-bar site-footer site-nav site-navigation "
    "social-links social-share widget-area".split())
_MAIN_TAGS = frozenset(("article", "main"))
_MAIN_NAMES = frozenset(("main", "main-content"))
_NEVER_ASIDE = _MAIN_TAGS | {"html", "body"}
_TITLES = frozenset("h1 h2 h3 h4 h5 h6 address".split())
_BYLINES = frozenset("author byline dateline".split())
_MAX_UNIT = 4
#: Levels of blocks in a wrapper. Blocks below match none of its parts and keep their texts.
MAX_LEVELS = 100
#: Pages of a host that must share a text before it counts as template.
SHARED_PAGES = 5
#: Wrappers of one host are merged in steps, at most about this many in a row.
_FAN_IN = 64
#: Wrappers that are sent to every executor at most, in bytes; beyond that, they are joined by shuffling.
MAX_BROADCAST_BYTES = 32 << 20


class Node:
    """A block element: its form (tag and names), whether it is the article, a title or byline, or stands aside, and its texts and blocks in order."""

    __slots__ = ("tag", "form", "main", "aside", "title", "items")

    def __init__(self, tag: str, attributes: str = ""):
        names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
        whole = names.split()
        self.tag, self.form, self.items = tag, " ".join([tag, *sorted(set(re.findall(r"[a-z]+", names)))]), []
        self.main = tag in _MAIN_TAGS or not _MAIN_NAMES.isdisjoint(whole)
        self.title = tag in _TITLES or not _BYLINES.isdisjoint(self.form.split())
        self.aside = tag not in _NEVER_ASIDE and (tag in _ASIDE_TAGS or not _ASIDE_NAMES.isdisjoint(whole))


def parse_page(page: str) -> Node:
    """Blocks of a page. Scripts, styles, comments and inline markup are left out; unclosed elements end with their parent."""
    root = Node("page")
    open_, names = [root], Counter()

    def close(depth: int) -> None:
        names.subtract(node.tag for node in open_[depth:])
        del open_[depth:]

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            _add_text(open_[-1], page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in _INLINE:
            if tag in ("br", "img"):
                _add_text(open_[-1], " ")
        elif token[2]:
            if names[tag] > 0:
                close(next(i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag))
        else:
            if open_[-1].tag == "p" or open_[-1].tag in _CLOSES.get(tag, ()):
                close(len(open_) - 1)
                if tag == "tr" and open_[-1].tag == "tr":
                    close(len(open_) - 1)
            node = Node(tag, token[4])
            open_[-1].items.append(node)
            if tag not in _VOID:
                open_.append(node)
                names[tag] += 1
    _add_text(open_[-1], page[at:])
    return root


def _add_text(node: Node, text: str) -> None:
    if node.items and isinstance(node.items[-1], str):
        node.items[-1] += text
    else:
        node.items.append(text)


def clean(text: str) -> str:
    """Character references decoded, white space turned into single spaces and trimmed."""
    return " ".join(html.unescape(text).split())


# A wrapper is [form, text, parts, flags, pages]: text is "" (none), a hash (fixed), "*" with a hash (differs within a page, but not
# from page to page) or None (a slot); flags has for each part "1" (once), "?" (optional), "+" (repeated) or "*" (both);
# pages counts the pages that have the part.

def _own_text(node: Node) -> str:
    """Hash of a block's texts without those of the blocks inside; empty if it has none."""
    text = "\n".join(t for item in node.items if isinstance(item, str) and (t := clean(item)))
    return xxhash.xxh64_hexdigest(text.encode("utf-8", "replace")) if text else ""


def page_wrapper(node: Node, levels: int = MAX_LEVELS) -> list:
    """The wrapper that matches one page: all texts fixed, neighbours of equal form folded into repeated groups."""
    parts = [page_wrapper(item, levels - 1) for item in node.items if not isinstance(item, str)] if levels else []
    return [node.form, _own_text(node), *fold(parts, "1" * len(parts)), 1]


def _shape(wrapper: list) -> str:
    """All of a wrapper but its texts and counts."""
    return f"{wrapper[0]}{wrapper[3]}({','.join(map(_shape, wrapper[2]))})"


def _flag(optional: bool, repeated: bool) -> str:
    return "*" if optional and repeated else "?" if optional else "+" if repeated else "1"


def _alike(a: list, b: list) -> bool:
    """Whether two neighbours can be rounds of one repeated group: of one form, and with a form in common inside, if any."""
    inside = {p[0] for p in a[2]}, {p[0] for p in b[2]}
    return a[0] == b[0] and (not any(inside) or not inside[0].isdisjoint(inside[1]))


def fold(parts: list, flags: str) -> tuple[list, str]:
    """Fold neighbouring groups of one to _MAX_UNIT alike parts into one repeated group."""
    for unit in range(1, _MAX_UNIT + 1):
        done, marks = [], []
        for part, flag in zip(parts, flags):
            done.append(part)
            marks.append(flag)
            if len(done) >= 2 * unit and all(_alike(done[-i], done[-i - unit]) for i in range(1, unit + 1)):
                group, group_marks = done[-unit:], marks[-unit:]
                del done[-unit:], marks[-unit:]
                for i in range(unit):
                    at = len(done) - unit + i
                    done[at] = align(done[at], group[i], one_page=True)
                    marks[at] = _flag(marks[at] in "?*" and group_marks[i] in "?*", True)
        parts, flags = done, "".join(marks)
    return parts, flags


def align(a: list, b: list, one_page: bool = False) -> list:
    """The wrapper that matches whatever either of two wrappers of one form matches. one_page: both are parts of the same page."""
    text = a[1] if a[1] == b[1] else None
    if one_page and None not in (a[1], b[1]) and a[1] != b[1]:
        text = "*" + xxhash.xxh64_hexdigest(f"{a[1]} {b[1]}")
    pages = max(a[4], b[4]) if one_page else a[4] + b[4]
    forms_a, forms_b = [p[0] for p in a[2]], [p[0] for p in b[2]]
    if forms_a == forms_b:
        flags = "".join(_flag(x in "?*" or y in "?*", x in "+*" or y in "+*") for x, y in zip(a[3], b[3]))
        return [a[0], text, [align(x, y, one_page) for x, y in zip(a[2], b[2])], flags, pages]
    parts, flags = [], []
    for change, a1, a2, b1, b2 in SequenceMatcher(None, forms_a, forms_b, autojunk=False).get_opcodes():
        if change == "equal":
            for i, j in zip(range(a1, a2), range(b1, b2)):
                parts.append(align(a[2][i], b[2][j], one_page))
                flags.append(_flag(a[3][i] in "?*" or b[3][j] in "?*", a[3][i] in "+*" or b[3][j] in "+*"))
        else:
            for side, low, high in ((a, a1, a2), (b, b1, b2)):
                parts += side[2][low:high]
                flags += [_flag(True, f in "+*") for f in side[3][low:high]]
    return [a[0], text, *fold(parts, "".join(flags)), pages]


def _mains(root: Node, within_aside: bool = False) -> list[Node]:
    """The outermost article or main elements; those within parts that stand aside only if asked for."""
    found, todo = [], [root]
    while todo:
        for item in todo.pop().items:
            if not isinstance(item, str) and (within_aside or not item.aside):
                (found if item.main and not item.aside else todo).append(item)
    return found


def _matches(node: Node, own: list | None) -> list[list | None]:
    """For each item of a node, the wrapper's part that matches it. Parts come in the wrapper's order; a repeated one may match again."""
    found, at = [], 0
    for item in node.items:
        part = None
        if own is not None and not isinstance(item, str):
            place = next((i for i in chain(range(at, len(own[2])), range(at)) if own[2][i][0] == item.form), None)
            if place is not None:
                part, at = own[2][place], place if own[3][place] in "+*" else place + 1
        found.append(part)
    return found


def _without_ending(blocks: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
    """An article without the template texts at its end, unless they make up most of it."""
    end = len(blocks)
    while end and blocks[end - 1][1]:
        end -= 1
    size = sum(len(text) for text, _ in blocks[:end])
    return blocks[:end] if size >= sum(len(text) for text, _ in blocks[end:]) else blocks


def main_text(page: str, wrapper: list | None) -> str:
    """Blocks of the article, one per line.

    Parts that stand aside (menus, notices, adverts, comments and the like) are left out. The page is also matched with its
    host's wrapper: a fixed text that at least SHARED_PAGES pages have is template, unless it is a title or byline. Where
    the page marks its article, all of that is taken but template texts after the last other one ("read our other stories").
    An article within a part that stands aside counts only if there is no other. Where nothing is marked, the whole page
    is taken without its template texts; h1 is the only heading that is never one. If nothing else is left, they are taken too.
    """
    root = parse_page(page)
    mains = _mains(root) or _mains(root, within_aside=True)
    marked = set(map(id, mains))
    blocks: list[tuple[str, bool]] = []
    todo: list[tuple] = [(root, wrapper, not mains)]  # what is still to be read, in reverse; a number ends the article that began there
    while todo:
        item, own, inside = todo.pop()
        if isinstance(item, int):
            blocks[item:] = _without_ending(blocks[item:])
        elif isinstance(item, str):
            if text := clean(item):
                blocks.append((text, own))
        else:
            if id(item) in marked:
                inside = True
                todo.append((len(blocks), None, True))
            title = item.title and (bool(mains) or item.tag[0] != "h" or item.tag == "h1")
            template = inside and not title and own is not None and own[4] >= SHARED_PAGES and bool(own[1]) and own[1] == _own_text(item)
            for child, part in reversed(list(zip(item.items, _matches(item, own)))):
                if isinstance(child, str):
                    if inside:
                        todo.append((child, template, True))
                elif id(child) in marked or not inside or not child.aside and not (child.tag == "header" and not mains):
                    todo.append((child, part, inside))
    if not mains:
        blocks = [b for b in blocks if not b[1]] or blocks
    return "\n".join(text for text, _ in blocks)


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


_PARTIAL = "host string, shape long, wrapper string"


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host and group, from rows sorted by host, group and shape. Rows of one shape are joined before they meet the others."""
    def row(key: tuple, found: list | None, same: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"host": [key[0]], "shape": [key[1]], "wrapper": [json.dumps(align(found, same) if found else same)]})

    key, shape, found, same = None, None, None, None
    for batch in batches:
        for host, group, new_shape, wrapper in zip(*(column.to_pylist() for column in batch.columns)):
            wrapper = json.loads(wrapper)
            if key != (host, group):
                if key is not None:
                    yield row(key, found, same)
                key, shape, found, same = (host, group), new_shape, None, wrapper
            elif shape == new_shape:
                same = align(same, wrapper)
            else:
                found, shape, same = align(found, same) if found else same, new_shape, wrapper
    if key is not None:
        yield row(key, found, same)


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One wrapper per host (``host, wrapper`` as JSON), aligned over all its pages. Pages without a host belong to no site and have none.

    Every task joins the pages of one shape that it reads. A host's shapes are then merged in three steps, in groups by
    their hash, so that a host with very many pages isn't any task's work alone.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], list] = {}
        size = 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"host": [h for h, _ in found], "shape": [s for _, s in found], "wrapper": [json.dumps(w) for w in found.values()]})

        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                wrapper = page_wrapper(parse_page(page.as_py() or ""))
                shape = _shape(wrapper)
                key = host, xxhash.xxh64_intdigest(shape.encode("utf-8", "replace")) >> 1
                if key not in found:
                    size += len(shape)
                found[key] = align(found[key], wrapper) if key in found else wrapper
                if size > 4 << 20:
                    yield rows()
                    found, size = {}, 0
        if found:
            yield rows()

    merged = pages.select(host_of(F.col(url_col)).alias("host"), html_col).filter("host <> ''").mapInArrow(read, _PARTIAL)
    for groups in (_FAN_IN ** 2, _FAN_IN, 1):
        grouped = merged.select("host", (F.col("shape") % groups).alias("group"), "shape", "wrapper")
        merged = grouped.repartition("host", "group").sortWithinPartitions("host", "group", "shape").mapInArrow(_merge_sorted, _PARTIAL)
    return merged.select("host", "wrapper")


def extract_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All pages with their columns and the main text in ``main_text``; empty if a page has none or is null."""
    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known: dict[str | None, list | None] = {None: None}
        for htmls, wrappers in batches:
            texts = []
            for page, wrapper in zip(htmls.to_pylist(), wrappers.to_pylist()):
                if wrapper not in known:
                    known[wrapper] = json.loads(wrapper)
                texts.append(main_text(page or "", known[wrapper]))
            yield pa.array(texts, type=pa.string())

    wrappers = staged(infer_wrappers(pages, url_col, html_col).select(F.col("host").alias("__host"), F.col("wrapper").alias("__wrapper")), "wrappers")
    size = wrappers.agg(F.sum(F.length("__host") + F.length("__wrapper"))).first()[0] or 0
    if size <= MAX_BROADCAST_BYTES:  # else whole pages are shuffled by host
        wrappers = F.broadcast(wrappers)
    joined = pages.join(wrappers, host_of(F.col(url_col)) == F.col("__host"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in pages.columns if c != "main_text"],
                         extract.asNondeterministic()(F.col(html_col), F.col("__wrapper")).alias("main_text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_texts(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
