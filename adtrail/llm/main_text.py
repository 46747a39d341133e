"""Main text of web pages, by wrapper induction over the pages of a host.

Every page of a host is aligned with one model page by simple tree matching.
Text that stands in the same slot of nearly all of them belongs to the site's
template; slots whose text varies are content. Elements that never hold an article, such as menus and
forms, are left out by their names, also on hosts with a single page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape
from itertools import chain, count, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from zstandard import compress, decompress

from adtrail.llm.staging import stage
from adtrail.llm.words import column_bytes

#: A host's model page is the median in length of so many different pages, those with the lowest hashes.
MODEL_CHOICE = 256
#: Pages whose own text has fewer bytes, such as a date, count as copies of one page.
OWN_BYTES = 24
#: A text is template if it stands in at least so many different pages and in this share of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 4, 0.8
#: A host with over this share of all pages is spread over tasks.
LARGE_HOST = 0.001

#: Elements whose content isn't markup, and those that have no content.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run within a line of text and don't divide it.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "ruby", "rb", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "nobr",
}
#: Elements, roles and words of class names or ids that mark what surrounds an article.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "template", "dialog", "menu", "svg", "object", "canvas", "audio", "video"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Words that say nothing about what an element holds. A class name marks surroundings if it has no other words than
#: these and those above, so that "share-price", "no-sidebar" and "content-sidebar-wrap" don't.
PLAIN_NAMES = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "global", "icons", "inner", "item", "items", "left", "links",
    "list", "main", "outer", "page", "panel", "posts", "primary", "right", "secondary", "section", "signup", "site", "slot", "sticky", "top",
    "unit", "wrapper",
}
#: What one open element closes when it starts.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LIMITS = {"ul", "ol", "dl", "table", "select"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


class Node:
    """An element that divides text, or a run of text."""

    __slots__ = ("name", "children", "text", "article")

    def __init__(self, name: str, article: bool = False, text: str = ""):
        self.name, self.children, self.text, self.article = name, [], text, article


def _names_furniture(name: str) -> bool:
    words = {word for word in re.split(r"[_\d-]+", name) if word}
    return not words.isdisjoint(NAMES) and words <= NAMES | PLAIN_NAMES


def _kind(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element surrounds the article, and whether it is one."""
    surrounds, article = name in FURNITURE or name == "header" and not in_article, name in ("article", "main")
    for key, *values in _ATTRIBUTE.findall(attributes):
        words = "".join(values).lower()
        key = key.lower()
        if key == "role":
            surrounds |= words in ROLES
            article |= words in ("main", "article")
        elif key == "itemprop":
            article |= words == "articlebody"
        elif key == "hidden":
            surrounds = True
        elif key in ("class", "id") and name not in ("html", "body", "article", "main"):
            surrounds |= any(_names_furniture(word) for word in words.split())
        elif key in ("class", "id"):
            surrounds |= name == "article" and "comment" in words
    return surrounds, article


def parse(html: str) -> Node:
    """Tree of the dividing elements of a page and its runs of text, without what surrounds articles.

    Missing and surplus end tags are tolerated as in browsers.
    """
    root = Node("page")
    stack: list[tuple[str, Node | None]] = [("", root)]  # None below what is left out
    parts: list[str] = []
    at = 0

    def end_text() -> None:
        if parts:
            node, text = stack[-1][1], " ".join(unescape("".join(parts)).split())
            parts.clear()
            if node and text:
                node.children.append(Node("", node.article, text))

    while found := _MARKUP.search(html, at):
        node = stack[-1][1]
        if node and found.start() > at:
            parts.append(html[at : found.start()])
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
        elif name in INLINE and (closing or not attributes or not _kind(name, attributes, True)[0]):
            if closing and any(open_ == name for open_, _ in stack):  # one that was left out
                end_text()
                while stack.pop()[0] != name:
                    pass
        elif closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    end_text()
                    del stack[i:]
                    break
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        else:
            end_text()
            if name in VOID:
                continue
            closes = CLOSES.get(name, ()) if name in CLOSES else {"p"}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in closes:
                    del stack[i:]
                    if name not in ("tr", "td", "th"):
                        break
                elif stack[i][0] in LIMITS or closes == {"p"} and stack[i][0] not in ("", "p"):
                    break
            node = stack[-1][1]
            if node:
                surrounds, article = _kind(name, attributes, node.article)
                child = None if surrounds else Node(name, node.article or article)
                if child:
                    node.children.append(child)
                node = child
            stack.append((name, node))
    if stack[-1][1]:
        parts.append(html[at:])
    end_text()
    return root


def texts(node: Node) -> Iterator[Node]:
    """Runs of text in page order."""
    waiting = [node]
    while waiting:
        node = waiting.pop()
        if node.text:
            yield node
        waiting += reversed(node.children)


class _Row:
    """Children of an element as arrays: their names and texts, and those of an only child that holds no other."""

    def __init__(self, nodes: list[Node], number: Callable[[str], int]):
        only = [n.children[0] if n.children else Node("") for n in nodes]
        self.nested = [len(n.children) > 1 or bool(o.children) for n, o in zip(nodes, only, strict=True)]
        self.those_nested = [(i, n) for i, n in enumerate(nodes) if self.nested[i]]
        self.parts = np.array([
            (number(n.name), number(n.text), bool(n.children), number(o.name), number(o.text)) for n, o in zip(nodes, only, strict=True)
        ]).T

    def weights(self, i: int, other: _Row) -> np.ndarray:
        """Size of the matching of child ``i`` with each of the other element's, as far as neither is nested."""
        (name, text, parent, own_name, own_text), (names, texts_, parents, own_names, own_texts) = self.parts[:, i], other.parts
        below = np.where(own_names == own_name, 1 + (own_texts == own_text), 0)
        return np.where(names == name, 1 + np.where(parents & parent, below, texts_ == text), 0)


def align(a: Node, b: Node) -> dict[Node, Node]:
    """Simple tree matching: the largest ordered matching of equal elements from the root down, as text of ``a`` to text of ``b``.

    Equal texts count twice, so that a template's texts find each other. Trees
    may be of any depth.
    """
    numbers: dict[str, int] = defaultdict(count().__next__)
    known: dict[tuple[Node, Node], tuple[int, list[tuple[Node, Node]]]] = {}
    rows: dict[Node, _Row] = {}
    waiting = [(a, b)] if a.name == b.name and a.children and b.children else []
    while waiting:
        x, y = waiting[-1]
        for node in (x, y):
            if node not in rows:
                rows[node] = _Row(node.children, numbers.__getitem__)
        nested = [
            (i, j) for i, u in enumerate(x.children) for j, v in (enumerate(y.children) if rows[x].nested[i] else rows[y].those_nested)
            if u.name == v.name and u.children and v.children
        ]
        open_ = [(x.children[i], y.children[j]) for i, j in nested if (x.children[i], y.children[j]) not in known]
        if open_:
            waiting += open_
            continue
        waiting.pop()
        sizes = defaultdict(list)
        for i, j in nested:
            sizes[i].append((j, known[x.children[i], y.children[j]][0]))
        table = np.zeros((len(x.children) + 1, len(y.children) + 1), np.int32)
        for i in range(len(x.children)):
            weights = rows[x].weights(i, rows[y])
            for j, size in sizes[i]:
                weights[j] = size
            np.maximum.accumulate(np.maximum(table[i, 1:], table[i, :-1] + weights), out=table[i + 1, 1:])
        i, j, chosen = len(x.children), len(y.children), []
        while i and j:
            if table[i, j] == table[i - 1, j]:
                i -= 1
            elif table[i, j] == table[i, j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                chosen.append((x.children[i], y.children[j]))
        known[x, y] = 1 + int(table[-1, -1]), chosen

    matched, waiting = {}, [(a, b)]
    while waiting:
        x, y = waiting.pop()
        if x.text and y.text:
            matched[x] = y
        if (x, y) in known:
            waiting += known[x, y][1]
        elif x.children and y.children and x.children[0].name == y.children[0].name:  # an only child each
            waiting.append((x.children[0], y.children[0]))
    return matched


def _blocks(html: str, model: Node | None, slots: dict[Node, int]) -> tuple[list[int], list[str]]:
    """Slots in the model page (-1 for none) and texts of a page's blocks. A page with article elements is cut down to them."""
    tree = parse(html)
    found = list(texts(tree))
    if any(b.article for b in found):
        found = [b for b in found if b.article]
    aligned = align(tree, model) if model and found else {}
    return [slots.get(aligned.get(b), -1) for b in found], [b.text for b in found]


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with their markup compressed, which makes dealing them to tasks cheaper."""
    for batch in batches:
        html = pa.array([compress(text, 3) for text in column_bytes(batch, "html")], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("html"), "html", html)


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of all pages. A host's first row may be its model page; else all its pages are here and one of them is chosen."""
    rows = ((*row[:-1], decompress(row[-1]).decode()) for batch in batches for row in batch.itertuples(index=False, name=None))
    for (host, _), pages in groupby(rows, key=lambda row: row[:2]):
        first, different = [], {}
        for row in pages:  # in order of their hashes, so copies follow each other and share one string
            page = different.setdefault(row[3], row[-1])
            first.append((*row[:-1], page))
            if row[2] or len(different) > MODEL_CHOICE:
                break
        if first[0][2]:
            html = first.pop()[-1]
        else:
            choice = sorted((len(html), key) for key, html in islice(different.items(), MODEL_CHOICE) if html)
            html = different[choice[(len(choice) - 1) // 2][1]] if len(first) >= TEMPLATE_PAGES and choice else None
        model = parse(html) if html else None
        slots = {node: i for i, node in enumerate(texts(model))} if model else {}
        pages = chain(first, pages)
        while run := list(islice(pages, 64)):
            found = [_blocks(row[-1] or "", model, slots) for row in run]
            yield pd.DataFrame({
                "host": host, "page_id": [row[4] for row in run], "url": [row[5] for row in run],
                "slots": [f[0] for f in found], "texts": [f[1] for f in found],
            })


def _model_pages(pages: DataFrame, large: DataFrame) -> DataFrame:
    """``host`` and ``html`` of the model page of each large host."""
    pages = pages.where("html != ''").join(F.broadcast(large), "host").withColumn("key", F.xxhash64("html"))
    different = pages.select("host", "key", F.length("html").alias("size")).distinct()
    host = Window.partitionBy("host")
    chosen = (
        different.withColumn("place", F.row_number().over(host.orderBy("key"))).where(F.col("place") <= MODEL_CHOICE)
        .select("host", "key", F.row_number().over(host.orderBy("size", "key")).alias("rank"), F.count("*").over(host).alias("of"))
        .where("rank = (of + 1) div 2").select("host", "key")
    )
    return pages.join(F.broadcast(chosen), ["host", "key"]).groupBy("host").agg(F.min("html").alias("html"))


def _key(block: Column) -> Column:
    return F.xxhash64(block["slots"], block["texts"])


def _templates(placed: DataFrame) -> DataFrame:
    """``host`` and ``fixed``, the keys of its template's blocks.

    Pages are told apart by the text that isn't common to the host, so copies
    of an article count as one page however much surrounds it.
    """
    marks = F.transform(F.arrays_zip("slots", "texts"), lambda b: F.struct(
        _key(b).alias("key"), (b["slots"] >= 0).alias("placed"), F.octet_length(b["texts"]).alias("size")))
    pages = placed.where(F.size("texts") > 0).select("host", F.array_distinct(marks).alias("marks")).distinct()

    def frequent(blocks: DataFrame, sizes: DataFrame, name: str) -> DataFrame:
        """By host, the keys that stand in enough of its ``n`` pages."""
        counts = blocks.groupBy("host", "key").agg(F.count("*").alias("found")).where(F.col("found") >= TEMPLATE_PAGES)
        enough = counts.join(sizes, "host").where(F.col("found") >= TEMPLATE_SHARE * F.col("n"))
        return stage(enough.groupBy("host").agg(F.collect_set("key").alias(name)), "templates")

    blocks = pages.select("host", F.explode("marks").alias("m")).where("m.placed").select("host", "m.key")
    common = frequent(blocks, pages.groupBy("host").agg(F.count("*").alias("n")), "common")

    own = F.filter("marks", lambda m: ~F.array_contains("common", m["key"]))
    size = F.aggregate("own", F.lit(0), lambda total, m: total + m["size"])
    told = pages.join(common, "host").withColumn("own", own).select(
        "host", F.when(size >= OWN_BYTES, F.xxhash64("own.key")).otherwise(0).alias("version"),
        F.array_intersect("marks.key", "common").alias("shared"),
    )
    versions = told.select("host", "version").distinct().groupBy("host").agg(F.count("*").alias("n"))
    return frequent(told.select("host", "version", F.explode("shared").alias("key")).distinct(), versions, "fixed")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each row of ``pages``.

    ``pages`` has these and ``html``. The text is the page's blocks without the
    host's template, joined by one space. It is empty for NULL or empty pages
    and for those without any. Pages without a host form a group of their own.
    Repeated rows each get their text, and pages may be of any length and depth.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select(host.alias("host"), "page_id", "url", "html")
    sizes = pages.groupBy("host").agg(F.count("*").alias("n"))
    share = (sizes.agg(F.sum("n")).first()[0] or 0) * LARGE_HOST
    parts = F.greatest(F.ceil(F.col("n") / F.lit(share)) / 4, F.lit(1)).cast("long")
    large = sizes.where(F.col("n") > share).select("host", parts.alias("parts"))  # fewer than 1 / LARGE_HOST rows
    part = F.pmod(F.xxhash64("page_id"), F.coalesce("parts", F.lit(1)))
    dealt = pages.join(F.broadcast(large), "host", "left").select("host", part.alias("part"), F.lit(False).alias("model"), F.xxhash64("html").alias("key"), "page_id", "url", "html")
    models = _model_pages(pages, large).join(F.broadcast(large), "host").select(
        "host", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("model"), F.lit(0).cast("long").alias("key"),
        F.lit(None).cast("long").alias("page_id"), F.lit(None).cast("string").alias("url"), "html",
    )
    placed = stage(
        dealt.union(models).mapInArrow(_compressed, "host string, part long, model boolean, key long, page_id long, url string, html binary")
        .repartition("host", "part").sortWithinPartitions("host", "part", F.desc("model"), "key", "page_id")
        .mapInPandas(_place, "host string, page_id long, url string, slots array<int>, texts array<string>"),
        "page_blocks",
    )
    fixed = F.coalesce("fixed", F.array().cast("array<long>"))
    content = F.filter(F.arrays_zip("slots", "texts"), lambda b: ~F.array_contains(fixed, _key(b)))
    return placed.join(_templates(placed), "host", "left").select(
        "page_id", "url", F.array_join(F.transform(content, lambda b: b["texts"]), " ").alias("text")
    )
