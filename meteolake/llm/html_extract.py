"""Main text of web pages by wrappers learnt for each host.

Pages of one host share a template.  Each page's DOM tree is reduced to its
slots (elements of the same kind under the same parent count as one), and the
trees of a host are aligned by simple tree matching.  A slot whose text is the
same on every page belongs to the template, varying slots hold content, and
the wrapper names the part of the tree that holds the article.  Parts that are
never article text (menus, footers, adverts, forms, comments and so on) are
recognised by their elements and class names while parsing.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored
from meteolake.llm.url_filter import host_and_path

#: Comments, elements without markup inside, and tags with quoted attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|template|noscript|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br img wbr".split())
#: Elements that an opening element of the same kind closes.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NEVER_TEXT = frozenset("head nav footer aside form button select menu dialog canvas object".split())
NEVER_TEXT_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs footer contentinfo sidebar aside complementary widget cookie cookies consent gdpr "
    "notice notices alert banner popup modal newsletter subscribe subscription ad ads advert adverts advertisement advertising sponsor sponsored "
    "promo comment comments disqus reply replies respond social share sharing related recommended pagination pager toolbar masthead login signup search".split()
)
#: Deeper or further slots are counted with their parent, but an article always has a slot of its own.
DEPTH, SLOTS = 40, 400


class Page:
    """The slots of a page and its blocks of text in page order."""

    def __init__(self, source: str):
        self.slots: list[tuple[int, str]] = [(-1, "page")]
        self.blocks: list[tuple[int, str]] = []
        self._children: dict[tuple[int, str], int] = {}
        self._parse(source)

    def _slot(self, parent: int, name: str, depth: int) -> int:
        known = self._children.get((parent, name)) if depth <= DEPTH else None
        if known is None and (depth > DEPTH or len(self.slots) >= SLOTS):
            name = name.split(" ")[0]
            if name not in ("article", "main") or self._inside(parent):
                return parent
            known = self._children.get((parent, name))
        if known is None:
            known = self._children[parent, name] = len(self.slots)
            self.slots.append((parent, name))
        return known

    def _inside(self, slot: int) -> bool:
        """Whether a slot lies in an article."""
        while slot > 0:
            slot, name = self.slots[slot]
            if name.split(" ")[0] in ("article", "main"):
                return True
        return False

    def _parse(self, source: str) -> None:
        # An open element: its tag, its slot, whether its text is left out.
        stack: list[tuple[str, int, bool]] = [("", 0, False)]
        text: list[str] = []

        def flush() -> None:
            if text:
                block = " ".join(html.unescape("".join(text)).split())
                if block:
                    self.blocks.append((stack[-1][1], block))
                text.clear()

        def close(k: int) -> None:
            if any(tag not in INLINE for tag, _, _ in stack[k:]):
                flush()
            del stack[k:]

        at = 0
        for m in MARKUP.finditer(source):
            if m.start() > at and not stack[-1][2]:
                text.append(source[at : m.start()])
            at = m.end()
            tag = m[3]
            if tag is None:
                continue
            tag = tag.lower()
            if m[2]:
                k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
                if k:
                    close(k)
                continue
            if tag in INLINE:
                if tag == "br" or tag == "wbr":
                    if tag == "br" and not stack[-1][2]:
                        text.append(" ")
                    continue
            else:
                flush()
                ended = CLOSED_BY_NEXT.get(tag, ())
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == "p" or stack[k][0] in ended:
                        close(k)
                        break
                    if stack[k][0] not in INLINE:
                        break
            if tag in VOID:
                continue
            names = " ".join(filter(None, (x for found in NAMES.findall(m[4]) for x in found))).lower() if m[4] else ""
            words = set(re.split(r"[^a-z]+", names))
            inside = any(t in ("article", "main") for t, _, _ in stack)
            out = stack[-1][2] or tag in NEVER_TEXT or tag == "header" and not inside
            out = out or tag not in ("html", "body") and bool(words & NEVER_TEXT_NAMES or "header" in words and not inside)
            slot = stack[-1][1]
            if not out and tag not in INLINE:
                slot = self._slot(slot, f"{tag} {re.sub('[0-9]+', '0', names)}".strip(), len(stack))
            if out and not stack[-1][2] and tag not in INLINE:
                flush()
            stack.append((tag, slot, out))
        if at < len(source) and not stack[-1][2]:
            text.append(source[at:])
        flush()

    def kind(self) -> str:
        """The page's tree of slots as text, equal for pages built alike."""
        return "\n".join(f"{parent}\t{name}" for parent, name in self.slots)


def tree_of(kind: str) -> list[tuple[int, str]]:
    return [(int(parent), name) for parent, _, name in (line.partition("\t") for line in kind.split("\n"))]


@lru_cache(maxsize=10_000)
def aligned(kind: str, other: str) -> dict[int, int]:
    """Simple tree matching: the slots of ``kind`` that correspond to slots of ``other``.

    Two trees match if their roots have the same element; the children are
    matched in order so that as many slots as possible correspond.
    """
    if kind == other:
        return {k: k for k in range(kind.count("\n") + 1)}
    trees = tree_of(kind), tree_of(other)
    children: tuple[dict, dict] = defaultdict(list), defaultdict(list)
    for tree, below in zip(trees, children):
        for k, (parent, _) in enumerate(tree):
            below[parent].append(k)

    def match(a: int, b: int) -> tuple[int, dict[int, int]]:
        if trees[0][a][1].split(" ")[0] != trees[1][b][1].split(" ")[0]:
            return 0, {}
        one, two = children[0][a], children[1][b]
        best: list[tuple[int, tuple]] = [(0, ())] * (len(two) + 1)
        for x in one:
            row = [(0, ())]
            for j, y in enumerate(two):
                size, pairs = match(x, y)
                same = trees[0][x][1] == trees[1][y][1]
                took = (best[j][0] + 2 * size + same, (best[j][1], pairs)) if size else (0, ())
                row.append(max(took, best[j + 1], row[j], key=lambda option: option[0]))
            best = row
        found, chain = {a: b}, best[-1][1]
        while chain:
            chain, pairs = chain
            found |= pairs
        return 1 + best[-1][0], found

    return match(0, 0)[1]


def learn_wrapper(slots: pd.DataFrame) -> pd.DataFrame:
    """The wrapper of one host from the slots of its usual page.

    ``slots`` has a row for each slot: least and greatest hash of its text,
    its characters and its pages, over all pages of the host.
    """
    usual = slots["usual"].iloc[0]
    tree = tree_of(usual)
    low, high, size, seen = (dict(zip(slots["slot"], slots[c].tolist())) for c in ("low", "high", "chars", "pages"))
    constant = {k for k in seen if low[k] == high[k] and seen[k] > 1}
    below = dict(size)
    for k in range(len(tree) - 1, 0, -1):
        below[tree[k][0]] = below.get(tree[k][0], 0) + below.get(k, 0)
    for wanted in ("article", "main"):
        roots = [k for k, (_, name) in enumerate(tree) if name.split(" ")[0] == wanted and below.get(k)]
        if roots:
            break
    else:  # the smallest part of the page with most of the text
        roots = [max((k for k in range(len(tree)) if 10 * below.get(k, 0) >= 7 * below.get(0, 0)), default=0)]
    inside: set[int] = set()
    for k, (parent, _) in enumerate(tree):
        if k in roots or parent in inside:
            inside.add(k)
    # If nothing varies the pages are copies of each other, not all template.
    varying = {k for k in seen if k in inside and k not in constant}
    template = sorted(constant & inside) if varying else []
    return pd.DataFrame({"host": [slots["host"].iloc[0]], "usual": [usual], "inside": [sorted(inside)], "template": [template]})


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, usual, inside, template) for every host of ``pages`` (host, html)."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str, int], list[int]] = {}
        for batch in batches:
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = Page(source.as_py())
                kind, texts = page.kind(), defaultdict(list)
                for slot, block in page.blocks:
                    texts[slot].append(block)
                for slot, blocks in texts.items() or [(0, [""])]:
                    text = "\n".join(blocks)
                    mark = xxhash.xxh64_intdigest(text) >> 1
                    so_far = found.setdefault((host, kind, slot), [mark, mark, 0, 0])
                    so_far[:] = min(so_far[0], mark), max(so_far[1], mark), so_far[2] + len(text), so_far[3] + 1
            if len(found) > 50_000:
                yield table(found)
                found = {}
        yield table(found)

    def table(found: dict) -> pa.RecordBatch:
        keys, values = list(zip(*found)) or [(), (), ()], list(zip(*found.values())) or [(), (), (), ()]
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*keys, *values], kinds)], ["host", "kind", "slot", "low", "high", "chars", "pages"])

    counted = (
        pages.select("host", "html")
        .mapInArrow(slots, "host string, kind string, slot int, low long, high long, chars long, pages long")
        .groupBy("host", "kind", "slot")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("chars").alias("chars"), F.sum("pages").alias("pages"))
    )
    # A row for each kind of page, with its slots; each is aligned with the host's most frequent kind.
    slot = F.struct("slot", "low", "high", "chars", "pages")
    kinds = stored(counted.groupBy("host", "kind").agg(F.max("pages").alias("seen"), F.collect_list(slot).alias("slots")), "page-kinds")
    usual = kinds.groupBy("host").agg(F.min(F.struct(-F.col("seen"), "kind"))["kind"].alias("usual"))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [aligned(kind, usual) for kind, usual in zip(batch.column("kind").to_pylist(), batch.column("usual").to_pylist())]
            found = pa.array([list(place.items()) for place in places], pa.map_(pa.int32(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("host"), found, batch.column("slots")], ["host", "places", "slots"])

    rows = kinds.join(usual, "host").select("host", "usual", "kind", "slots")
    placed = rows.mapInArrow(matched, f"host string, places map<int,int>, slots {kinds.schema['slots'].dataType.simpleString()}")
    placed = placed.select("host", "places", F.explode("slots").alias("own")).select("host", F.col("places")[F.col("own.slot")].alias("slot"), "own.low", "own.high", "own.chars", "own.pages")
    summed = placed.where("slot IS NOT NULL").groupBy("host", "slot").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("chars").alias("chars"), F.sum("pages").alias("pages"))
    return summed.join(usual, "host").groupBy("host").applyInPandas(learn_wrapper, "host string, usual string, inside array<int>, template array<int>")


def main_text(source: str, usual: str, inside: frozenset[int], template: frozenset[int]) -> str:
    """The blocks of a page that its host's wrapper marks as content, one a line."""
    page = Page(source)
    places = aligned(page.kind(), usual)
    kept: list[bool] = []
    for k, (parent, name) in enumerate(page.slots):
        place = places.get(k)
        # A slot the usual page lacks belongs where its parent does.
        kept.append(place in inside if place is not None else bool(parent >= 0 and kept[parent]) or name.split(" ")[0] == "article")
    return "\n".join(block for slot, block in page.blocks if kept[slot] and places.get(slot) not in template)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page from its whole HTML.

    Returns the id column, the URL, ``text`` (blocks in page order, one a line,
    white space inside a block turned into single spaces) and ``n_chars``.  A
    null or empty page gives an empty text; pages without a host share one
    wrapper; repeated rows give repeated results; other columns are left out.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("host", host_and_path(F.col("url"))[0])
    learnt = stored(wrappers(rows), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = zip(batch.column("html"), *(batch.column(c).to_pylist() for c in ("usual", "inside", "template")))
            texts = [main_text(source.as_py(), usual, frozenset(inside), frozenset(template)) for source, usual, inside, template in rest]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return rows.join(learnt, "host").select("id", "url", "html", "usual", "inside", "template").mapInArrow(read, f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)
