"""Extracts the main text of web pages with wrappers learnt from each host's pages.

A page is read as a stream of text blocks, each named by the elements around it.
All streams of a host are aligned, one after the other, into one wrapper: a
union-free regular expression over block names.  Where a page lacks a block of
the wrapper or has one more, the block becomes optional; where it goes back to an earlier
block, what lies between becomes a repeated group; where texts differ, a text
slot takes their place.  Every block of a page then belongs to one slot of its
host's wrapper, and the slots tell the article from its surroundings.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from towerflow.llm.batches import text_slices

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Elements that an element of the same kind ends.
UNNESTED = frozenset("dd dt li option p td th tr".split())
# Elements whose content is not text of the page.
OPAQUE = "script|style|title|textarea|noscript|template|iframe"
# Elements around an article, and the words in class, id and role that say the same.
SURROUNDINGS = frozenset("nav footer aside form dialog menu select button svg object audio video canvas".split())
SURROUNDING_WORDS = re.compile(
    r"(?<![a-z])(?<!no-)(?<!has-)(?<!with-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter"
    r"|subscri\w+|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|sidebar|widget|related|recommend\w*|shar(?:e|ing)|social"
    r"|comment\w*|disqus|repl(?:y|ies)|respond|footer|copyright|toolbar|search|complementary|contentinfo|hidden)(?![a-z])"
)
HEADING_WORDS = re.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])")
ARTICLE = re.compile(r"""role\s*=\s*["']?(?:main|article)\b|itemprop\s*=\s*["']?articlebody""")

# An unclosed comment, element or attribute goes on to the end of the page.
ATTRIBUTES = r"""(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({OPAQUE})(?=[\s/>]){ATTRIBUTES}(?:>|\Z).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    rf"|<[!?][^>]*(?:>|\Z)|</?([a-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))|\s(hidden)(?=[\s=]|$)""", re.IGNORECASE)

# Different pages of a host in which a text must be the same to count as part of its template.
TEMPLATE_PAGES = 10
# Names of the part that a block stands in.
IN_ARTICLE, IN_MAIN, OUTSIDE, AROUND = "article", "main", "", "around"
# Partial wrappers of one host that are merged in one task are about its share of this many.
MERGERS = 64


@lru_cache(maxsize=20_000)
def _part(tag: str, attributes: str) -> str | None:
    """The part of the page that an element opens by its own name and attributes, if any."""
    named = " ".join(filter(None, (part for found in NAMING.findall(attributes) for part in found))).lower()
    named = re.sub(r"_", "-", named)
    if tag in SURROUNDINGS:
        return AROUND
    if tag in ("article", "main") or ARTICLE.search(attributes.lower()):
        return AROUND if re.search(r"(?<![a-z])comment", named) else IN_MAIN if tag == "main" else IN_ARTICLE
    if tag in ("html", "body"):
        return None
    if SURROUNDING_WORDS.search(named):
        return AROUND
    return "header" if tag == "header" or HEADING_WORDS.search(named) else None


class _Element:
    """An open element: its tag, the name and part of blocks in it, and the block to go on with after it."""

    __slots__ = ("tag", "name", "part", "after")

    def __init__(self, tag: str, name: tuple[str, ...], part: str, after: list | None = None):
        self.tag, self.name, self.part, self.after = tag, name, part, after


def _named(name: tuple[str, ...], label: str) -> tuple[str, ...]:
    """A block name with one more element; an element within its like names the same block, however deep."""
    return name[: name.index(label) + 1] if label in name else (*name, label)


def blocks(html: str) -> list[tuple[str, str, int]]:
    """The page's text blocks in order: their name, text with single spaces, and characters in links.

    A name starts with the part of the page.  Blocks without text are left out.
    """
    top = _Element("", (), OUTSIDE)
    stack, found = [top], []
    open_tags: dict[str, int] = {}
    block: list | None = None
    last, linked = 0, False

    def write(text: str) -> None:
        nonlocal block
        if block is None:
            block = [stack[-1], [], 0]
            found.append(block)
        block[1].append(text)
        block[2] += len(text) if linked else 0

    def close(depth: int) -> None:
        nonlocal block
        while len(stack) > depth:
            element = stack.pop()
            open_tags[element.tag] -= 1
            block = element.after

    for token in TOKEN.finditer(html):
        if token.start() > last:
            write(html[last : token.start()])
        last = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if tag == "br":
            write(" ")
        elif tag == "a":
            linked = html[token.start() + 1] != "/"
        elif html[token.start() + 1] == "/":
            if open_tags.get(tag):
                depth = len(stack) - 1
                while stack[depth].tag != tag:
                    depth -= 1
                close(depth)
            if tag in BLOCKS:
                block, linked = None, False
        else:
            attributes = token[3]
            part = _part(tag, attributes if NAMING.search(attributes) or "itemprop" in attributes.lower() else "")
            if tag not in BLOCKS:
                if part != AROUND or attributes.endswith("/"):
                    continue
                after = block  # text goes on after, say, an advert within a line
            else:
                after = None
                while stack[-1].tag == "p" or tag in UNNESTED and stack[-1].tag == tag:
                    close(len(stack) - 1)
            around = stack[-1]
            if part == "header":  # an article's own header holds its title
                part = None if around.part in (IN_ARTICLE, IN_MAIN) else AROUND
            if around.part == AROUND or part is None or (part, around.part) == (IN_MAIN, IN_ARTICLE):
                part = around.part
            block = None
            if tag != "hr":
                name = _named(around.name, tag) if part == around.part else (tag,)
                stack.append(_Element(tag, name, part, after))
                open_tags[tag] = open_tags.get(tag, 0) + 1
    if last < len(html):
        write(html[last:])
    texts = ((element, " ".join(unescape("".join(parts)).split()), in_links) for element, parts, in_links in found)
    return [(f"{e.part}:{'>'.join(e.name)}", text, min(in_links, len(text))) for e, text, in_links in texts if text]


class Slot:
    """One block of a wrapper and what its texts were like."""

    __slots__ = ("text", "pages", "optional", "chars", "linked")

    def __init__(self, text: int | None, pages: list[int], optional: bool, chars: int = 0, linked: int = 0):
        self.text = text  # digest of the text while all pages agree; None makes it a text slot
        self.pages = pages  # digests of different pages that have it, up to TEMPLATE_PAGES, smallest first
        self.optional, self.chars, self.linked = optional, chars, linked

    def is_template(self) -> bool:
        """Whether the text belongs to the host rather than to a page, or serves to lead elsewhere."""
        return self.text is not None and len(self.pages) >= TEMPLATE_PAGES or 2 * self.linked > self.chars


class Wrapper:
    """What a host's pages have in common: slots in order, each once, and the groups that repeat."""

    def __init__(self) -> None:
        self.slots: dict[str, Slot] = {}
        self.order: list[str] = []
        self.groups: list[list[str]] = []  # first and last slot of what repeats

    def align(self, names: Iterable[str], slots: dict[str, Slot], groups: Iterable[list[str]] = ()) -> None:
        """Extend the expression so that it also matches ``names``, whose blocks are described by ``slots``.

        Pages without any text tell nothing and are left out.
        """
        if not slots:
            return
        fresh, at = not self.order, -1
        place = {name: i for i, name in enumerate(self.order)}
        repeats = []
        for name in names:
            if name in place:
                if place[name] <= at:  # back to an earlier block
                    repeats.append([name, self.order[at]])
                at = place[name]
            else:  # one block more
                at += 1
                self.order.insert(at, name)
                place = {name: i for i, name in enumerate(self.order)}
        for name, slot in slots.items():
            known = self.slots.get(name)
            if known is None:
                self.slots[name] = Slot(slot.text, slot.pages, slot.optional or not fresh, slot.chars, slot.linked)
                continue
            known.text = known.text if known.text == slot.text else None
            known.pages = sorted({*known.pages, *slot.pages})[:TEMPLATE_PAGES]
            known.optional |= slot.optional
            known.chars += slot.chars
            known.linked += slot.linked
        for name in self.order:
            self.slots[name].optional |= name not in slots
        self._join([*self.groups, *repeats, *groups])

    def _join(self, groups: list[list[str]]) -> None:
        """Keep the groups apart: those that share a slot become one."""
        place = {name: i for i, name in enumerate(self.order)}
        joined: list[list[int]] = []
        for first, last in sorted(sorted((place[a], place[b])) for a, b in groups):
            if joined and first <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], last)
            else:
                joined.append([first, last])
        self.groups = [[self.order[a], self.order[b]] for a, b in joined]

    def add_page(self, page: list[tuple[str, str, int]]) -> None:
        """Align one more page."""
        digest = xxh64_intdigest("\n".join(text for _, text, _ in page)) >> 1
        slots: dict[str, Slot] = {}
        for name, text, linked in page:
            slot, own = slots.get(name), xxh64_intdigest(text) >> 1
            if slot is None:
                slots[name] = Slot(own, [digest], False, len(text), linked)
            else:
                slot.text = slot.text if slot.text == own else None
                slot.chars += len(text)
                slot.linked += linked
        self.align([name for name, _, _ in page], slots)

    def merge(self, other: Wrapper) -> None:
        """Align the expression of other pages of the host."""
        self.align(other.order, other.slots, other.groups)

    def expression(self) -> str:
        """The wrapper as a regular expression over block names, each followed by a line feed."""
        first, last = {a: b for a, b in self.groups}, {b for _, b in self.groups}
        parts, inside = [], False
        for name in self.order:
            alone = first.get(name) == name
            if name in first and not alone:
                parts.append("(?:")
                inside = True
            one = f"(?:{re.escape(name)}\n)"
            # Any turn of a group may lack any of its blocks.
            parts.append(one + ("*" if alone and self.slots[name].optional else "+" if alone else "?" if inside or self.slots[name].optional else ""))
            if name in last and not alone:
                parts.append(")*")
                inside = False
        return "".join(parts)

    def article_slots(self) -> dict[str, str]:
        """Which slots may hold main text, with the part of the page they are in."""
        parts = {name: name.split(":", 1)[0] for name in self.order}
        return {name: part for name, part in parts.items() if part in (IN_ARTICLE, IN_MAIN) or part == OUTSIDE and not self.slots[name].is_template()}

    def to_json(self) -> str:
        slots = [[n, s.text, s.pages, s.optional, s.chars, s.linked] for n, s in ((n, self.slots[n]) for n in self.order)]
        return json.dumps([slots, self.groups], separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> Wrapper:
        made = cls()
        slots, made.groups = json.loads(text)
        made.order = [s[0] for s in slots]
        made.slots = {name: Slot(*rest) for name, *rest in slots}
        return made


def main_text(page: list[tuple[str, str, int]], slots: dict[str, str]) -> str:
    """The page's main blocks in order, with an empty line between two.

    Text in an article counts if there is any, else text in the main part, else any other that is not around it.
    """
    parts = [slots.get(name) for name, _, _ in page]
    chosen = next((part for part in (IN_ARTICLE, IN_MAIN, OUTSIDE) if part in parts), None)
    return "\n\n".join(text for (_, text, _), part in zip(page, parts) if part is not None and part == chosen)


def host(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (as JSON) for each host of ``pages`` (``url, html``).

    Each task aligns its own pages.  The partial wrappers of a host are then merged in
    two steps, so that the host of a large share of all pages keeps no single task busy.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for batch in batches:
            for part in text_slices(batch, "html"):
                for name, html in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    known.setdefault(name, Wrapper()).add_page(blocks(html))
            if sum(len(w.order) for w in known.values()) > 100_000:  # a task may meet any number of hosts
                yield written(known)
                known = {}
        yield written(known)

    def written(known: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(known, pa.string()), pa.array([w.to_json() for w in known.values()], pa.string())], ["host", "wrapper"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, merged = None, None
        for batch in batches:  # sorted by host
            for other, text in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()):
                if other == name:
                    merged.merge(Wrapper.from_json(text))
                    continue
                if merged:
                    yield written({name: merged})
                name, merged = other, Wrapper.from_json(text)
        if merged:
            yield written({name: merged})

    schema = "host string, wrapper string"
    partial = pages.where("html is not null").select(host(F.col("url")).alias("host"), F.col("html").cast("string")).mapInArrow(learn, schema)
    share = F.pmod(F.xxhash64("wrapper"), F.lit(MERGERS))
    fewer = partial.repartition("host", share).sortWithinPartitions("host").mapInArrow(merge, schema)
    return fewer.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(merge, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``): the article without its surroundings.

    Blocks are separated by an empty line; white space within one is a single
    space.  A null or empty page, and one without main text, has an empty text.
    Pages without a valid address form one host.  Repeated rows stay repeated, and other columns are not kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots_of = lru_cache(maxsize=1_000)(lambda text: Wrapper.from_json(text).article_slots() if text else {})
        for batch in batches:
            for part in text_slices(batch, "html"):
                rows = zip(part.column("html").to_pylist(), part.column("wrapper").to_pylist())
                texts = [main_text(blocks(html or ""), slots_of(wrapper)) for html, wrapper in rows]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    wrapped = rows.withColumn("host", host(F.col("url"))).join(infer_wrappers(rows), "host", "left")
    return wrapped.select("page_id", "url", "html", "wrapper").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each row of the ``pages`` table under ``root``, and its length in code points."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
