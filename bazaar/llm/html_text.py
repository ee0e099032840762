"""Extracts the main text of web pages, agreeing on where it stands for each host.

1. Every page names the container that holds its article: from the page's root
   it follows the child with most of the running text, text in links not
   counted, as long as nothing that reads like article text stays behind.  An
   article element is never divided.
2. Pages of a host vote with the container's path of tags and classes, digits
   made alike, so ``post-17`` and ``post-18`` are one path.  The most frequent
   path wins, the longer texts deciding a tie.
3. Every page is read again and gives the text under its host's winning path.
   A page without that path gives the text of its own best container.  So a
   short article beside a long unmarked sidebar is found where its siblings
   have theirs.

Parts that are never article text are left out by tag, class, id or role:
menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
styles and reader comments.  A class or id counts as a whole: ``sidebar-left``
names a sidebar, ``has-sidebar`` does not.  Comments have many names, so there
one word is enough, unless the others tell something about an element, as in
``comments-open``.  An element that holds the page's article or most of its text
is kept whatever it is called.

Defined results: null or empty pages have no text; broken markup is read as
far as it makes sense; a page without a host votes with the others without one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.url_filter import host

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.S
)
_MARKS = re.compile(r"""(?i)(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""")
_WORD = re.compile("[a-z]+")
_DIGITS = re.compile("[0-9]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
_BLOCK = frozenset(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
) - {"br"}
_CONTAINER = frozenset("article body div main section td".split())
#: Elements that a new one of the same kind ends, and those that also end an open paragraph.
_SELF_CLOSING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_LEFT_OUT = frozenset("aside button dialog footer form head menu nav object select svg template".split()) | _RAW
#: Words in a class, id or role that mark a part as no article text.
_LEFT_OUT_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo recommended related replies "
    "respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: Words that may stand beside those in a name without changing what it names.
_PLACE_WORDS = frozenset(
    "area bar block bottom box buttons container global inner left links list main outer page panel posts primary right secondary section "
    "site slot top unit wrap wrapper".split()
)
_COMMENT_WORDS = frozenset("comment comments commentlist disqus replies respond".split())
#: Words that make a name with one of those tell something about an element that is no comment itself.
_STATE_WORDS = frozenset("allowed closed count disabled enabled has hide no open show with without".split())
_HEADINGS = frozenset(("h1", "h2", "h3"))
#: Characters outside links from which a block reads like article text.
SENTENCE = 25

#: Characters of a container's path beyond which its hash stands for it.
LONGEST_PATH = 2000


class Block(NamedTuple):
    """A block's text, the container it stands in, how many of its characters are not in links, and what it is."""

    text: str
    container: int
    running: int
    telling: bool  # reads like article text
    heading: bool


class Container(NamedTuple):
    """An element that may hold the article; ``path`` is None in parts that are left out."""

    path: str | None
    parent: int
    article: bool


class Part:
    """An element that its tag or name marks as no article text."""

    def __init__(self, parent: int, comments: bool, maybe: bool = False) -> None:
        self.parent, self.comments, self.maybe = parent, comments, maybe
        self.running, self.article = 0, False


@lru_cache(1 << 14)
def named_parts(names: str) -> frozenset[str]:
    """The words for parts that are no article text among whole class names, ids and roles, and ``?`` for a name that may mean comments."""
    found: set[str] = set()
    for name in names.lower().split():
        words = set(_WORD.findall(name))
        named = words & (_LEFT_OUT_WORDS | {"header"})
        if words <= named | _PLACE_WORDS:
            found |= named
        elif words & _COMMENT_WORDS and not words & _STATE_WORDS:
            found.add("?")
    return frozenset(found)


def left_out(parts: list[Part], standing: bool) -> list[bool]:
    """Which parts to leave out; part 0 is the rest of the page, ``standing`` whether an article's text is there."""
    for part in reversed(parts[1:]):  # children come after their parents
        part.comments = part.comments or part.maybe and not part.article
        if not part.comments:
            parts[part.parent].running += part.running
            parts[part.parent].article |= part.article
    gone = [False]
    for part in parts[1:]:
        most = 2 * part.running > parts[0].running
        needed = part.article and most or (part.article or most) and not standing
        gone.append(gone[part.parent] or part.comments or not needed)
    return gone


def read(page: str) -> tuple[list[Block], list[Container]]:
    """The page's blocks in order, and its containers; container 0 is the page itself."""
    blocks: list[Block] = []
    containers = [Container("", -1, False)]
    parts, block_parts, container_parts, standing = [Part(-1, False)], [], [0], False
    # An open element: tag, path, container, whether it is left out for certain, a link, in an article; its part and its block's tag.
    stack = [("", "", 0, False, False, False, 0, "")]
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    running = at = 0

    def flush() -> None:
        nonlocal running, standing
        if pieces:
            if text := " ".join("".join(pieces).split()):
                _, _, container, _, _, article, part, kind = stack[-1]
                own = 2 * running > len(text)
                telling = own and (running >= SENTENCE or kind == "h1")
                blocks.append(Block(text, container, running, telling, own and kind in _HEADINGS))
                block_parts.append(part)
                parts[part].running += running
                standing = standing or (article and telling and not part)
            pieces.clear()
            running = 0

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        if not any(opened[t] for t in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                if any(e[0] in _BLOCK for e in stack[i:]):
                    flush()
                opened.subtract(e[0] for e in stack[i:])
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    def say(text: str) -> None:
        nonlocal running
        if text and not stack[-1][3]:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            running += 0 if stack[-1][4] else len(text)

    while m := _TAG.search(page, at):
        say(page[at : m.start()])
        at = m.end()
        if not (tag := m[2]):
            continue
        tag = tag.lower()
        if m[1]:
            close((tag,))
            continue
        if tag in _VOID:
            if tag == "hr":
                flush()
            elif tag == "br" and not stack[-1][3]:
                pieces.append(" ")
            continue
        if tag in _BLOCK:
            close(("p",), ("article", "body", "div", "section", "td", "th", "li", "blockquote"))
            flush()
        if tag in _SELF_CLOSING:
            close(_SELF_CLOSING[tag], ("ul", "ol", "dl", "table", "select"))
        if tag in _RAW:
            end = re.compile(rf"(?i)</{re.escape(tag)}\b[^>]*>?").search(page, at)
            at = end.end() if end else len(page)
            continue
        if m[3].endswith("/") and tag not in _BLOCK:
            continue
        _, path, container, out, link, article, part, kind = stack[-1]
        classes, named, marked = "", frozenset(), tag in _LEFT_OUT or (tag == "header" and not article)
        if m[3]:
            marks = {k.lower(): a or b or c for k, a, b, c in _MARKS.findall(m[3])}
            classes = "".join("." + c for c in _DIGITS.sub("#", marks.get("class", "")).split())
            if tag not in ("html", "body", "main"):
                named = named_parts(" ".join(marks.values()))
                if tag == "article":  # each comment may be one
                    named &= _COMMENT_WORDS | {"?"}
                marked = marked or bool(named - {"header"} if article else named)
            marked = marked or bool(_HIDDEN.search(m[3]))
        if marked and not out:
            if tag in _BLOCK and tag != "head":
                parts.append(Part(part, not named.isdisjoint(_COMMENT_WORDS), "?" in named))
                part = len(parts) - 1
            else:
                out = True
        if tag == "main" or tag == "article" and not named:
            parts[part].article = True
        path = f"{path}/{tag}{classes}"
        if len(path) > LONGEST_PATH:
            path = xxhash.xxh3_128_hexdigest(path)  # still the same for the same place
        if tag in _CONTAINER and not out:
            containers.append(Container(path, container, tag == "article"))
            container_parts.append(part)
            container = len(containers) - 1
        opened[tag] += 1
        kind = tag if tag in _BLOCK else kind
        stack.append((tag, path, container, out, link or tag == "a", article or tag in ("article", "main"), part, kind))
    say(page[at:])
    flush()
    if len(parts) > 1:
        gone = left_out(parts, standing)
        blocks = [b for b, part in zip(blocks, block_parts) if not gone[part]]
        containers = [c._replace(path=None) if gone[part] else c for c, part in zip(containers, container_parts)]
    return blocks, containers


def best_container(blocks: list[Block], containers: list[Container], share: float = 0.6) -> tuple[int, int]:
    """The innermost container with most of the running text and all that reads like the article, and how much it holds."""
    held, telling = [0] * len(containers), [0] * len(containers)
    headed = {b.container for b in blocks if b.heading}
    for b in blocks:
        held[b.container] += b.running
        telling[b.container] += b.telling
    for i in range(len(containers) - 1, 0, -1):
        held[containers[i].parent] += held[i]
        telling[containers[i].parent] += telling[i]
    best = 0
    for i in range(1, len(containers)):  # children come after their parents
        if containers[best].article or best in headed:
            break
        # An article element is the whole article, whatever reads like one beside it.
        whole = telling[i] == telling[best] or containers[i].article
        if containers[i].parent == best and held[i] > 0 and held[i] >= share * held[0] and whole:
            best = i
    return best, held[best]


def text_under(path: str | None, page: str) -> str:
    """The text under ``path``, or in the page's best container where there is no such path; one line a block."""
    blocks, containers = read(page)
    inside = [path is not None and c.path == path for c in containers]
    if not any(inside):
        inside[best_container(blocks, containers)[0]] = True
    for i in range(1, len(containers)):
        inside[i] = inside[i] or inside[containers[i].parent]
    return "\n".join(b.text for b in blocks if inside[b.container])


def winning_paths(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """(host, path): the container path that most pages of each host name."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, held = [], []
            for page in batch.column(1):
                blocks, containers = read(page.as_py() or "")
                best, chars = best_container(blocks, containers)
                paths.append(containers[best].path if chars else None)
                held.append(chars)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string()), pa.array(held, pa.int64())], names=["host", "path", "chars"])

    votes = pages.select(host(F.col(url)).alias("host"), F.col(html).alias("html")).mapInArrow(vote, "host string, path string, chars bigint")
    votes = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("n", "chars", "path")).alias("path"))


def main_text(pages: DataFrame, html: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """``pages`` with the main text in place of ``html``; a column named ``text`` is replaced."""
    # Written first, so that Spark knows its size and moves the pages only where there are too many hosts to broadcast.
    paths = stored(winning_paths(pages, html, url), "host-paths").select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    kept = [c for c in pages.columns if c not in (html, text)]
    joined = pages.join(paths, host(F.col(url)) == F.col("_host"), "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_under(p.as_py(), h.as_py() or "") for p, h in zip(batch.column(0), batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(texts, pa.string())], names=[*kept, text])

    schema = ", ".join([f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept] + [f"`{text}` string"])
    return joined.select("_path", F.col(f"`{html}`"), *(F.col(f"`{c}`") for c in kept)).mapInArrow(extract, schema)
