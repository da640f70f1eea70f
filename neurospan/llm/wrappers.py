"""Main text of web pages, by wrappers inferred for each host.

Pages of one host come from the same templates. A wrapper is a regular expression without
unions over a page's elements: a tree whose children may be optional or repeated and whose text
is either the same on all pages or a slot. It starts as the first page and is aligned with one
page after another. Where they differ, an element becomes optional, a run of equal groups
becomes a repeated group, and a text becomes a slot.

The wrapper decides which of a host's text places hold the article: those inside its content
elements, or, for templates that mark none, those that are neither boilerplate nor the same on
several different pages; headings and paragraphs between varying ones stay. Wrappers are first made
within tasks and then merged by host, so every page takes part and one busy host is no more work than
many small ones. Their size is bounded by the kinds of elements, whatever the length and depth of pages.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from neurospan.context import read_table
from neurospan.llm.common import map_batches, materialize

#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("head script style noscript template svg iframe object select button textarea option".split())
#: Elements that hold something other than the article.
ASIDE = frozenset("nav footer aside form menu dialog".split())
CONTENT = frozenset("article main".split())
#: Classes of ``article`` elements that each hold a reader's comment.
COMMENT_WORDS = frozenset("comment comment-body reply".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr blockquote pre section "
    "figure figcaption address details summary hr header hgroup fieldset center".split()
) | ASIDE | CONTENT
_VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: Words in a class, id or role that tell what an element holds.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar footer comment comments disqus reply replies notice cookie cookies consent popup modal "
    "alert newsletter subscribe signup login search share sharing social related recommended pagination widget "
    "complementary contentinfo masthead topbar toolbar".split()
)
CONTENT_WORDS = frozenset("articlebody article-body post-body entry-content post-content article-content story-body".split())

#: Paths of this many labels only grow by labels that they don't have yet.
DEEPEST = 40
#: More children than this, after folding, become one repeated group in any order.
MOST_CHILDREN = 200
#: Elements that hold one heading, paragraph or item.
_LINES = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd th td blockquote pre figcaption".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>?",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _label(tag: str, attributes: str) -> str:
    """The element's name, with ``!`` if it holds boilerplate and ``*`` if it holds content."""
    if tag in ASIDE:
        return tag + "!"
    if tag in ("html", "body"):  # their classes describe the page's layout
        return tag
    words = " ".join(x for m in _NAMED.findall(attributes) for x in m).lower().split() if "=" in attributes else []
    if tag in CONTENT:
        return tag + ("*" if COMMENT_WORDS.isdisjoint(words) else "!")
    if words:
        if any(w in CONTENT_WORDS for w in words) or ("main" in words and tag == "div"):
            return tag + "*"
        if any(w in ASIDE_WORDS or not ASIDE_WORDS.isdisjoint(re.split(r"[-_]", w)) for w in words):
            return tag + "!"
    return tag


def _inside(path: tuple[str, ...], label: str) -> tuple[str, ...]:
    """The path of an element in the one at ``path``. Far down, a label that the path already has is
    left out, so paths are short however deep a page is nested."""
    return path if len(path) >= DEEPEST and label in path else (*path, label)


def page_blocks(page: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """The blocks of text of a page in order, each with the labels of the elements around it.

    Elements that are left open end with the element around them; a paragraph or list item also
    ends where the next one starts.
    """
    page = page or ""
    stack: list[tuple[str, tuple[str, ...]]] = []  # open elements: name and path
    names: Counter[str] = Counter()  # how many of each name are open
    parts: list[str] = []
    hidden = at = 0  # open elements that are never shown; end of the last tag

    def finished():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return text

    def path():
        return stack[-1][1] if stack else ()

    def open_(tag, label):
        nonlocal hidden
        stack.append((tag, _inside(path(), label)))
        names[tag] += 1
        hidden += tag in HIDDEN

    def close(tag):
        nonlocal hidden
        last = None
        while names[tag] and last != tag:
            last = stack.pop()[0]
            names[last] -= 1
            hidden -= last in HIDDEN

    for token in _TOKEN.finditer(page):
        if not hidden and token.start() > at:
            parts.append(page[at : token.start()])
        at = token.end()
        closing, tag, attributes = (token[2], token[3], token[4]) if token[3] else (token[5], token[6], token[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        elif tag in HIDDEN:
            if closing:
                close(tag)
            elif not attributes.endswith("/"):
                open_(tag, tag)
        elif tag in BLOCKS:
            if not hidden and parts and (text := finished()):
                yield path(), text
            if closing:
                close(tag)
                continue
            last = stack[-1][0] if stack else ""
            if tag == "body" and hidden:  # a head that was left open
                stack.clear()
                names.clear()
                hidden = 0
            elif last == "p" or (last == tag and tag in ("li", "dt", "dd", "tr")):
                close(last)
            if tag not in _VOID:
                open_(tag, _label(tag, attributes))
    if not hidden and at < len(page):
        parts.append(page[at:])
    if parts and (text := finished()):
        yield path(), text


# A wrapper node is a list [label, text, optional, repeated, children]. ``text`` is None, a
# checksum of the text that all pages have there, or "*" for a slot. As long as only one page and
# its copies have shown the text, ":" and the page's checksum follow. A group has the label "".


def _merged_text(a: str | None, b: str | None) -> str | None:
    if a == b:
        return a
    shown = (a or "").partition(":")[0]
    return shown if shown and b and shown == b.partition(":")[0] != "*" else "*"


def _same(a: list, b: list) -> bool:
    return a[0] == b[0] and (a[0] != "" or [c[0] for c in a[4]] == [c[0] for c in b[4]])


def align(a: list, b: list) -> list:
    """The wrapper that matches everything that either of two with the same label matches."""
    return [a[0], _merged_text(a[1], b[1]), a[2] or b[2], a[3] or b[3], _align_children(a[4], b[4])]


def _align_children(a: list, b: list) -> list:
    """Children in common, in order, are aligned; the others become optional."""
    if len(a) == len(b) and all(map(_same, a, b)):
        return [align(x, y) for x, y in zip(a, b)]
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            longest[i][j] = 1 + longest[i + 1][j + 1] if _same(a[i], b[j]) else max(longest[i + 1][j], longest[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and _same(a[i], b[j]) and longest[i][j] == longest[i + 1][j + 1] + 1:
            out.append(align(a[i], b[j]))
            i, j = i + 1, j + 1
        else:
            first = i < len(a) and (j == len(b) or longest[i + 1][j] >= longest[i][j + 1])
            node = a[i] if first else b[j]
            out.append([node[0], node[1], True, node[3], node[4]])
            i, j = i + first, j + (not first)
    return fold(out)


def fold(children: list) -> list:
    """Replace runs of equal groups of up to three children by one repeated group."""
    for size in (1, 2, 3):
        out: list = []
        for child in children:
            out.append(child)
            while len(out) >= 2 * size and all(map(_same, out[-2 * size : -size], out[-size:])):
                group = [align(x, y) for x, y in zip(out[-2 * size : -size], out[-size:])]
                del out[-2 * size :]
                if size == 1:
                    group[0][3] = True
                    out += group
                else:
                    out.append(["", None, False, True, group])
            if size > 1 and len(out) > size and out[-size - 1][0] == "" and all(map(_same, out[-size - 1][4], out[-size:])) and len(out[-size - 1][4]) == size:
                group = out[-size - 1]
                out[-size - 1 :] = [["", None, group[2], True, [align(x, y) for x, y in zip(group[4], out[-size:])]]]
        children = out
    return children if len(children) <= MOST_CHILDREN else [_in_any_order(children)]


def _in_any_order(children: list) -> list:
    """A repeated group in which each label of ``children`` is one optional element."""
    members: dict[str, list] = {}
    for child in children:
        for one in [child] if child[0] else child[4]:
            members[one[0]] = align(members[one[0]], one) if one[0] in members else one
    return ["", None, False, True, [[m[0], m[1], True, m[3], m[4]] for _, m in sorted(members.items())]]


def page_wrapper(page: str | None) -> list:
    """A page as the wrapper that matches only its own sequence of elements and texts."""
    root: list = ["#", None, False, False, []]
    open_: list[tuple[str, list]] = []
    blocks = list(page_blocks(page))
    checksum = lambda shown: format(zlib.crc32(shown.encode("utf-8", "replace")), "x")
    own = checksum("\n".join(text for _, text in blocks))
    for path, text in blocks:
        depth = 0
        while depth < min(len(path), len(open_)) and open_[depth][0] == path[depth]:
            depth += 1
        if depth == len(path) and depth:  # another block right after one in the same place
            depth -= 1
        del open_[depth:]
        for label in path[depth:]:
            node = [label, None, False, False, []]
            (open_[-1][1] if open_ else root)[4].append(node)
            open_.append((label, node))
        place = open_[-1][1] if open_ else root
        place[1] = f"{checksum(text)}:{own}" if place[1] is None else "*"
    return _folded(root)


def _folded(node: list) -> list:
    return [*node[:4], fold([_folded(c) for c in node[4]])]


def _boilerplate(label: str) -> bool:
    return label.endswith("!") or label == "header"


def _varies(node: list) -> bool:
    """Whether a node holds text, outside boilerplate, that is not the same on several pages."""
    own = node[1] is not None and (node[1] == "*" or ":" in node[1])
    return not _boilerplate(node[0]) and (own or any(map(_varies, node[4])))


def _fixed_lines(children: list) -> set[str]:
    """Labels of lines between varying siblings: a heading such as "Ingredients" belongs to the
    article though every page has it."""
    varying = [i for i, child in enumerate(children) if _varies(child)]
    between = children[varying[0] : varying[-1]] if varying else []
    return {c[0] for c in between if c[0] in _LINES and c[1] is not None}


def text_places(wrapper: list) -> dict[str, list[str]]:
    """The places of a wrapper that hold text: those of the article (``content``), those of an
    article in an element that looks like boilerplate (``wrapped``), and those that may hold it
    where a page has none of them (``other``)."""
    content, wrapped, other = set(), set(), set()

    def visit(node, path, inside, aside, around):
        """``around``: the boilerplate is a form or known by its class, and outside the article."""
        if node[0]:
            path = f"{path}/{node[0]}"
            if node[0].endswith("!") or (node[0] == "header" and not inside):
                around = (around or not aside) and not inside and (node[0] == "form!" or node[0][:-1] not in ASIDE)
                aside = True
            inside = inside or node[0].endswith("*")
        if node[1] is not None:
            if inside and (around or not aside):
                (wrapped if aside else content).add(path)
            elif not aside and (node[1] == "*" or ":" in node[1]):
                other.add(path)
        if not aside:
            other.update(f"{path}/{label}" for label in _fixed_lines(node[4]))
        for child in node[4]:
            visit(child, path, inside, aside, around)

    visit(wrapper, "", False, False, False)
    return {"content": sorted(content), "wrapped": sorted(wrapped), "other": sorted(other)}


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``places`` (JSON of :func:`text_places`) from ``host`` and ``html``."""

    def learn(batches):
        for batch in batches:
            found: dict[str, list] = {}
            for host, page in zip(batch["host"].to_pylist(), batch["html"]):
                new = page_wrapper(page.as_py())
                found[host] = align(found[host], new) if host in found else new
            rows = [json.dumps(w) for w in found.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(rows, pa.string())], ["host", "wrapper"])

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(table["wrapper"].to_pylist())
        wrapper = json.loads(rows[0])
        for other in rows[1:]:
            wrapper = align(wrapper, json.loads(other))
        places = json.dumps(text_places(wrapper))
        return pa.table({"host": pa.array([table["host"][0].as_py()], pa.string()), "places": pa.array([places], pa.string())})

    partial = pages.select("host", "html").mapInArrow(learn, "host string, wrapper string").distinct()
    return partial.groupBy("host").applyInArrow(merge, "host string, places string")


def main_text(page: str | None, places: dict[str, frozenset[str]]) -> str:
    """The page's article: its blocks in the content places, joined by empty lines. A page with
    no text there gives its wrapped or else its other places, or all text outside boilerplate if it has none."""
    blocks = [("/#/" + "/".join(path) if path else "/#", text) for path, text in page_blocks(page)]
    for kind in ("content", "wrapped", "other"):
        if chosen := [text for path, text in blocks if path in places[kind]]:
            return "\n\n".join(chosen)
    return "\n\n".join(text for path, text in blocks if "!" not in path and "/header" not in path)


def extract(pages: DataFrame, kept: list[str]) -> DataFrame:
    """Columns ``kept`` of ``pages`` with ``text`` and ``n_chars`` of the column ``html``.

    The host is taken from ``url``; pages without one are treated as one host. A null page has
    an empty text.
    """
    host = F.lower(F.coalesce(F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1), F.lit("")), F.lit("")))
    hosted = pages.select(*dict.fromkeys([*kept, "html"]), host.alias("host"))
    wrappers = materialize(infer_wrappers(hosted))
    columns = [c for c in kept if c != "host"]

    def compute(batch):
        known: dict[str, dict] = {}
        texts = []
        for page, places in zip(batch["html"], batch["places"].to_pylist()):
            if places not in known:
                known[places] = {k: frozenset(v) for k, v in json.loads(places).items()}
            texts.append(main_text(page.as_py(), known[places]))
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    fields = [StructField("text", StringType()), StructField("n_chars", LongType())]
    return map_batches(hosted.join(wrappers, "host"), columns, fields, compute)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``."""
    return extract(read_table(spark, data_dir, "pages"), ["page_id", "url"])
