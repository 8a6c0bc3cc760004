"""The main text of web pages, found by comparing their tag paths.

All text on a page is grouped by its path of tags from the root.  Content paths carry long runs of
text with punctuation; menus, notices and footers carry many short ones.  Both ratios are smoothed
over neighbouring paths in page order and fused into one weight, with the share of text outside
links, and the paths whose weight reaches a threshold, relative to the page's best, are content.
Being in an element marked as the article adds to the weight, so short lists and tables in it stay.  Names that mark other parts of a page
rule them out beforehand, unless they turn out to be wrapped around most of its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>|[^<]+|<""", re.S)
#: Elements whose content is not page text; it ends only at their own end tag.
RAW = frozenset({"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"})
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't divide a block of text.
INLINE = RAW | frozenset("a abbr acronym audio b bdi bdo big br canvas cite code data del dfn em font i img input ins kbd label "
                         "map mark nobr object picture q rb rp rt ruby s samp small span strike strong sub sup time tt u "
                         "var video wbr".split())
#: Elements that end an open one of their own kind, unless one of these was opened in between.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}}
#: Elements that mark parts other than the article.
ASIDE = frozenset("nav header footer aside form button select menu dialog head fieldset".split())
#: Those of them that may as well be wrapped around a whole page.
WRAPPERS = frozenset({"form", "fieldset"})
#: Classes, ids and roles, and whole names among them that mark other parts; ``FOREIGN`` ones never hold the article.
NAMED = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
FOREIGN = frozenset("ad ads advert adverts advertisement comment comments consent cookie cookies disqus modal popup replies".split())
FOREIGN |= {f"{what}-{part}" for what in FOREIGN for part in "area banner bar box container list notice section slot wrapper".split()}
NAMES = FOREIGN | frozenset("""banner breadcrumb breadcrumbs complementary contentinfo footer header menu nav navbar navigation
    newsletter notice notices promo related share sharing sidebar site-footer site-header site-navigation social sponsor
    sponsored subscribe widget""".split())
#: Elements that hold the article, whatever their classes say of the page's layout.
WHOLE = frozenset({"html", "body", "article", "main"})
ARTICLE = frozenset({"article", "main"})
#: The part of all text that is ruled out whatever its size.
OUT = -1
#: Content paths have at least this part of the best path's weight.
THRESHOLD = 0.08
#: What it adds to a path's weight to be in an element marked as the article, if it isn't mostly links.
MARKED = 0.1
STOPS = re.compile(r"[.,;:!?…。，、！？؟।]")


@dataclass
class Block:
    """A run of text between tags that divide blocks, and the number of its path from the root.

    ``part`` is 0, or the number of the ruled-out wrapper that it is in.
    """

    path: int
    text: str
    linked: int
    marked: bool
    part: int = 0


def blocks(page: str) -> list[Block]:
    """The page's text in blocks, without those ruled out by the names of their elements.

    A wrapper that holds more text than all that isn't ruled out stays, but not what is ruled out in it.
    If the page has ``article`` or ``main`` elements with text, only their blocks are returned.
    """
    found: list[Block] = []
    paths: dict[tuple[int, str], int] = {}
    # name, path, ruled-out part (0: none, OUT: one that can't hold the article), whether within an article, within a link
    stack: list[tuple[str, int, int, bool, bool]] = [("", -1, 0, False, False)]
    wrappers = owner = 0
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(stack[-1][1], text, linked, stack[-1][3], owner))
        parts, linked = [], 0

    def end(name: str, within: Collection[str] = ()) -> None:
        """End the last open element of that name and all in it, unless one of ``within`` is nearer."""
        if opened[name]:
            depth = next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name or stack[k][0] in within)
            if stack[depth][0] == name:
                opened.subtract(x[0] for x in stack[depth:])
                del stack[depth:]

    at = 0
    while m := TOKEN.match(page, at):
        at = m.end()
        name = m[2]
        if name is None:
            if (m[0][0] != "<" or len(m[0]) == 1) and stack[-1][2] != OUT:
                if stack[-1][2] != owner:  # what was left open in an inline element ended with it
                    close()
                    owner = stack[-1][2]
                parts.append(html.unescape(m[0]))
                linked += len(m[0]) * stack[-1][4]
            continue
        name = name.lower()
        if name not in INLINE:
            close()
        elif name == "br" and stack[-1][2] != OUT:
            parts.append(" ")
        if m[1]:
            end(name)
        elif name in RAW:
            last = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = last.end() if last else len(page)
        elif name not in VOID and not m[3].endswith("/"):
            if name in SIBLINGS:
                end(name, SIBLINGS[name])
            elif name not in INLINE and opened["p"]:  # a new block ends a paragraph and what was left open in it
                depth = next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] not in INLINE)
                if stack[depth][0] == "p":
                    end("p")
            _, path, part, main, link = stack[-1]
            names = _names(m[3]) if name not in WHOLE and part != OUT else frozenset()
            if name == "main" or name == "article" and part != OUT and any(x[0] in WRAPPERS and x[2] == part for x in stack):
                part = 0
            # a heading block within an article is part of it
            elif part != OUT and (name in ASIDE and not (main and name == "header") or names):
                if name in ASIDE - WRAPPERS or names & FOREIGN or name in INLINE:
                    part = OUT
                else:
                    part = wrappers = wrappers + 1
            if name not in INLINE:
                path = paths.setdefault((path, name), len(paths))
            stack.append((name, path, part, main or name in ARTICLE, link or name == "a"))
            opened[name] += 1
    close()
    found = _kept(found)
    return [b for b in found if b.marked] or found


def _names(attributes: str) -> frozenset[str]:
    """The element's classes, id and role that mark parts other than the article."""
    return NAMES.intersection(n for m in NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split())


def _kept(found: list[Block]) -> list[Block]:
    """Blocks that aren't ruled out, and those of wrappers with more text outside links than all of these."""
    size: Counter[int] = Counter()
    for b in found:
        size[b.part] += len(b.text) - min(b.linked, len(b.text))
    total, kept = size.pop(0, 0), {0}
    for part, n in size.most_common():
        if n <= total:
            break
        kept.add(part)
        total += n
    return [b for b in found if b.part in kept]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, one to a line, white space within them folded.

    Null, empty and text-free pages give an empty string.
    """
    if not page:
        return ""
    all_blocks = blocks(page)
    weight = path_weights(all_blocks)
    return "\n".join(b.text for b in all_blocks if weight[b.path] >= THRESHOLD)


def path_weights(all_blocks: list[Block]) -> dict[int, float]:
    """The fused weight of each tag path, relative to the page's best."""
    paths = list(dict.fromkeys(b.path for b in all_blocks))
    if not paths:
        return {}
    place = {p: i for i, p in enumerate(paths)}
    runs, length, stops, linked, marked = np.zeros((5, len(paths)))
    for b in all_blocks:
        i = place[b.path]
        runs[i] += 1
        length[i] += len(b.text)
        stops[i] += len(STOPS.findall(b.text))
        linked[i] += min(b.linked, len(b.text))
        marked[i] = b.marked
    text_ratio = (length - linked) / runs
    stop_ratio = stops / runs
    # smoothing must not lift a menu to the level of the text beside it; link lists in a marked article are part of it
    fused = np.sqrt(_smooth(text_ratio) * (_smooth(stop_ratio) + 0.1)) * np.where(marked, 1, 1 - linked / length)
    return dict(zip(paths, fused / (fused.max() or 1) + MARKED * marked * (2 * linked < length)))


def _smooth(ratio: np.ndarray) -> np.ndarray:
    """Each path's ratio, raised towards the mean of its neighbours in page order."""
    padded = np.concatenate([ratio[:1], ratio, ratio[-1:]])
    return np.maximum(ratio, (padded[:-2] + padded[1:-1] + padded[2:]) / 3)


@F.arrow_udf(StringType())
def extract_main_text(pages: pa.Array) -> pa.Array:
    """``main_text`` of a column of pages."""
    return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())
