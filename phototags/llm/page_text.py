"""The main text of web pages, found by line-block distribution.

A page is cut into lines at its block-level tags. Menus, adverts, forms and the like leave empty lines.
Text lengths summed over a sliding window of lines rise where the article starts (the surge) and fall to
nothing where it ends (the dive); the lines between are the text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from phototags.llm.shared import string_lists

#: Lines in a window; as many empty lines end a text.
WINDOW = 3
#: Elements that never hold main text, and those whose content isn't markup.
APART = frozenset("nav header footer aside form menu dialog button select template noscript iframe object svg figure title head".split())
NEVER = APART - {"form", "header"}  # also if they hold an article
RAW = frozenset("script style textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are parts of a text, not places that hold one.
PARTS = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th section details summary".split())
#: Whole names in an element's class, id or role that mark it as no part of the main text: a word, perhaps with
#: what the thing belongs to before it or its form after it. Others, like has-sidebar or entry-header, say nothing.
APART_NAME = re.compile(
    r"(?<!\S)(?:(?:site|global|top|mobile)[_-]|(?:page|bottom|main|primary|secondary|cookies?|privacy|user|reader|post|article|text|banner|google|social)[_-](?!header))?"
    r"(?:ads?|alert|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|(?P<head>header)|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|articles|banner|bar|block|box|buttons?|consent|container|content|form|icons|inner|items?|left|links?|list|media|menu|notice|popup|posts|right|"
    r"section|signup|slot|stories|thread|top|unit|widget|wrap|wrapper|\d+))*(?!\S)", re.IGNORECASE)
#: Elements that are text themselves, and names that may just say what such a text is about.
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6".split())
ORDINARY = re.compile("media|menu|related|replies|search|share|sharing|social|notice|banner|header|footer|comments?", re.IGNORECASE)
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.DOTALL)
NAME_VALUE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)


def page_lines(page: str) -> tuple[list[str], list[bool], list[tuple[int, int]]]:
    """The page's lines, empty where they hold no candidate text, and whether each is inside an ``article`` or ``main``.

    Last, the place that holds each line, as the position of its tag. If the line stands there bare, the
    place may be a mere paragraph, so the one around it comes second; else that's the same.
    """
    lines, inside, places = [[""]], [False], [(0, 0)]
    open_tags: list[tuple[str, bool, int]] = []  # name, whether it and what it holds is apart, and position
    still_open: Counter[str] = Counter()
    holders: list[int] = []  # positions of the open tags that aren't parts of a text
    blocks: list[str] = []  # names of the open tags that aren't inline
    apart = articles = at = 0
    any_article = False

    def end_line(gap: int = 0) -> None:
        for _ in range(gap + 1):
            lines.append([""])
            inside.append(articles > 0)
            places.append((0, 0))

    def close(name: str) -> None:
        still_open[name] -= 1
        if name not in PARTS:
            holders.pop()
        if name not in INLINE:
            blocks.pop()

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and not apart:
            lines[-1].append(html.unescape(text))
            if places[-1] == (0, 0) and not text.isspace():
                around = holders[-2:] or [0]
                bare = bool(blocks) and blocks[-1] == "div"
                places[-1] = around[-1], around[0 if bare else -1]
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name, attributes = bool(tag[1]), tag[2].lower(), tag[3]
        if name in RAW:
            if not closing:
                end = re.compile(rf"</{name}\s*(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name == "br":
            lines[-1].append(" " if not apart else "")
            continue
        if name == "hr":
            end_line()
            continue
        if name in VOID:
            continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None) if still_open[name] else None
            if depth is not None:
                was_apart = apart
                for closed, is_apart, _ in open_tags[depth:]:
                    apart -= is_apart
                    articles -= closed in ("article", "main")
                for closed, *_ in reversed(open_tags[depth:]):
                    close(closed)
                del open_tags[depth:]
                end_line(WINDOW if was_apart and not apart or name in ("article", "main") else 0) if name not in INLINE or was_apart else None
            continue
        names = " ".join(a or b or c for a, b, c in NAME_VALUE.findall(attributes)) if attributes else ""
        # Headers inside an article hold its headline.
        by_name = name not in ("html", "body", "article", "main") and any(
            not (articles and found["head"]) and not (name in TEXTS and ORDINARY.fullmatch(found[0])) for found in APART_NAME.finditer(names))
        is_apart = name in APART and not (name == "header" and articles) or by_name or bool(attributes and HIDDEN.search(attributes))
        if name in ("p", "li", "td", "tr", "option") and open_tags and open_tags[-1][0] == name:  # closed by its successor
            close(name)
            apart -= open_tags.pop()[1]
        if name in ("article", "main"):
            if apart and not any_article:  # what holds the page's first article isn't apart, whatever its name
                open_tags = [(held, is_held_apart and held in NEVER, place) for held, is_held_apart, place in open_tags]
                apart = sum(is_held_apart for _, is_held_apart, _ in open_tags)
            any_article = any_article or not apart
            articles += 1
        if name not in INLINE:
            end_line(WINDOW if is_apart or name in ("article", "main") else 0)
        open_tags.append((name, is_apart, at))
        still_open[name] += 1
        if name not in PARTS:
            holders.append(at)
        if name not in INLINE:
            blocks.append(name)
        apart += is_apart
    return ["".join(line) for line in lines], inside, places


def joined(texts: list[tuple[int, int]], places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The texts (first line, line after the last) with those of one place made one, along with all between them.

    Adverts, figures and the like leave gaps in a text, but what follows is still in the same place.
    """
    whole: list[list[int]] = []
    outers: list[set[int]] = []  # all places of each text
    first_in: dict[int, int] = {}  # the first line of the text that a place was last seen in
    starts: list[int] = []
    for start, stop in texts:
        held = [place for place in places[start:stop] if place != (0, 0)]
        inner, outer = {place for place, _ in held}, {place for both in held for place in both}
        # A text that has since been joined to one before it is found by its line.
        first = min((bisect_right(starts, first_in[place]) - 1 for place in inner if place in first_in), default=len(whole))
        if first == len(whole) and whole and not outers[-1].isdisjoint(outer):
            first -= 1
        if first == len(whole):
            whole.append([start, stop])
            outers.append(outer)
            starts.append(start)
        else:
            whole[first][1] = stop
            outers[first].update(outer, *outers[first + 1 :])
            del whole[first + 1 :], outers[first + 1 :], starts[first + 1 :]
        first_in.update(dict.fromkeys(inner, start))
    return [(start, stop) for start, stop in whole]


def main_text(page: str | None) -> str:
    """The lines from each surge to the next dive: of all articles if the page marks any, else of the place with the most."""
    if not page:
        return ""
    lines, inside, places = page_lines(page)
    lines = [" ".join(line.split()) for line in lines]
    lengths = [len(line) for line in lines] + [0] * WINDOW
    texts: list[tuple[int, int]] = []
    surge, window = None, sum(lengths[:WINDOW])
    for i in range(len(lines) + 1):  # window: the text lengths of lines i to i + WINDOW - 1
        if surge is None and window and i < len(lines) and lengths[i]:
            surge = i
        elif surge is not None and not window:
            texts.append((surge, i))
            surge = None
        window += (lengths[i + WINDOW] if i + WINDOW < len(lengths) else 0) - (lengths[i] if i < len(lengths) else 0)
    if surge is not None:
        texts.append((surge, len(lines)))
    marked = [text for text in texts if inside[text[0]]]
    chosen = marked or [max(joined(texts, places), key=lambda text: sum(lengths[slice(*text)]))] if texts else []
    return " ".join(line for text in chosen for line in lines[slice(*text)] if line)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Character references are decoded, white space inside a line becomes one blank, and the lines are
    joined by one. A page that is null, empty or without text gives an empty text. Pages cut short are
    read as far as they go. Repeated rows are read each; an empty table gives an empty result; other
    columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in string_lists(batches, "html"):
            texts = list(map(main_text, sources))
            yield pa.RecordBatch.from_pydict({
                "page_id": part.column(0), "url": part.column(1),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    rows = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
