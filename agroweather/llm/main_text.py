"""Extracting the main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
UNSEEN = "script|style|noscript|template|svg|math|head|iframe|object|canvas|select|textarea|button"
#: Elements around the article.
AROUND = frozenset("nav footer aside form menu dialog".split())
_WORD = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|"
         r"masthead|menu|modal|nav|navbar|navigation|newsletter|pagination|popup|promo|related|replies|search|share|"
         r"sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widgets?)")
_PLACE = (r"(?:area|articles|bar|block|body|bottom|box|buttons?|container|form|icons|inner|left|links|list|main|notice|"
          r"page|posts|right|section|site|slot|top|unit|wrap|wrapper|\d+)")
#: Whole classes, roles and ids that name such elements: ``sidebar`` and ``site-footer``, not ``has-sidebar``.
AROUND_NAME = re.compile(rf"(?:{_PLACE}[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|{_PLACE}))*", re.IGNORECASE)
#: Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hr html li main ol p pre section summary table tbody td tfoot th thead tr ul nav footer aside form".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({UNSEEN})(?=[\s>/])[^>]*>.*?</\1\s*>|<[!?][^>]*>", re.I | re.S)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_MAIN_ROLE = re.compile(r"""(?<![\w-])role\s*=\s*["']?main\b""", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose id is a link target in the text, not the name of a part of the page.
_TARGETS = _HEADINGS | {"section"}

#: Lines in a sliding window, and the characters in it that mark a surge of text.
WINDOW = 3
SURGE = 80


def lines_of(html: str) -> tuple[list[str], list[int], list[bool]]:
    """The page's lines without markup, how much each weighs, and which are headings.

    A line weighs as much as its text outside links. Where there are ``article`` or
    ``main`` elements, only lines inside them are given, and each weighs ``SURGE`` at least.
    Elements around the article are left out, unless the article is inside them. Each
    leaves ``WINDOW`` blank lines, so text before and after it never shares a window.
    """
    html = _HIDDEN.sub(" ", html)
    tags = [(m.start(), m.end(), m[1], m[2].lower(), m[3]) for m in _TAG.finditer(html)]
    texts = [html[a:b] for a, b in zip([0, *(t[1] for t in tags)], [*(t[0] for t in tags), len(html)], strict=True)]
    in_link, free, every = [False], [0], [0]
    for text, (_, _, closing, name, _) in zip(texts, [*tags, (0, 0, "", "", "")], strict=True):
        size = len(text.strip())
        every.append(every[-1] + size)
        free.append(free[-1] + (0 if in_link[-1] else size))
        in_link.append(not closing if name == "a" else in_link[-1])
    ends = _ends(tags)
    articles = _articles(tags, ends, every)
    starts = sorted(articles)
    titles = [n for n, (_, _, closing, name, _) in enumerate(tags) if name == "h1" and not closing]

    def held(count: list[int], start: int, end: int) -> int:
        return count[end + 1] - count[start + 1]

    def holds_the_text(start: int, end: int, scope: tuple[int, int]) -> bool:
        """Whether an element has an article in it, or the title (or it is a form) and most of the text.

        Comments, footers and sidebars have no title, however long they are.
        """
        if bisect(starts, end) > bisect(starts, start):
            return True
        if bisect(starts, scope[1]) > bisect(starts, scope[0]):
            return False
        if tags[start][3] != "form" and bisect(titles, end) == bisect(titles, start):
            return False
        count = free if held(free, *scope) else every
        return (count is free or tags[start][3] != "nav") and 2 * held(count, start, end) > held(count, *scope)

    lines, weights, headings, part, linked = [], [], [], [], 0

    def close(heading: bool = False) -> None:
        nonlocal part, linked
        text = " ".join(unescape("".join(part)).split())
        if text:
            lines.append(text)
            weights.append(max(SURGE if articles else 0, len(text) - linked))
            headings.append(heading)
        part, linked = [], 0

    n, scopes = 0, [(-1, len(tags))]
    while True:
        while n > scopes[-1][1]:
            scopes.pop()
        inside = len(scopes) > 1
        if inside or not articles:
            part.append(texts[n])
            linked += len(texts[n]) if in_link[n] else 0
        if n == len(tags):
            break
        name, rest, end = tags[n][3], tags[n][4], ends.get(n, len(tags))
        if n in articles:
            close()
            scopes.append((n, articles[n]))
        elif n in ends and end <= scopes[-1][1] and (
                name in AROUND or name == "header" and not inside or _named_around(name, rest)
        ) and not holds_the_text(n, end, scopes[-1]):
            close()
            lines.extend([""] * WINDOW)
            weights.extend([0] * WINDOW)
            headings.extend([False] * WINDOW)
            n = end
        elif name in BLOCKS:
            close(heading=name in _HEADINGS and tags[n][2] == "/")
        elif name == "br":
            part.append(" ")
        n += 1
    close()
    return lines, weights, headings


def _named_around(name: str, rest: str) -> bool:
    """Whether a class, the role or the id of a block says that it stands around the article.

    Ids of headings and sections are link targets and say nothing.
    """
    return name in BLOCKS and name not in ("html", "body", "main") and any(
        AROUND_NAME.fullmatch(word) for kind, value in _NAMES.findall(rest)
        if kind.lower() != "id" or name not in _TARGETS for word in value.strip("\"'").split())


def _articles(tags: list[tuple], ends: dict[int, int], every: list[int]) -> dict[int, int]:
    """Start and end tags of the ``article`` and ``main`` elements with text in them.

    An article that never ends reaches to the end of the page. Comments and teasers
    marked up as articles count only where there is no other.
    """
    found = {}
    for n, (_, _, closing, name, rest) in enumerate(tags):
        if not closing and (name in ("article", "main") or name in BLOCKS and _MAIN_ROLE.search(rest)):
            end = ends.get(n, len(tags))
            if every[end + 1] > every[n + 1]:
                found[n] = end
    return {n: end for n, end in found.items()
            if tags[n][3] != "article" or not _named_around(*tags[n][3:])} or found


def _ends(tags: list[tuple]) -> dict[int, int]:
    """The number of each element's end tag by that of its start tag.

    An element that never ends is missing, so a missing end tag drops nothing.
    """
    ends, begun = {}, defaultdict(list)
    for n, (_, _, closing, name, rest) in enumerate(tags):
        if not closing:
            if name not in VOID and not rest.endswith("/"):
                begun[name].append(n)
        elif begun[name]:
            ends[begun[name].pop()] = n
    return ends


def main_text(html: str | None) -> str:
    """The article of a page, a line per block; empty for null or a page without text.

    The weights of the lines are summed over windows of ``WINDOW`` lines. A stretch of
    windows that weigh anything is a candidate. It surges where a window reaches ``SURGE``
    characters or a heading has text of its own below it, and dives where the sum is back at zero.
    Everything from the start of a stretch that surges to its dive is kept, short lines
    too. If none surges, the heaviest stretch is the main text.

    Every line of an ``article`` or ``main`` element weighs enough to surge, so all of them
    are kept but for those of elements around the article. On other pages long lists of
    links weigh nothing and are left out.
    """
    if not html:
        return ""
    lines, weights, headings = lines_of(html)
    if not lines:
        return ""
    weights, headings = np.array(weights), np.array(headings)
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))[:len(weights)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], (sums > 0).astype(np.int8), [0]))))
    stretches = [slice(*ends) for ends in zip(edges[::2], edges[1::2], strict=True)]
    if not stretches:
        return "\n".join(line for line in lines if line)

    def surges(stretch: slice) -> bool:
        under = headings[stretch].cumsum() > 0
        return sums[stretch].max() >= SURGE or (weights[stretch] * under * ~headings[stretch]).any()

    kept = [s for s in stretches if surges(s)] or [max(stretches, key=lambda s: sums[s].sum())]
    return "\n".join(line for stretch in kept for line in lines[stretch] if line)


def extract_main_text(html: Column | str) -> Column:
    """Column with the main text of a column of whole pages."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return extracted(html)
