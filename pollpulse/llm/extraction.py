"""Main text of web pages by composite text density.

Every element gets a density: its characters outside links per tag. The sum of the densities
of its children is highest for the element that holds the article. From there the choice moves
up while the parent is about as dense and denser than the whole page, so that an article in
several sections stays whole. What stands beside the chosen element, on the path up to the
page's main element or its body, stays too unless it is mostly links or marked as something else:
a headline, a short section or a table belongs to the article however thin it is.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from pollpulse.llm.common import map_batches, table

#: Comments, elements of raw text, tags, and text; each runs on from where the last one ended.
TOKEN = re.compile(
    r"<!--(?:.*?-->|.*\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*+>(?:.*?</(?P=raw)\s*>|.*\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<rest>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>|<[!?][^<>]*+>|(?P<text><?[^<]*+)""",
    re.S | re.I)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br label".split())
#: Elements that don't belong to the article, by tag, or by the first or last word of a name in their role, class or id.
OTHER_TAGS = frozenset("head title nav header footer aside button select dialog menu".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent disqus footer gdpr header login masthead menu nav navbar navigation newsletter notice popup promo "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: A discussion stays out even where it is longer than the article.
DISCUSSION = frozenset("comment comments disqus replies".split())
#: First words of names that tell what an element has around or in it ("has-sidebar"), not what it is.
STATES = frozenset("has hide is no show with without".split())
#: First words of names for parts of the article; its header holds the headline.
OWN = frozenset("article content entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(("html", "body", "main", "article"))
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD_EDGE = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
#: A parent at least this dense, against the chosen element, is still article.
ALIKE = 0.5


@lru_cache(4096)
def _kinds(names: str) -> frozenset[str]:
    """What the names of a role, class or id say about an element: "cookie-bar" is about cookies."""
    kinds = set()
    for name in names.split():
        words = [word.lower() for word in WORD_EDGE.split(name) if word]
        if words and words[0] not in STATES:
            kinds |= {words[0], words[-1]} - ({"header"} if words[0] in OWN else set())
    return frozenset(kinds)


def _is_other(tag: str, rest: str, large: bool, in_form: bool) -> bool:
    """Whether an element is left out; a ``large`` one holds most of the page's text outside links."""
    if tag in ARTICLE:
        return False
    if tag in OTHER_TAGS or tag == "label" and in_form:
        return True
    kinds = _kinds(" ".join("".join(m) for m in MARKS.findall(rest))) if "=" in rest else frozenset()
    return not (DISCUSSION if large else OTHER_NAMES).isdisjoint(kinds) or tag == "form" and not large


def main_text(page: str | None, large: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one a line; empty if the page is null or has no text.

    ``large`` has the numbers of the elements that hold most of the page's text outside links. They
    are known after a first reading; a page is read again if one of them was left out.
    """
    parents, names, own, links, tags = [-1], ["#page"], [0], [0], [1]
    parts: list[tuple[int, str | None]] = []  # element and text, or None at the edge of a block
    begins, ends = [0], [0]
    path, other, in_link, all_chars, all_tags = [0], 0, 0, 0, 1
    held, left_out, forms = [0], [], 0  # characters outside links in each element, or before it while it is open

    def close(depth: int) -> None:
        nonlocal other, in_link, forms
        while len(path) > depth:
            node = path.pop()
            ends[node] = len(parts)
            held[node] = all_chars - held[node]
            forms -= names[node] == "form"
            in_link -= names[node] == "a"
            if names[node] not in INLINE:
                parts.append((node, None))
            if len(path) <= other:
                other = 0

    for found in TOKEN.finditer(page or ""):
        tag, text = found["tag"], found["text"]
        if text:
            text = html.unescape(text)
            size = len(text) - sum(map(text.count, " \n\t\r"))
            all_chars += size * (not in_link)
            if not other:
                parts.append((path[-1], text))
                own[path[-1]] += size
                links[path[-1]] += size * bool(in_link)
        elif tag:
            tag = tag.lower()
            if found["end"]:
                if tag not in EMPTY:
                    depth = next((d for d in range(len(path) - 1, 0, -1) if names[path[d]] == tag), 0)
                    if depth and not (tag in INLINE and any(names[n] not in INLINE for n in path[depth:])):
                        close(depth)
                continue
            all_tags += 1
            if tag in ARTICLE and other:
                close(other)
            if tag not in INLINE:  # a new block ends an open paragraph; an item ends the one before
                for d in range(len(path) - 1, 0, -1):
                    name = names[path[d]]
                    if name == "p" or name == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                        close(d)
                        break
                    if name not in INLINE:
                        break
            if tag in EMPTY:
                if not other:
                    parts.append((path[-1], " " if tag in INLINE else None))
                continue
            node = len(parents)
            if tag not in INLINE:
                parts.append((path[-1], None))
            parents.append(path[-1]), names.append(tag), own.append(0), links.append(0), tags.append(1)
            begins.append(len(parts)), ends.append(0)
            held.append(all_chars)
            in_link += tag == "a"
            if not other and _is_other(tag, found["rest"], node in large, forms > 0):
                other = len(path)
                if not _is_other(tag, found["rest"], True, forms > 0):
                    left_out.append(node)
            forms += tag == "form"
            path.append(node)
    close(0)
    if not large and any(2 * held[node] > all_chars for node in left_out):
        return main_text(page, frozenset(node for node, size in enumerate(held) if 2 * size > all_chars))

    chars = [a - b for a, b in zip(own, links, strict=True)]
    sums = [float(c) for c in chars]  # an element's own text counts as a child of one tag
    density = [0.0] * len(parents)
    for node in range(len(parents) - 1, -1, -1):
        density[node] = chars[node] / tags[node]
        if node:
            sums[parents[node]] += density[node]
            chars[parents[node]] += chars[node]
            links[parents[node]] += links[node]
            tags[parents[node]] += tags[node]
    frame = next((node for name in ("main", "article") for node in range(len(parents))
                  if names[node] == name and 2 * chars[node] > chars[0]), 0)
    framed = [node == frame for node in range(len(parents))]
    for node in range(frame + 1, len(parents)):
        framed[node] = framed[parents[node]]
    best = max((node for node in range(len(parents)) if framed[node]), key=sums.__getitem__)
    while best != frame and density[parents[best]] >= max(ALIKE * density[best], all_chars / all_tags):
        best = parents[best]

    above, node = set(), best
    while node != frame:
        node = parents[node]
        above.add(node)
    loose = {node: [own[node], 0] for node in above}  # characters outside and inside links, of text in no block of its own
    for node in range(frame + 1, len(parents)):
        if parents[node] in above and names[node] in INLINE:
            loose[parents[node]][0] += chars[node]
            loose[parents[node]][1] += links[node]
    linked = {node for node, (plain, in_links) in loose.items() if in_links > plain}
    dropped = [False] * len(parents)
    for node in range(frame + 1, len(parents)):
        parent = parents[node]
        dropped[node] = dropped[parent]
        if parent in above and node != best and node not in above:
            dropped[node] = parent in linked if names[node] in INLINE else (
                names[node] == "article" or links[node] > chars[node] and names[node] not in HEADINGS)
    blocks = "".join("\0" if text is None else text.replace("\0", "") for node, text in parts[begins[frame]:ends[frame]]
                     if text is None or not dropped[node] and node not in linked).split("\0")
    return "\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds the main text to each row's page_id and url; null and repeated rows are kept as they are."""

    def extracted(columns: dict[str, list]) -> dict[str, list]:
        texts = [main_text(page) for page in columns["html"]]
        return {"page_id": columns["page_id"], "url": columns["url"], "text": texts, "n_chars": list(map(len, texts))}

    return map_batches(pages.select("page_id", "url", "html"), extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, source_dir, "pages"))
