"""Main text of web pages by composite text density.

The page is read into a tree without the parts that are never article text:
menus, page headers, footers, sidebars, notices, adverts, forms, comments,
scripts and styles.  Every node gets its characters per tag, adjusted for how
many of them are links.  The subtree whose children's densities sum highest
holds the article; the lowest density on its path to the body is the threshold
above which other parts of the page belong to it as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import e, log

from pyspark.sql import DataFrame

from starloom.llm.words import append_columns

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>", re.S
)
NAMES = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# elements without content, elements whose content is not markup, and elements that start a new block
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# elements and class, id or role words that mark what is not article text
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pager pagination popup promo promotion related replies respond search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
WHOLE = frozenset("html body main article".split())
GROUPS = frozenset("div section span".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_WORDS = frozenset("article entry post".split())
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
# an element that holds this share of a page's text is its frame, whatever its name says
FRAME_SHARE = 0.9
MOST_FRAMES = 8
LAYOUT = frozenset("with has no without wrap wrapper container layout".split())
CLOSES = {"li": "li", "tr": "tr", "dt": "dd dt", "dd": "dd dt", "td": "td th", "th": "td th", "option": "option"}


def _beside_article(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if tag in WHOLE or not attributes:
        return False
    # ids of headings and of an article's sections are made from their titles
    ignored = {"id"} if tag in HEADINGS or (tag == "section" and in_article) else set()
    if tag in HEADINGS and in_article:
        ignored.add("class")
    named = [name for key, value in NAMES.findall(attributes) if key.lower() not in ignored for name in value.lower().strip("\"'").split()]
    if in_article:
        # there a longer name describes its content: share-price, related-work-section
        named = [name for name in named if name.count("-") < (2 if tag in GROUPS else 1)]
    words = {w for name in named for w in re.split(r"[^a-z]+", name)}
    if in_article or words & ARTICLE_WORDS:
        words.discard("header")
    return bool(words & ASIDE_WORDS and not words & LAYOUT) or bool(HIDDEN.search(attributes))


def _may_frame(tag: str, attributes: str) -> bool:
    """Whether an element beside the article could still be the frame around it."""
    if HIDDEN.search(attributes) or (tag in ASIDE and tag != "form"):
        return False
    return not COMMENT_WORDS & {w for _, value in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())}


class _Page:
    """Nodes in document order; a node's subtree is the range up to its ``end``.

    ``frames`` are places in the source of elements to read whatever their names.
    """

    def __init__(self, source: str, frames: frozenset[int] = frozenset()):
        self.frames, self.all_chars = frames, 0
        # elements left out: place, characters, whether one could be a frame
        self.left_out: list[list[int]] = []
        self.tags, self.parents, self.ends = ["body"], [-1], [0]
        self.chars, self.links = [0], [0]
        self.texts: list[tuple[int, int, str]] = []
        self._read(source)

    def _read(self, source: str) -> None:
        open_nodes, at, block, skipped = [(0, "body")], 0, 0, 0
        articles = in_links = 0
        is_open: Counter[str] = Counter()

        def close(count: int) -> None:
            nonlocal articles, in_links, skipped
            for node, tag in reversed(open_nodes[-count:] if count else []):
                is_open[tag] -= 1
                if node < 0:
                    skipped -= 1
                    continue
                self.ends[node] = len(self.tags)
                articles -= tag in ("article", "main")
                in_links -= tag == "a"
            if count:
                del open_nodes[-count:]

        def take(text: str) -> None:
            self.all_chars += len(text.strip())
            if skipped:
                self.left_out[-1][1] += len(text.strip())
            if skipped or not text:
                return
            if text.isspace():
                # parts words of neighbouring inline elements
                self.texts.append((open_nodes[-1][0], block, " "))
                return
            node, size = open_nodes[-1][0], len(text.strip())
            self.texts.append((node, block, text))
            self.chars[node] += size
            self.links[node] += size if in_links else 0

        # no tag ends after the last >
        last = source.rfind(">") + 1
        while at < last and (found := TOKEN.search(source, at)):
            take(source[at : found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            block += tag in BLOCKS
            if found[1]:
                if is_open[tag]:
                    close(next(i for i, (_, name) in enumerate(reversed(open_nodes), 1) if name == tag))
                continue
            if tag == "svg" and (found[3] or "").endswith("/"):
                continue
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            if tag in ("td", "th", "br") and not skipped:
                self.texts.append((open_nodes[-1][0], block, " "))
            if tag in VOID or tag in ("html", "body"):
                continue
            ending = CLOSES.get(tag, "p" if tag in BLOCKS else "").split()
            for depth, (_, name) in enumerate(reversed(open_nodes) if ending else (), 1):
                if name in ending:
                    close(depth)
                    break
                if name in BLOCKS or name in ("td", "th"):
                    break
            is_open[tag] += 1
            if skipped or (at not in self.frames and _beside_article(tag, found[3] or "", articles > 0)):
                if not skipped:
                    self.left_out.append([at, 0, _may_frame(tag, found[3] or "")])
                open_nodes.append((-1, tag))
                skipped += 1
                continue
            open_nodes.append((len(self.tags), tag))
            self.parents.append(open_nodes[-2][0])
            self.tags.append(tag)
            self.ends.append(0)
            self.chars.append(0)
            self.links.append(0)
            articles += tag in ("article", "main")
            in_links += tag == "a"
        take(source[at:].partition("<!--")[0])
        close(len(open_nodes))

    def frame(self) -> int | None:
        """The place of an element that was left out though it frames the page."""
        held = [place for place, chars, may in self.left_out if may and chars and chars >= FRAME_SHARE * self.all_chars]
        return held[0] if held else None

    def article(self) -> list[int]:
        """Nodes whose subtrees make up the article."""
        size = len(self.tags)
        chars, links, tags, link_tags = self.chars[:], self.links[:], [1] * size, [int(t == "a") for t in self.tags]
        for node in range(size - 1, 0, -1):
            for held in (chars, links, tags, link_tags):
                held[self.parents[node]] += held[node]
        share = links[0] / max(chars[0], 1)
        density, sums = [0.0] * size, [0.0] * size
        for node in range(size - 1, -1, -1):
            c, linked = chars[node], links[node]
            if c:
                base = log(c / max(c - linked, 1) * linked + share * c + e)
                ratio = c / max(linked, 1) * tags[node] / max(link_tags[node], 1)
                density[node] = c / tags[node] * log(max(ratio, 1)) / log(max(base, 1.0001))
            if node:
                sums[self.parents[node]] += density[node]
        best = max(range(size), key=lambda node: (sums[node], -node))
        path, node = [density[best]], best
        while node > 0:
            node = self.parents[node]
            path.append(density[node])
        least, chosen, node = min(path), [], 0
        while node < size:
            inside = node == best or not node < best < self.ends[node]
            if inside and chars[node] and density[node] >= least:
                chosen.append(self._whole(node))
                node = self.ends[node]
            else:
                node += 1
        return chosen

    def _whole(self, node: int) -> int:
        """The outermost article or main element around a node, else the node with the headings before it."""
        found, above = node, node
        while above > 0:
            above = self.parents[above]
            found = above if self.tags[above] in ("article", "main") else found
        if found == node:
            parent = self.parents[node]
            if any(self.tags[k] in ("h1", "h2", "h3") and self.parents[k] == parent for k in range(parent + 1, node)):
                found = parent
        return found


def main_text(source: str) -> str:
    """The article's blocks in page order, joined by an empty line."""
    page = _Page(source)
    while (frame := page.frame()) is not None and len(page.frames) < MOST_FRAMES:
        page = _Page(source, page.frames | {frame})
    inside = bytearray(len(page.tags))
    for node in page.article():
        inside[node : page.ends[node]] = b"\1" * (page.ends[node] - node)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if inside[node]:
            blocks.setdefault(block, []).append(text)
    found = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(text for text in found if text)


def extract_text(pages: DataFrame, keep: list[str] | None = None, source: str = "html") -> DataFrame:
    """Add ``text`` (the article, empty if there is none) and ``n_chars`` (its code points) to every page.

    A null page is empty.  Unclosed and misplaced tags end where a browser
    would end them; repeated pages give the same text.
    """

    def start():
        def work(sources: list[bytes]) -> dict[str, list]:
            texts = [main_text(page.decode("utf-8", "replace")) for page in sources]
            return {"text": texts, "n_chars": [len(text) for text in texts]}

        return work

    return append_columns(pages, start, "text string, n_chars bigint", keep, text=source)
