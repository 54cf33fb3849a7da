"""Main text of web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score positive and tags negative,
and one scan finds the contiguous run with the highest sum: the content region.
The weights come from pages that mark their own main text with an ``article`` or
``main`` element: what stands inside more often than outside scores higher.

The region names the element that holds the content, so that a short paragraph at
its edge isn't lost.  On pages that don't mark their main text, headlines and short
blocks may stand in elements of their own, so all around the region counts too, but
for menus: blocks whose words are mostly links.

Parts that are not content by their element or by the words of their class, id or
role (menus, adverts, comments, forms ...) score nothing and are left out of the text,
wherever they stand.  A form or such a word may also be around the whole content
("has-sidebar"), so neither rules out an element that holds the page's article or most
of its words.

A null or empty page, or one without content, has the text "".  Markup that is
cut off or closes wrongly is read as far as it goes.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Labelled pages that the weights are learned from; a fixed number, whatever the corpus.
LABELLED_PAGES = 2000

#: Elements whose content is text for programs, not markup.
RAW = "script|style|textarea|title|xmp|noembed|noframes|iframe"
TOKEN = re.compile(
    rf"<!--(?s:.*?)(?:-->|\Z)|<({RAW})\b[^>]*>(?s:.*?)(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[/!?a-z][^>]*(?:>|\Z)""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split())
#: Elements that end an open paragraph, and those that end an open one of their own kind.
ENDS_PARAGRAPH = BLOCK - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "caption"}
ENDS_SAME = frozenset("dd dt li option p td th tr".split())
#: Elements that never hold main text.
ASIDE = frozenset(
    "aside button canvas datalist dialog footer head input menu nav noscript object select svg template".split())
#: Words in a class, id or role that mark what isn't main text.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright discussion disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup privacy promo promoted promotion related replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Parts of a name that say nothing of what an element holds.
PLAIN_WORDS = frozenset(
    "area bar block body box button buttons container content form icons inner item items js left link links list module "
    "outer panel posts right section site slot top unit wrap wrapper".split())
#: Those of ``ASIDE_WORDS`` whose parts hold articles and long texts of their own.
OTHER_TEXTS = frozenset("comment comments discussion disqus promoted related replies sponsored".split())
CONTENT = ("article", "main")
#: Elements whose links are headlines, not menus.
HEADLINES = ("h1", "h2")
#: Elements that a menu may stand in; a part of a list goes with its list.
MENUS = BLOCK - {"dd", "dt", "li", "tr"}
KEEP = frozenset((*CONTENT, "html", "body", "p", "h1"))


class Page:
    """The elements and texts of a page, in page order."""

    def __init__(self, source: str):
        self.name, self.parent, self.end, self.aside = ["html"], [0], [0], [False]
        #: forms and elements with aside words, each with whether it has one of ``OTHER_TEXTS``
        self.doubtful: dict[int, bool] = {}
        #: (element, text or None, tag): a text, or the tag that stands there
        self.parts: list[tuple[int, str | None, str]] = []
        open_now, last = [0], 0
        self.opened = Counter(["html"])  # open elements of each name
        self.blocks = [0]  # places of the open blocks among the open elements
        for m in TOKEN.finditer(source):
            if m.start() > last:
                self.parts.append((open_now[-1], source[last:m.start()], ""))
            last = m.end()
            tag = (m[3] or "").lower()
            if not tag:
                continue
            if m[2]:
                if self.opened[tag] > (tag == "html"):
                    self._close(open_now, next(k for k in range(len(open_now) - 1, 0, -1) if self.name[open_now[k]] == tag))
            elif tag not in VOID:
                if tag in ENDS_PARAGRAPH and self.name[open_now[-1]] == "p" or tag in ENDS_SAME and self.name[open_now[-1]] == tag:
                    self._close(open_now, len(open_now) - 1)
                elif tag in ENDS_PARAGRAPH:  # a paragraph that bold text or the like has left open
                    k = self.blocks[-1]
                    if k and self.name[open_now[k]] == "p":
                        self._close(open_now, k)
                self.name.append(tag)
                self.parent.append(open_now[-1])
                self.end.append(0)
                self.aside.append(self.aside[open_now[-1]] or self._is_aside(tag))
                if not self.aside[-1] and tag not in KEEP:
                    words = self._aside_words(m[4], within=any(self.opened[c] for c in CONTENT))
                    if words or tag == "form":
                        self.doubtful[len(self.name) - 1] = not OTHER_TEXTS.isdisjoint(words)
                open_now.append(len(self.name) - 1)
                self.opened[tag] += 1
                if tag in BLOCK:
                    self.blocks.append(len(open_now) - 1)
            self.parts.append((open_now[-1], None, tag))
        if last < len(source):
            self.parts.append((open_now[-1], source[last:], ""))
        self._close(open_now, 0)
        if self.doubtful:
            self._rule_out()

    def _close(self, open_now: list[int], k: int) -> None:
        for element in open_now[k:]:
            self.end[element] = len(self.name)
            self.opened[self.name[element]] -= 1
        while self.blocks and self.blocks[-1] >= k:
            self.blocks.pop()
        del open_now[k:]

    def _is_aside(self, tag: str) -> bool:
        if tag == "header":  # a site's header, but not that of the article itself
            return not any(self.opened[c] for c in CONTENT)
        return tag in ASIDE or tag == "label" and self.opened["form"] > 0

    @staticmethod
    def _aside_words(attributes: str, within: bool) -> set[str]:
        """The aside words in an element's names.  Within an article or main, where "notice-board"
        may name a section, a name counts only if no other part of it says something else."""
        if "=" not in attributes:
            return set()
        found: set[str] = set()
        for name in (name for a in ATTRIBUTE.findall(attributes) for name in "".join(a).lower().split()):
            parts = set(re.findall("[a-z]+", name))
            if not within or parts <= ASIDE_WORDS | PLAIN_WORDS:
                found |= parts & ASIDE_WORDS
        return found

    def _rule_out(self) -> None:
        """Make the doubtful elements aside, but for those that hold the content."""
        words, around = [0] * len(self.name), [0] * len(self.name)
        for element, text, _ in self.parts:
            if text and not self.aside[element]:
                words[element] += len(text.split())
        for k in range(len(words) - 1, 0, -1):
            words[self.parent[k]] += words[k]
        #: whether an element is in comments or the like that are the smaller part of the page
        other = [False] * len(self.name)
        for k in range(1, len(words)):
            around[k] = around[self.parent[k]] + (k in self.doubtful)
            other[k] = other[self.parent[k]] or self.doubtful.get(k, False) and 2 * words[k] <= words[0]
        # of several articles, the page's own is the one in the fewest doubtful elements
        found = [k for k, name in enumerate(self.name) if name in CONTENT and words[k] and not other[k]]
        own = min(found, key=lambda k: (around[k], -words[k], k), default=None)
        for k, other_texts in self.doubtful.items():
            if own is not None and k < own < self.end[k]:
                continue
            apart = own is not None and not own < k < self.end[own]
            share = words[k] / max(1, words[0])
            self.aside[k] = apart and other_texts or share <= (0.9 if apart or other_texts else 0.5)
        for k in range(1, len(words)):
            self.aside[k] = self.aside[k] or self.aside[self.parent[k]]

    def leave_out_menus(self, region: int) -> None:
        """Make blocks aside that neither hold ``region`` nor stand in it and are mostly links."""
        words, links = [0] * len(self.name), [0] * len(self.name)
        headline, linked = [False] * len(self.name), [False] * len(self.name)
        for k in range(1, len(linked)):
            headline[k] = headline[self.parent[k]] or self.name[k] in HEADLINES
            linked[k] = (linked[self.parent[k]] or self.name[k] == "a") and not headline[k]
        for element, text, _ in self.parts:
            if text and not self.aside[element]:
                n = len(text.split())
                words[element] += n
                links[element] += n * linked[element]
        for k in range(len(words) - 1, 0, -1):
            words[self.parent[k]] += words[k]
            links[self.parent[k]] += links[k]
        for k in range(1, len(words)):
            if not region <= k < self.end[region]:
                menu = self.name[k] in MENUS and not k < region < self.end[k] and 2 * links[k] > words[k]
                self.aside[k] = self.aside[k] or self.aside[self.parent[k]] or menu

    def content(self) -> int | None:
        """The outermost element with most of the words among those that mark main text."""
        words = [0] * len(self.name)
        for element, text, _ in self.parts:
            if text:
                words[element] += len(text.split())
        for k in range(len(words) - 1, 0, -1):
            words[self.parent[k]] += words[k]
        found = [k for k, name in enumerate(self.name) if name in CONTENT and not self.aside[k]]
        return max(found, key=lambda k: (words[k], -k)) if found else None


def learn_weights(pages: Sequence[str]) -> dict[str, float]:
    """Score of a word (under "") and of each tag, from pages with marked main text.

    A score is the log-odds of standing inside the marked part, kept above 0 for
    words and between -3 and -0.5 for tags.  Unknown tags score as "?".
    """
    inside, outside = Counter(), Counter()
    for source in pages:
        page = Page(source)
        marked = page.content()
        for element, text, tag in page.parts if marked is not None else []:
            (inside if marked <= element < page.end[marked] else outside)[tag] += len(text.split()) if text else 1
    n_in, n_out = sum(inside.values()) + 1, sum(outside.values()) + 1
    odds = {t: math.log((inside[t] + 1) / n_in) - math.log((outside[t] + 1) / n_out) for t in {*inside, *outside, ""}}
    return {t: max(0.2, x) if t == "" else min(-0.5, max(-3.0, x)) for t, x in odds.items()} | {"?": -1.0}


def best_run(scores: Sequence[float]) -> tuple[int, int]:
    """First and last index of the run with the highest sum, (0, -1) if none is above 0."""
    best, run, start, found = 0.0, 0.0, 0, (0, -1)
    for k, score in enumerate(scores):
        if run <= 0:
            run, start = 0.0, k
        run += score
        if run > best:
            best, found = run, (start, k)
    return found


def decoded(text: str) -> str:
    """``text`` with character references as characters.

    Eight digits are beyond all characters already, and Python refuses to read thousands."""
    return entities.unescape(re.sub(r"(?<=&#)[0-9]{9,}", lambda digits: digits[0].lstrip("0")[:8] or "0", text))


def main_text(source: str | None, weights: Mapping[str, float]) -> str:
    """The blocks of a page's main text, with an empty line between them."""
    page = Page(source or "")
    unknown = weights["?"]
    scores = [weights.get(tag, unknown) if text is None else 0.0 if page.aside[element] else weights[""] * len(text.split())
              for element, text, tag in page.parts]
    first, last = best_run(scores)
    if last < first:
        return ""
    # the element that holds the whole region, then the marked or block element around it
    held = [page.parts[k][0] for k in (first, last)]
    top = held[0]
    while not (top <= held[1] < page.end[top]):
        top = page.parent[top]
    above = [top]
    while above[-1]:
        above.append(page.parent[above[-1]])
    marked = [k for k in above if page.name[k] in CONTENT]
    if marked:
        top = marked[-1]
    else:
        page.leave_out_menus(next((k for k in above if page.name[k] in ("section", "div", "td", "body", "html")), 0))
        top = 0

    blocks, current = [], []
    for element, text, tag in page.parts:
        if text is None:
            if tag in BLOCK:
                blocks.append(current)
                current = []
            elif tag == "br":
                current.append(" ")
        elif top <= element < page.end[top] and not page.aside[element]:
            current.append(text)
    joined = (" ".join(decoded("".join(b)).split()) for b in [*blocks, current] if b)
    return "\n\n".join(b for b in joined if b)


def extract(pages: DataFrame, carry: Sequence[str], html_column: str = "html",
            labelled_pages: int = LABELLED_PAGES) -> DataFrame:
    """The columns ``carry`` of ``pages`` and ``text``, the main text of each page.

    The weights are learned on the driver from about ``labelled_pages`` different pages,
    drawn by a hash of their source.
    """
    source = F.col(f"`{html_column}`").cast("string")
    marked = pages.select(source.alias("html")).filter(F.lower("html").rlike("<(article|main)\\b"))
    share = labelled_pages / max(1, marked.agg(F.approx_count_distinct(F.xxhash64("html"))).first()[0])
    drawn = marked.filter(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share * (1 << 30)).distinct()
    weights = learn_weights(sorted(r["html"] for r in drawn.collect()))
    kept = [c for c in carry if c != "text"]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], source.alias("_html"))
    schema = StructType([*rows.schema.fields[:-1], StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                text = pa.array([main_text(x, weights) for x in part.column("_html").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], text], names=[*kept, "text"])

    return rows.mapInArrow(run, schema)
