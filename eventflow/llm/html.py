"""Main text of web pages by the distribution of text over lines.

Markup and furniture such as menus are stripped, with one line for every block of text.
Text lengths, links left out, are summed over a sliding window of lines. The sums surge
where an article begins and dive where only links follow. All text from the first surge
to the last dive is kept, however short. Names of elements and article marks are hints:
they weigh, but the text decides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from eventflow.llm.arrow import map_texts

WINDOW = 3
LEAST_SURGE = 40  # characters in a window
# Text inside or outside article elements counts from this share of the heavier of both.
LEAST_SHARE = 0.2
# Weight of text in article and main elements. Text outside has to be longer than the article to count beside it.
MARKED_WEIGHT = 6
SEPARATORS = " |/\\·•-–—»›«‹>,:"
SENTENCE_ENDS = tuple(".!?…。！？")
QUOTES = "\"'”’»)]"
NOTICE = re.compile(r"(?:©|\(c\)|copyright\b)\W*(?:©|\(c\))?\W*\d{4}|\ball rights reserved\b"
                    r"|\b(?:we|(?:this|our) (?:web ?)?site)\b.{0,20}\buses? cookies\b", re.I)
LONGEST_NOTICE = 300
LEAST_ARTICLE = 200  # an element with less text is no article that goes by a wrong name

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|svg|math|iframe|object|select|textarea|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
# Elements around the text of a page, and words in class, id or role that name them.
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "respond search share sharing sidebar social sponsor sponsored subscribe widget".split())
# These also name sections of articles, so the element has to be short or mostly links.
DOUBTFUL_NAMES = frozenset("notice notices popup promoted related respond search share sharing social sponsor subscribe widget".split())
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
# Words that may stand beside them in a name. Others, as in has-sidebar or related-work, give it another meaning.
SIDE_WORDS = frozenset("area bar block body bottom box button buttons container content global group icons inner item left link links list "
                       "main outer page panel post posts primary right secondary section site thread top wrap wrapper".split())
CONTAINERS = frozenset(("article", "main"))
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Named:
    """An element whose name suggests that it does not belong to the article."""

    names: frozenset[str]
    holds_article: bool = False  # an article element or a page title lies inside
    text: int = 0
    own: int = 0  # the part of text outside links

    def is_furniture(self, page: int, article_elsewhere: bool) -> bool:
        """``page`` is the length of all text of the page outside links."""
        if self.holds_article:
            return False
        if self.names & COMMENT_NAMES:
            return self.own < page
        if 2 * self.own > page and self.own >= LEAST_ARTICLE and not article_elsewhere:
            return False
        return bool(self.names - DOUBTFUL_NAMES) or self.own <= LEAST_SHARE * page or 2 * self.own < self.text


class Line(NamedTuple):
    text: str
    size: int  # of the text outside links
    article: int  # number of the outermost article or main element around it, 0 outside
    is_title: bool
    inside: tuple[Named, ...]


def furniture_names(attributes: str) -> frozenset[str]:
    """Words for furniture in class, id and role, from names that hold no words with another meaning."""
    found: set[str] = set()
    for _, value in ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").split():
            words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
            if words <= FURNITURE_NAMES | SIDE_WORDS:
                found |= words & FURNITURE_NAMES
    return frozenset(found)


def page_lines(html: str) -> list[Line]:
    """The text of every block outside furniture.

    An element without an end tag ends with the element around it.
    """
    lines: list[Line] = []
    text: list[str] = []
    own: list[str] = []  # the part of text outside links
    open_tags: list[str] = []
    named: list[tuple[int, Named]] = []  # with the depth at which each began
    skipped, articles, article, links, in_link, at = 0, 0, 0, 0, False, 0  # skipped: depth at which furniture began

    def end_line() -> None:
        nonlocal links
        if line := " ".join(unescape("".join(text)).split()):
            size = len(" ".join(unescape(" ".join(own)).split()).strip(SEPARATORS)) if links else len(line)
            lines.append(Line(line, size, article if articles else 0, "h1" in open_tags, tuple(element for _, element in named)))
        text.clear()
        own.clear()
        links = int(in_link)

    for match in MARKUP.finditer(html):
        if not skipped:
            text.append(html[at:match.start()])
            if not in_link:
                own.append(text[-1])
        at = match.end()
        closing, name, attributes = match[2], (match[3] or "").lower(), match[4] or ""
        if not name:
            continue
        if name == "br" and not skipped:
            text.append(" ")
        elif name not in INLINE and not skipped:
            end_line()
        if name == "a" and not skipped:
            # A linked page title is a title all the same.
            in_link = not closing and "href" in attributes.lower() and "h1" not in open_tags[-2:]
            links += in_link
        if name in EMPTY or attributes.endswith("/"):
            continue
        if not closing:
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and name in open_tags[-1:]:
                open_tags.pop()
                skipped = skipped if skipped <= len(open_tags) else 0
            while named and named[-1][0] > len(open_tags):
                named.pop()
            open_tags.append(name)
            if skipped:
                continue
            names = furniture_names(attributes) if attributes and name not in ("html", "body") else frozenset()
            if name in CONTAINERS and not names & COMMENT_NAMES:
                article += not articles
                articles += 1
            if (name in CONTAINERS and not names & COMMENT_NAMES) or name == "h1":
                for _, element in named:
                    element.holds_article = True
            if name in FURNITURE and not (name == "header" and articles) or name in INLINE and names - DOUBTFUL_NAMES:
                skipped = len(open_tags)
            elif names and name not in INLINE and (name not in CONTAINERS or names & COMMENT_NAMES):
                named.append((len(open_tags), Named(names)))
        elif name in open_tags:
            while open_tags:
                depth, last = len(open_tags), open_tags.pop()
                is_comments = bool(named) and named[-1][0] == depth
                if is_comments:
                    named.pop()
                articles -= last in CONTAINERS and not is_comments and (not skipped or depth <= skipped)
                if skipped == depth:
                    skipped = 0
                if last == name:
                    break
    if not skipped:
        text.append(html[at:])
        if not in_link:
            own.append(text[-1])
    end_line()
    return lines


def without_furniture(lines: list[Line]) -> list[Line]:
    """Lines outside named elements that are furniture, and without notices outside the article."""
    for line in lines:
        for element in line.inside:
            element.text += len(line.text)
            element.own += line.size
    page, marked = sum(line.size for line in lines), any(line.article or line.is_title for line in lines)
    return [line for line in lines if not any(element.is_furniture(page, marked) for element in line.inside)
            and (line.article or len(line.text) > LONGEST_NOTICE or not NOTICE.search(line.text))]


def is_sentence(text: str) -> bool:
    return text.rstrip(QUOTES).endswith(SENTENCE_ENDS) and len(text.split(None, 3)) > 2


def line_weights(lines: list[Line]) -> np.ndarray:
    """Length of the text that may be the article's; a sentence or a marked line is enough for a surge."""
    totals: dict[int, int] = {}
    for line in lines:
        totals[line.article] = totals.get(line.article, 0) + (MARKED_WEIGHT * len(line.text) if line.article else line.size)
    heaviest = max(totals, key=totals.__getitem__, default=0)
    counts = {part for part, total in totals.items() if total >= LEAST_SHARE * totals[heaviest] or part and heaviest}
    return np.array([0 if line.article not in counts else max(LEAST_SURGE, len(line.text)) if line.article
                     else max(LEAST_SURGE, line.size) if line.size and is_sentence(line.text) else line.size for line in lines])


def main_text(html: str) -> str:
    """All text from the first surge to the last dive, in page order.

    The windows between a surge and a dive all hold text, and one holds LEAST_SURGE characters.
    """
    lines = without_furniture(page_lines(html))
    weights = line_weights(lines)
    sums = np.convolve(weights, np.ones(WINDOW, int))[WINDOW - 1:] if len(weights) else weights  # of a line and those after it
    dives = np.flatnonzero(sums == 0)
    surges = np.flatnonzero(sums >= LEAST_SURGE)
    if not len(surges):
        return "\n".join(line.text for line, weight in zip(lines, weights) if weight)
    before, after = np.searchsorted(dives, surges[0]), np.searchsorted(dives, surges[-1])
    start, end = dives[before - 1] + 1 if before else 0, dives[after] if after < len(dives) else len(lines)
    text = start + np.flatnonzero(weights[start:end])
    return "\n".join(line.text for line in lines[text[0]:text[-1] + 1])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page. A null or empty page has an empty text."""

    def extract(html: bytes) -> tuple[str, int]:
        text = main_text(html.decode(errors="replace"))
        return text, len(text)

    return map_texts(pages, "html", ["page_id", "url"], extract, "text string, n_chars long")
