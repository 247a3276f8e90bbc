"""The main text of web pages, by a conditional random field over their leaf blocks.

A page is cut into leaf blocks: stretches of text with no block element inside. Each
has features from the tags, classes and roles above it and from its text, and the
likeliest labelling of the whole page tells the article from what surrounds it.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from apilens.llm.crf import ChainCRF, fit
from apilens.llm.page_examples import labelled_pages

#: Elements that end the block before them and hold blocks of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol optgroup option p pre search section select summary table tbody "
    "td textarea tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
SILENT = frozenset("title script style noscript template iframe object svg canvas audio video math".split())
#: Elements inside a list item whose content is never the next item of the list around them.
APART = "td th article section aside nav main header footer"
#: Elements that an opening tag closes with all that is open inside them, unless one of the second set is open inside them too.
CLOSES = {
    "li": ("li", f"ul ol menu dir {APART}"), "dt": ("dt dd", f"dl {APART}"), "dd": ("dt dd", f"dl {APART}"), "option": ("option", "select"), "optgroup": ("option optgroup", "select"),
    "td": ("td th", "table"), "th": ("td th", "table"), "tr": ("tr td th caption", "table"),
    "thead": ("thead tbody tfoot tr caption", "table"), "tbody": ("thead tbody tfoot tr caption", "table"), "tfoot": ("thead tbody tfoot tr caption", "table"),
}
CLOSES = {tag: (closed.split(), within.split()) for tag, (closed, within) in CLOSES.items()}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Tags above a block that tell something about it.
TAGS = "article main section nav header footer aside form ul ol table blockquote figure button label select p h1 h2 h3 li td pre".split()
#: What words in classes, ids and roles stand for.
HINTS = {
    "menu": "nav navigation menu navbar breadcrumb breadcrumbs pagination pager toc tabs toolbar",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion banner teaser",
    "side": "sidebar side aside widget widgets related recommended popular trending complementary more",
    "comment": "comment comments commentlist reply replies respond response responses disqus discussion reader readers feedback guestbook thread",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay newsletter subscribe signup paywall",
    "share": "share sharing social follow tags meta byline author",
    "edge": "footer header masthead copyright legal contentinfo colophon bottom top",
    "content": "article content post entry story body text main maincontent page",
}
HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}
#: Elements that hold single blocks; others that are repeated side by side hold records, such as comments.
SINGLE = frozenset("p h1 h2 h3 h4 h5 h6 td th dt option label legend caption".split())
#: A time of day, a year, or how long ago something was.
TIME = re.compile(r"\b\d{1,2}[:h]\d{2}\b|\b(?:19|20)\d\d\b|\bago\b|\b(?:vor|hace|il y a) \d", re.IGNORECASE)
FEATURES = {name: i for i, name in enumerate(["one", *TAGS, *HINTS, "record", "dated_record", "by_records", "length", "short", "linked", "some_link", "stop", "rights", "commas", "first"])}


class Blocks(HTMLParser):
    """Collects the leaf blocks of a page: text, names of features above it, and characters within links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, frozenset[str], int]] = []
        self.above: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements in ``above``, by tag
        self.text: list[str] = []
        self.silent: str | None = None
        self.depth = 0  # of elements like the silent one, opened inside it
        self.ends: dict[str, tuple[int, int]] = {}  # line and column of the last end tag of each silent element
        self.linked = self.in_link = 0
        self.records: list[tuple[int, str, str]] = [(0, "", "")]  # parent, tag and class of each element that may be one of several alike
        self.inside: list[int] = [0]  # for each open element in ``above``, the innermost of these records
        self.record_of: list[int] = []  # and for each block found

    def feed(self, data: str) -> None:
        small = data.lower() if len(data.lower()) == len(data) else data
        for tag in SILENT - {"script", "style"}:
            at = small.rfind(f"</{tag}")
            self.ends[tag] = (small.count("\n", 0, at) + 1, at - small.rfind("\n", 0, at) - 1) if at >= 0 else (0, 0)
        super().feed(data)

    def is_silent(self) -> bool:
        """Whether this place is in an element without text of the page. Only a script or style that is never closed goes on to the end."""
        if self.silent in self.ends and self.getpos() > self.ends[self.silent]:
            self.silent = None
        return self.silent is not None

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, self.above[-1][1], self.linked))
            self.record_of.append(self.inside[-1])
        self.text, self.linked = [], 0

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags, 0 without one."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def close_from(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.above) > place:
            self.places[self.above.pop()[0]].pop()
            self.inside.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.is_silent():
            self.depth += tag == self.silent
            return
        if tag in SILENT:
            self.silent, self.depth = tag, 0
        elif tag == "a":
            self.in_link = 1
        elif tag == "br":
            self.text.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        self.in_link = 0
        if tag in VOID:
            return
        if self.above[-1][0] == tag == "p":
            self.close_from(len(self.above) - 1)
        closed, within = CLOSES.get(tag, ((), ()))
        border = self.last(within)
        if outermost := min((self.places[t][bisect(self.places[t], border)] for t in closed if self.places[t] and self.places[t][-1] > border), default=0):
            self.close_from(outermost)
        words = re.findall(r"[a-z]+", " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower())
        self.places[tag].append(len(self.above))
        self.above.append((tag, self.above[-1][1] | {tag} | {HINT_OF[w] for w in words if w in HINT_OF}))
        self.inside.append(self.inside[-1] if tag in SINGLE else len(self.records))
        if tag not in SINGLE:
            self.records.append((self.inside[-2], tag, " ".join(v for k, v in attrs if k == "class" and v)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.is_silent():
            if tag == self.silent:
                self.depth -= 1
                if self.depth < 0:
                    self.silent = None
            return
        if tag == "a":
            self.in_link = 0
        if tag not in BLOCKS:
            return
        self.end_block()
        if place := self.last([tag]):
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        if not self.is_silent():
            self.text.append(data)
            self.linked += self.in_link * len(data)


def record_marks(records: list[tuple[int, str, str]], record_of: list[int], texts: list[str]) -> list[set[str]]:
    """For each block: whether it is in one of several like elements side by side that hold some blocks each, whether a time stands there too, and whether it stands beside such elements."""

    def around(record: int) -> Iterator[int]:
        for _ in range(4):
            if not record:
                return
            yield record
            record = records[record][0]

    alike, held, dated = Counter(records), Counter(), set()
    for own, text in zip(record_of, texts):
        held.update(around(own))
        if len(text) < 60 and TIME.search(text):
            dated.update(around(own))
    lists = {records[r][0] for r in dated if alike[records[r]] > 1 and held[r] > 1} - {0}
    marks = []
    for own in record_of:
        within = [r for r in around(own) if alike[records[r]] > 1 and held[r] > 1]
        marks.append(({"record"} if within else set()) | ({"dated_record"} if dated.intersection(within) else set()) | ({"by_records"} if own in lists else set()))
    return marks


def blocks(html: str | None) -> list[tuple[str, frozenset[str], int]]:
    """The leaf blocks of a page in order. A null page has none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    marks = record_marks(parser.records, parser.record_of, [text for text, _, _ in parser.found])
    return [(text, above | marked, linked) for (text, above, linked), marked in zip(parser.found, marks)]


def block_rows(found: list[tuple[str, frozenset[str], int]]) -> np.ndarray:
    """Features of the blocks of one page."""
    rows = np.zeros((len(found), len(FEATURES)))
    rows[:, 0] = 1
    for i, (text, above, linked) in enumerate(found):
        for name in above:
            if name in FEATURES:
                rows[i, FEATURES[name]] = 1
        share = min(1.0, linked / len(text))
        rows[i, -8:] = (min(1.0, log1p(len(text)) / 7), len(text) < 25, share, share > 0.3, text[-1] in ".!?…:»”\"", "©" in text or "(c)" in text.lower(), min(1.0, text.count(",") / 3), i == 0)
    return rows


def train(pages: Iterable[tuple[str, list[str]]]) -> ChainCRF:
    """A block model from pages and the blocks that make up their main text."""
    rows, labels, lengths = [], [], []
    for html, main in pages:
        found, left = blocks(html), list(main)
        for text, _, _ in found:
            labels.append(int(bool(left) and text == left[0]))
            if labels[-1]:
                left.pop(0)
        if left:
            raise ValueError(f"not a block of its page: {left[0]!r}")
        rows.append(block_rows(found))
        lengths.append(len(found))
    return fit(np.concatenate(rows), np.array(labels), np.array(lengths), decay=5e-5)


@cache
def default_model() -> ChainCRF:
    """The model of the labelled pages that come with the library."""
    return train(labelled_pages())


def main_texts(pages: list[str | None], model: ChainCRF) -> list[str]:
    """The main text of each page: its blocks in page order, joined by empty lines."""
    found = [blocks(html) for html in pages]
    if not any(found):
        return [""] * len(pages)
    chosen = iter(model.best(np.concatenate([block_rows(b) for b in found]), np.array([len(b) for b in found])))
    return ["\n\n".join([text for (text, _, _), main in zip(b, chosen) if main]) if b else "" for b in found]


def page_texts(pages: DataFrame, model: ChainCRF | None = None) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    The text is empty for a null page and for one without an article.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = main_texts(part.column(2).to_pylist(), model)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(pages["page_id"].cast("long"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
