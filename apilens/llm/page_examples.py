"""Labelled example pages, made by rule from common page layouts.

The text is invented; what the pages teach is where an article stands: in which
elements, under which class names, and among what else.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import escape
from random import Random

#: Containers of the article, from well marked to not marked at all.
ARTICLES = [
    "<article>{}</article>",
    "<main><article>{}</article></main>",
    '<main id="content">{}</main>',
    '<div class="content">{}</div>',
    '<div id="main-content"><div class="post">{}</div></div>',
    '<div class="entry-content">{}</div>',
    '<section class="story-body">{}</section>',
    '<div class="wrap"><div>{}</div></div>',
    '<table><tr><td>{}</td></tr></table>',
    "<div>{}</div>",
]
#: What stands before an article. {s} is a sentence, {n} a list of links, {w} a word or two, {t} a time.
BEFORE = [
    "<nav><ul>{n}</ul></nav>",
    '<div class="menu"><ul>{n}</ul></div>',
    "<ul>{n}</ul>",
    "<header><p>{w}</p><ul>{n}</ul></header>",
    '<header class="masthead"><div>{w}</div><p>{s}</p></header>',
    '<div id="header"><p>{s}</p></div>',
    '<div class="ad">{s}</div>',
    '<div class="advertisement"><p>{s}</p></div>',
    '<div class="cookie-notice"><p>{s} {s}</p><button>{w}</button></div>',
    '<div role="alert">{s}</div>',
    '<div class="breadcrumbs"><a href="#">{w}</a> / <a href="#">{w}</a></div>',
    '<form action="#"><label>{w}</label><input name="q"><button>{w}</button></form>',
    "<aside><h3>{w}</h3><p>{s}</p></aside>",
]
#: What stands after an article.
AFTER = [
    "<footer>&copy; {w} &middot; {s}</footer>",
    "<footer><p>{s}</p><ul>{n}</ul></footer>",
    '<div id="footer"><p>&copy; {w}. {s}</p></div>',
    '<aside class="sidebar"><h2>{w}</h2><p>{s} {s}</p><ul>{n}</ul></aside>',
    '<div class="sidebar"><div class="widget"><h3>{w}</h3><p>{s}</p></div></div>',
    '<section class="comments"><h2>{w}</h2><p>{s} {s}</p><p>{s}</p></section>',
    '<div id="comments"><ol><li><p>{s} {s} {s}</p></li><li><p>{s}</p></li></ol></div>',
    '<div class="comment"><b>{w}</b><p>{s} {s}</p></div>',
    '<div class="related"><h3>{w}</h3><ul>{n}</ul></div>',
    '<div class="newsletter"><p>{s}</p><form><input><button>{w}</button></form></div>',
    "<form><p>{s}</p><label>{w}</label><select><option>{w}</option><option>{w}</option></select><textarea></textarea></form>",
    '<div class="share"><a href="#">{w}</a><a href="#">{w}</a></div>',
    '<div class="promo banner"><p>{s}</p></div>',
    # Comments that no class name tells apart: a name, a time and some words, again and again.
    "<h2>{w}</h2>" + '<div class="item"><b>{w}</b> <span>{t}</span><p>{s} {s}</p></div>' * 3,
    "<section><h3>{w}</h3>" + "<div><div>{w}</div><div>{t}</div><div>{s}</div></div>" * 4 + "</section>",
    "<ol>" + "<li><p>{w}, {t}</p><p>{s}</p></li>" * 3 + "</ol>",
    '<div class="box">' + '<article><header>{w} {t}</header><p>{s} {s}</p></article>' * 2 + "</div>",
]
#: What may interrupt an article.
WITHIN = ['<div class="ad">{s}</div>', '<aside><p>{s}</p></aside>', '<div class="share"><a href="#">{w}</a></div>', '<div class="related"><a href="#">{s}</a></div>']
SYLLABLES = "an ar be con da el en er ga ing ko la ment no or ra sa ti tion un ver wo".split()


class _Writer:
    """Invented words, sentences and paragraphs."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def word(self) -> str:
        return "".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4)))

    def words(self) -> str:
        return " ".join(self.word() for _ in range(self.random.randint(1, 3))).capitalize()

    def sentence(self) -> str:
        text = " ".join(self.word() + "," * (self.random.random() < 0.1) for _ in range(self.random.randint(2, 18)))
        return text.strip(",").capitalize() + "."

    def paragraph(self) -> str:
        """Mostly prose, at times a fragment, capitals or words with symbols: an article may hold any of these."""
        text = " ".join(self.sentence() for _ in range(self.random.choice([1, 1, 2, 3, 5, 9])))
        form = self.random.random()
        if form < 0.1:
            return text.upper().replace(" ", "!! ")
        if form < 0.2:
            return text.replace(" ", self.random.choice(["*** ", " | ", "&&& ", " "]))
        return self.words() if form < 0.3 else text

    def time(self) -> str:
        number = self.random.randint(1, 28)
        return self.random.choice([f"{number}/7/2023", f"{number} hours ago", f"vor {number} Tagen", f"il y a {number} h", f"2024-03-{number:02}", f"{number % 24}:{number + 20}"])

    def fill(self, layout: str) -> str:
        while (at := min((i for m in ("{s}", "{n}", "{w}", "{t}") if (i := layout.find(m)) >= 0), default=-1)) >= 0:
            links = "".join(f'<li><a href="/{self.word()}">{self.words()}</a></li>' for _ in range(self.random.randint(2, 7)))
            layout = layout[:at] + {"s": self.sentence(), "n": links, "w": self.words(), "t": self.time()}[layout[at + 1]] + layout[at + 3 :]
        return layout


def labelled_pages(count: int = 800, seed: int = 0) -> Iterator[tuple[str, list[str]]]:
    """``count`` pages, each with the blocks of its article in order."""
    write = _Writer(seed)
    random = write.random
    for number in range(count):
        if number % 12 == 0:  # a bare page: text and little or no markup
            main = [write.paragraph() for _ in range(random.choice([1, 1, 1, 2, 3]))]
            form = random.choice(["<p>{}</p>", "<p>{}", "<div>{}</div>", "<html><body><p>{}</p></body></html>"])
            yield "".join(form.format(escape(text)) for text in main), [" ".join(text.split()) for text in main]
            continue
        main = [write.words() if random.random() < 0.7 else write.paragraph()[:60].strip()]
        title, parts = main[0], [f"<h1>{escape(main[0])}</h1>"]
        if random.random() < 0.3:  # the article has no heading of its own
            main, parts = [], []
        for _ in range(random.choice([1, 1, 2, 4, 8])):
            text, form = write.paragraph(), random.random()
            if form < 0.08:
                items = [write.sentence() for _ in range(random.randint(2, 4))]
                parts.append("<ul>" + "".join(f"<li>{escape(x)}</li>" for x in items) + "</ul>")
                main += items
                continue
            if form < 0.12:
                head = write.words()
                parts.append(f"<section><h2>{escape(head)}</h2><p>{escape(text)}</p></section>")
                main += [head, " ".join(text.split())]
                continue
            if form < 0.16:
                text = write.words()
                parts.append(f"<h2>{escape(text)}</h2>")
            elif form < 0.22:
                parts.append(f"<blockquote>{escape(text)}</blockquote>")
            elif form < 0.3:
                head, _, rest = text.partition(" ")
                parts.append(f'<p><a href="#">{escape(head)}</a> {escape(rest)}</p>')
            else:
                parts.append(f"<p>{escape(text)}" + "</p>" * (random.random() < 0.8))
            main.append(" ".join(text.split()))
            if random.random() < 0.06:
                parts.append(write.fill(random.choice(WITHIN)))
        before = "".join(map(write.fill, random.sample(BEFORE, random.randint(0, 4))))
        after = "".join(map(write.fill, random.sample(AFTER, random.randint(0, 5))))
        yield f"<html><head><title>{escape(title)}</title></head><body>{before}{random.choice(ARTICLES).format(''.join(parts))}{after}</body></html>", main
