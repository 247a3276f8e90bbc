"""Web pages, archives and embeddings on small made-up rows."""

import hashlib
import io
import random

import numpy as np
import pytest

from apilens.llm import embedding_dedup, page_text, warc
from apilens.llm.page_archive import archived
from apilens.llm.page_examples import labelled_pages
from apilens.llm.scratch import Scratch

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<article><h1>Fish &amp; chips</h1><p>Two   words<br>and more.<p>Second &#8211; part.</article>
<section class="comments"><p>I liked this a lot, thank you.</p></section><footer>&copy; Us</footer><script>x("</p>")</script></body>"""


def test_article_text(spark):
    rows = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.page_texts(rows).collect()}
    want = "Fish & chips\n\nTwo words and more.\n\nSecond – part."
    assert found == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}
    assert page_text.page_texts(rows.where("false")).count() == 0


PROSE = [
    "The council approved the new bridge on Monday, after a long debate.", "It will open next year, the mayor said, if the weather allows it.", "Prices rose by a third.",
    "Engineers had warned that the old one, built in 1931, would not last.",
]
LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "Contact"))
REMARKS = "".join(f"<div class='r'><b>{name}</b> <i>{n} hours ago</i><p>{text}</p></div>" for n, (name, text) in enumerate([("Ann", "Nice idea, I like it."), ("Bob", "Too late, as always."), ("Cid", "Who pays?")], 2))
#: Made-up page layouts; {} is the article.
LAYOUTS = [
    "<head><title>Bridge</title>{}", "<title>Bridge</title><body>{}", "{}", "<body><article>{}</article>" + REMARKS.join(["<div class='responses'>", "</div>"]),
    f"<body><nav>{LINKS}</nav><main>{{}}</main><div id=discussion-area>{REMARKS}</div><footer>(c) 2024 The Paper</footer>",
    f"<body><div class=top-bar><ul>{LINKS}</ul></div><div class=columns><div class=left>{{}}</div><div class='right sidebar'><h3>Popular</h3><ul>{LINKS}</ul></div></div>",
    "<body><noscript>{}", "<body><article><svg><svg><text>a</text></svg><text>b</text></svg>{}</article>",
    f"<body><header><h2>The Paper</h2></header><section class=post-body>{{}}</section><section><h4>3 remarks</h4>{REMARKS}</section>",
    f"<body><div role=navigation>{LINKS}</div><div itemprop=articleBody>{{}}</div><form><label>Your mail</label><input><button>Send</button></form>",
    f"<body><table><tr><td><ul>{LINKS}</ul></td><td>{{}}</td></tr></table>", "<body><div class='gdpr-box'><p>We use cookies, as others do.</p><button>Fine</button></div><div>{}</div>",
]


def test_layouts_written_by_hand():
    """Layouts that the training pages don't have, with articles of one to four paragraphs."""
    pages = [(layout.format("".join(f"<p>{p}</p>" for p in PROSE[:n])), "\n\n".join(PROSE[:n])) for layout in LAYOUTS for n in (1, 2, 4)]
    found = page_text.main_texts([html for html, _ in pages], page_text.default_model())
    wrong = [html for text, (html, want) in zip(found, pages) if text != want]
    assert len(wrong) <= 0.05 * len(pages), wrong


def test_pages_with_other_columns_repeats_and_long_texts(spark):
    long = "<p>" + "A long text, with words. " * 40_000
    rows = [(1, "u", PAGE, "x", 1), (1, "u", PAGE, "x", 1), (2, "u", long, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, payload_digest int")
    found = {r.page_id: r.n_chars for r in page_text.page_texts(pages).collect()}
    assert found[2] == 40_000 * 25 - 1 and page_text.page_texts(pages).count() == archived(pages).count() == 3


def test_training_like_pages():
    """Articles are found in further pages of the kind that the model was trained on."""
    pages = list(labelled_pages(200, seed=99))
    found = page_text.main_texts([html for html, _ in pages], page_text.default_model())
    assert sum(text == "\n\n".join(main) for text, (_, main) in zip(found, pages)) >= 170


@pytest.mark.parametrize("many", [3, 500])
def test_long_lists_and_tables_end(many):
    """Elements without end tags don't keep what is around them open, however many there are."""
    menu = "<nav><ul>" + "<li><p>Item<ul><li>Inner</ul>" * many + "</ul></nav>"
    table = "<table>" + "<tr><td><p>Cell<td>Next" * many + "</table>"
    found = page_text.blocks(f"<body>{menu}<article><p>Text{table}<p>More</article><footer>End</footer>" + "<div>" * many + "Deep" + "</div>" * many + "<p>Last")
    above = {text: tags for text, tags, _ in found}
    assert "nav" in above["Inner"] and "li" in above["Inner"] and "table" in above["Next"]
    assert not above["Text"] & {"nav", "ul", "li"} and "article" in above["More"] and not above["More"] & {"table", "td"}
    assert not above["End"] & {"article", "nav", "table"} and above["Last"] == {"body", "p"}


def test_archives(spark):
    long, longer = "<p>" + "a" * 1500, "é" * 700
    rows = [(1, "http://a/1", long), (2, "http://a/2\r\nx: y", long), (3, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", longer)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rows_found = archived(pages).collect()
    assert {r.page_id: r.payload_digest for r in rows_found} == {i: hashlib.sha1((html or "").encode()).hexdigest() for i, _, html in rows}
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in rows_found}
    assert found == {
        1: (1503, "revisit", 3), 2: (1503, "revisit", 3), 3: (1503, "response", None), 4: (5, "response", None), 5: (5, "response", None),
        6: (0, "response", None), 7: (1400, "response", None),
    }
    assert archived(pages.where("false")).count() == 0


def test_filters_reach_the_headers(spark):
    warc.register(spark)
    records = [("response", f"urn:{i}", f"http://{'a' if i % 2 else 'b'}/{i}", "d", None, 3, b"abc") for i in range(10)]
    for compression in ("gzip", "none"):
        path = Scratch(spark).path("archive")
        spark.createDataFrame(records, warc.DDL).repartition(3).write.format("warc").mode("append").option("compression", compression).save(path)
        read = spark.read.format("warc").load(path)
        assert read.where("record_type = 'response' and target_uri like 'http://a/%'").count() == 5
        assert {bytes(r.payload) for r in read.collect()} == {b"abc"}
        assert spark.read.format("warc").option("payload", "false").load(path).where("payload is null").count() == 10


def test_unwanted_payloads_are_passed_over():
    class Watched(io.BytesIO):
        seen = 0

        def read(self, *size):
            out = super().read(*size)
            self.seen += len(out)
            return out

    record = {"record_type": "response", "record_id": "urn:1", "target_uri": "u", "payload_digest": "d", "refers_to": None, "content_length": 9000, "payload": b"x" * 9000}
    stream = Watched(warc.write_record(record) * 3)
    assert not list(warc.read_records(stream, wanted=lambda r: False)) and stream.seen == 0
    assert len(list(warc.read_records(io.BytesIO(stream.getvalue())))) == 3


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK, 40])
def test_embeddings(spark, monkeypatch, block):
    """Counts and groups agree with all pairs compared, also where leaves are split in blocks."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rand = np.random.default_rng(0)
    base = rand.standard_normal((900, 16))
    vectors = np.concatenate([base, base[:200] + 0.2 * rand.standard_normal((200, 16)), base[:1] + 0.01 * rand.standard_normal((120, 16)), base[5:6].repeat(30, 0)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v) for i, v in enumerate(vectors.astype(np.float32).tolist() + odd)]
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), leaf=100).collect()}
    unit = vectors.astype(np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    own = np.array([found[i].n_links for i in range(len(unit))])
    assert (own <= links).all() and own.sum() >= 0.98 * links.sum()
    n = len(unit)
    assert [found[n + i].n_links for i in range(7)] == [0, 0, 0, 0, 0, 1, 1] and found[n + 6].component_id == n + 5
    assert all(found[r.component_id].kept for r in found.values())
    assert embedding_dedup.near_vectors(spark.createDataFrame(rows[:1], "vec_id long, embedding array<float>").where("false")).count() == 0


@pytest.mark.parametrize("noise", [0.05, 0.28])
def test_large_group_of_near_vectors(spark, monkeypatch, noise):
    """A third of all vectors are near copies of each other, many times a leaf, and no link is lost, whether the group is tight or as wide as the limit allows."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 300)
    rand = np.random.default_rng(1)
    base = rand.standard_normal((4000, 32))
    vectors = np.concatenate([base, base[:1] + noise * rand.standard_normal((2000, 32)), base[1:2] + noise * rand.standard_normal((100, 32))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(rows, leaf=64).collect()}
    own = np.array([found[i].n_links for i in range(len(unit))])
    assert (own <= links).all() and own.sum() >= 0.999 * links.sum()
    assert {found[i].component_id for i in np.nonzero(unit @ unit[0] >= 0.9)[0]} == {0}


@pytest.mark.parametrize("sample", [500, 50_000])
def test_groups_of_few_and_many_leaves(spark, sample):
    """Links of groups of 2 and 20 leaves are found, also where only a few of their vectors are among those that the splits come from."""
    rand = np.random.default_rng(2)
    spread = lambda base, n: base / np.linalg.norm(base) + 0.04 * rand.standard_normal((n, 64))
    vectors = np.concatenate([rand.standard_normal((6000, 64)), spread(rand.standard_normal(64), 128), spread(rand.standard_normal(64), 1280)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, node int")
    found = {r.vec_id: r.n_links for r in embedding_dedup.near_vectors(rows, leaf=64, sample=sample).collect()}
    own = np.array([found[i] for i in range(len(unit))])
    assert (own <= links).all()
    assert all(own[a:b].sum() >= 0.99 * links[a:b].sum() > 0 for a, b in ((6000, 6128), (6128, 7408)))
