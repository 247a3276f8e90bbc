"""Token alignment, languages and ranked search against brute force on small made-up rows."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from apilens.llm import crf, label_chain, language_id, ranked_search, token_alignment
from apilens.llm.sparse import Rows, product_sizes, row_products
from apilens.llm.tokens import WordTokens, byte_of_character, tokenizer_file


def texts_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def dense(rows, width):
    full = np.zeros((len(rows.starts) - 1, width), np.int64)
    np.add.at(full, (rows.row_of_entries(), rows.columns), rows.values)
    return full


def test_row_products_equal_dense_ones():
    rand = np.random.default_rng(0)
    for _ in range(20):
        left, right = (Rows.ones(sizes := rand.integers(0, 4, n), rand.integers(0, m, sizes.sum())) for n, m in ((6, 5), (5, 7)))
        left.values, right.values = left.values * 3, right.values + 1
        assert (dense(row_products(left, right), 7) == dense(left, 5) @ dense(right, 7)).all()
        assert product_sizes(left, right).sum() == (np.diff(right.starts)[left.columns]).sum()


def aligned(text, a_model, b_model):
    """Ids of both tokenizers, their groups and links, one token at a time."""
    byte = byte_of_character()
    a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
    b = b_model.encode(text) if text else []
    a_bytes = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], [], []
    spans = [[(e - len(x), e) for x, e in zip(part, itertools.accumulate(map(len, part)))] for part in (a_bytes, b_bytes)]
    links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
        groups.append(tuple([i for i, (_, e) in zip(ids, part) if start < e <= end] for ids, part in zip((a, b), spans)))
        start = end
    return a, b, groups, links


def test_alignment_equals_one_token_at_a_time(spark):
    texts = ["The cat's  whiskers.\n\tÉté, naïve 𝔘ber", "the cat", "the cat", "The cat", None, "", " ", "<|endoftext|> <s>", "a▁b", "日本語のテキスト", "x" * 70, "word " * 50, "a\x00b"]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)] + [(1, "the cat", 1, 2), (None, "id", 0, 0)], "doc_id long, text string, chunk int, links int")
    a_model, b_model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    every = [(doc_id, *aligned(text, a_model, b_model)) for doc_id, text in texts_of(docs)]
    count = Counter(link for *_, links in every for link in links)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    expected = []
    for doc_id, a, b, groups, links in every:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        expected.append((doc_id, len(a), len(b), len(groups), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links), digest, sum(len(x) * len(y) for x, y in groups)))
    for chars in (3_000_000, 20):
        assert sorted(map(tuple, token_alignment.alignments(docs, chunk_chars=chars).collect()), key=str) == sorted(expected, key=str)
    assert token_alignment.alignments(docs.where("false")).count() == 0


def test_long_texts_are_cut_where_no_piece_is():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        short = token_alignment.PieceTokens(f.read(), part=7)
    text = "  many   words,\n in  one text " * 20 + "and" * 9 + "  "
    assert short.ids(text) == short.model.encode(text)


def test_shared_groups_and_overlaps_of_a_text():
    found = token_alignment.Aligned(*map(np.array, ([1, 2, 3], [4, 5, 6], [2, 3, 6], [1, 3, 6])))
    links = set(zip(*[x.tolist() for x in found.overlaps(stretch=2)]))
    assert links == {(0, 0), (0, 1), (1, 1), (2, 2)}
    assert set(zip(*[x.tolist() for x in found.shared_groups()])) == links | {(1, 0)}


def test_word_tokens_equal_the_library():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    model, pick = Tokenizer.from_str(definition), random.Random(0)
    model.encode_special_tokens = True
    texts = ["it's I'M a.b... \"Hé\").. À ß µm ªb J̌ Σας ΣΑΣ İ K 12a b12. a|b| <|endoftext|> \t\xa0x “Hi”. ", None, "", "x" * 3000]
    texts += ["".join(pick.choice("abcdefghijklmnoprstuvwxyzßàéöü  .,A'") for _ in range(800)) for _ in range(40)]
    assert list(WordTokens(definition).ids(texts)) == [np.array(model.encode(t or "").ids, "<u4").tobytes() for t in texts]


def enumerated(scores, moves):
    """Marginals, the best labels and expected pairs of one sequence, from all labellings."""
    n, k = scores.shape
    total, likely, pairs, best = 0, np.zeros((n, k)), np.zeros((k, k)), (-np.inf, None)
    for labels in itertools.product(range(k), repeat=n):
        score = sum(scores[range(n), labels]) + sum(moves[x, y] for x, y in zip(labels, labels[1:]))
        best = max(best, (score, labels))
        total += np.exp(score)
        likely[range(n), labels] += np.exp(score)
        for x, y in zip(labels, labels[1:]):
            pairs[x, y] += np.exp(score)
    return likely / total, pairs / total, best[1]


@pytest.mark.parametrize("block", [2, 64])
def test_random_fields_equal_enumeration(monkeypatch, block):
    monkeypatch.setattr(label_chain, "BLOCK", block)
    rand, lengths = np.random.default_rng(0), np.array([0, 5, 1, 0, 6])
    parts = np.split(np.arange(12), np.cumsum(lengths)[:-1])
    scores, moves = rand.normal(size=(12, 3)), rand.normal(size=(3, 3))
    every = [enumerated(scores[p], moves) for p in parts if len(p)]
    likely, pairs = label_chain.marginals(scores, moves, lengths)
    assert np.allclose(likely, np.concatenate([e[0] for e in every])) and np.allclose(pairs, sum(e[1] for e in every))
    two = crf.ChainCRF(np.array([1.0]), moves[:2, :2])
    rows, lengths = scores[:, :1], lengths[lengths > 0]
    every = [enumerated(np.stack([-rows[p, 0] / 2, rows[p, 0] / 2], axis=1), two.moves) for p in parts if len(p)]
    assert np.allclose(two.marginals(rows, lengths), np.concatenate([e[0][:, 1] for e in every]))
    assert two.best(rows, lengths).tolist() == [x for e in every for x in e[2]]


WORDS = {"da": "og det er ikke en jeg har hun kan skal", "nl": "het een niet ik heb zij kan zal van deze", "it": "non sono che una della questo perché anche molto più"}


def language_docs(spark, each=80):
    """Made-up texts: words drawn from a short list for each language."""
    pick = random.Random(5)
    rows = [(i * 3 + k, " ".join(pick.choices(WORDS[lang].split(), k=pick.randint(3, 60))), lang, 0.5) for i in range(each) for k, lang in enumerate(WORDS)]
    odd = [(1001, None, "da", 0.1), (1002, "", None, 0.1), (1003, "12 + ²½ !", "da", 0.1), (None, "het een niet", "nl", 0.1), (1004, "HET EEN NIET " * 20_000, None, 0.1), (1004, "og det", None, 0.1)]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")


def test_languages_of_held_out_documents(spark):
    docs = language_docs(spark)
    model = language_id.train_on(docs)
    found = [r for r in language_id.languages(docs, model).collect()]
    known = {r.doc_id: r.lang for r in docs.collect() if r.doc_id is not None and r.doc_id < 1000}
    held = [r for r in found if r.held_out and r.doc_id in known]
    assert len(found) == docs.count() and len(held) > 30 and all(r.lang_pred == known[r.doc_id] and 0.5 < r.score <= 1 for r in held)
    others = sorted((str(r.doc_id), r.lang_pred, r.score == 0) for r in found if r.doc_id not in known)
    assert others == [("1001", "und", True), ("1002", "und", True), ("1003", "und", True), ("1004", "da", False), ("1004", "nl", False), ("None", "nl", False)]


def test_languages_of_words_in_a_mixed_text(spark):
    model = language_id.train_on(language_docs(spark))
    text = f"{WORDS['da']} {WORDS['it']}"
    labels = model.word_languages(language_id.words([text])).argmax(axis=1)
    right = [lang for lang in ("da", "it") for _ in WORDS[lang].split()]
    assert np.mean([model.languages[i] == lang for i, lang in zip(labels, right)]) >= 0.85


def test_no_labelled_document(spark):
    docs = language_docs(spark, 1)
    unknown = docs.withColumn("lang", docs["lang"].substr(9, 1)).where("false")
    model = language_id.train_on(unknown)
    assert {(r.lang_pred, r.score) for r in language_id.languages(docs, model).collect()} == {("und", 0.0)}
    assert language_id.languages(unknown, model).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def best_documents(docs, items, top):
    """Every document scored for every item, one term at a time."""
    counted = [(d, c) for d, text in docs if (c := Counter(TERM.findall((text or "").translate(SMALL))))]
    n, all_terms = len(counted), sum(c.total() for _, c in counted)
    often = Counter(t for _, c in counted for t in c)
    ranks = []
    for item in {i for i, text in items if text is not None}:
        asked = {t for i, text in items if i == item for t in TERM.findall((text or "").translate(SMALL))}
        scores = []
        for d, c in counted:
            m = 50 + (50 * c.total() * n) // all_terms
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * often[t] + 1))) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m)) for t in asked if t in c)
            if score:
                scores.append((-score, d is None, d or 0, d))
        ranks += [(item, k, d, -s) for k, (s, _, _, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(ranks, key=str)


def test_ranked_search_equals_scoring_everything(spark, odd_docs):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(60)] + ["Éa", "ß"]
    rows = [(i, " ".join(pick.choices(words, [1 / (k + 1) for k in range(62)], k=pick.randint(0, 40))), "x", 1, "y") for i in range(500)]
    docs = odd_docs.unionByName(spark.createDataFrame(rows + rows[:9], odd_docs.schema)).repartition(3)
    items = [(i, " ".join(pick.choices(words, k=12)), 0) for i in range(25)] + [(0, "w1 W2-w3", 0), (90, None, 0), (91, "", 0), (92, "nowhere", 0), (93, "word line", 0), (93, "word line", 0)]
    asked = spark.createDataFrame(items, "item_id long, text string, rank int")
    expected = best_documents(texts_of(docs), [i[:2] for i in items], 20)
    for chunk, block in ((64, 1000), (4096, 7)):
        found = ranked_search.ranked(docs, asked, top=20, block=block, chunk=chunk)
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert ranked_search.ranked(docs.where("false"), asked).count() == ranked_search.ranked(docs, asked.where("false")).count() == 0


def test_bounds_hold_and_spare_leaves():
    """No row scores more than the bound of any ball that holds it, and a search needn't open all leaves."""
    rand, width = np.random.default_rng(0), 400
    kinds = rand.integers(0, 8, 4000)  # each kind of row has its own terms
    rows = [np.unique(kind * 50 + rand.integers(0, 50, 20)) for kind in kinds]
    starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    tree = ranked_search.grow(starts, np.concatenate(rows), rand.integers(1, 10**9, starts[-1]), width)
    best, query, wanted = ranked_search.Best(10), np.arange(100, 130), np.zeros(width, np.int64)
    wanted[query] = 1
    bounds = tree.bounds(query)
    assert all(tree.scores(node, wanted).max() <= bounds[node] for node in range(len(tree.spans)))
    opened = ranked_search.search(tree, np.arange(4000), query, best, width)
    every = tree.scores(0, wanted)
    assert best.scores.tolist() == sorted(every.tolist(), reverse=True)[:10]
    assert opened < 0.3 * sum(not below for below in tree.below)
