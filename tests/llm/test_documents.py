"""Document operators against brute force on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from apilens.llm import byte_bpe, exact_dedup, license_scan, line_quality, packing, sharding, simhash
from apilens.llm.components import components
from apilens.llm.scratch import Scratch
from apilens.llm.tokens import tokenizer_file

LOWER = str.maketrans(exact_dedup.UPPER, exact_dedup.UPPER.lower())


def pairs(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def roots(nodes, linked):
    """Least node of each node's component."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_random_graphs(spark):
    for seed in range(3):
        rand = random.Random(seed)
        edges = [(rand.randrange(60), rand.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
        found = {r.node: r.component for r in components(spark.createDataFrame(edges, "x long, y long"), Scratch(spark)).collect()}
        want = roots({n for e in edges for n in e}, edges)
        assert found == {n: c for n, c in want.items() if n != c}


def test_components_of_a_hub_and_a_chain(spark):
    """A node with most of the edges, and a long path."""
    edges = [(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(5000, 5060)]
    found = components(spark.createDataFrame(edges, "x long, y long"), Scratch(spark)).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 3000)} | {(i, 5000) for i in range(5001, 5061)}


def test_exact_duplicates(odd_docs, no_docs):
    groups = defaultdict(list)
    for doc_id, text in pairs(odd_docs):
        groups[text.translate(LOWER)].append(doc_id)
    want = Counter(
        (i, max((j for j in ids if j is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    )
    for block in (3, 4096):  # many levels of names, and few
        found = exact_dedup.duplicate_groups(odd_docs, block).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
        assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(t.translate(LOWER) for _, t in pairs(left)) == sorted(groups)
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_shards_are_even_and_reproducible(spark, odd_docs, no_docs):
    found = sharding.shards(odd_docs, 4).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in pairs(odd_docs))
    assert Counter(found) == Counter(sharding.shards(odd_docs.repartition(5), 4).collect())
    assert sharding.shards(no_docs).count() == 0
    for total in (1, 2, 17, 1000):
        moved = [r.n for r in sharding.shuffled(spark.range(total).toDF("n"), "n", total, seed=3).collect()]
        assert sorted(moved) == list(range(total))


def slow_fingerprint(text):
    words = text.encode().translate(simhash.LOWER).split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_groups(odd_docs, no_docs):
    found = simhash.near_groups(odd_docs).collect()
    marks = [(i, slow_fingerprint(t)) for i, t in pairs(odd_docs)]
    own = {m for _, m in marks}
    root = roots(own, [(a, b) for a in own for b in own if a < b and (a ^ b).bit_count() <= 4])
    least = {r: min(i for i, m in marks if i is not None and root[m] == r) for r in set(root.values())}
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter((i, f"{m:016x}", least[root[m]]) for i, m in marks)
    assert simhash.drop_near_duplicates(odd_docs).count() == len(least)
    assert simhash.near_groups(no_docs).count() == 0


def test_close_fingerprints_are_all_linked(spark):
    rand = random.Random(5)
    marks = {rand.getrandbits(64) for _ in range(300)}
    for mark in list(marks)[:150]:
        marks.add(mark ^ sum(1 << b for b in rand.sample(range(64), rand.randint(1, 6))))
    chain = rand.getrandbits(64)
    for _ in range(200):  # a long chain of close marks
        chain ^= sum(1 << b for b in rand.sample(range(64), 3))
        marks.add(chain)
    signed = {m: m - (m >> 63 << 64) for m in marks}
    rows = spark.createDataFrame([(s,) for s in signed.values()], "mark long")
    links = simhash.close_links(rows, 4, Scratch(spark)).collect()
    true = [(signed[a], signed[b]) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 4]
    assert roots(signed.values(), [(r.a, r.b) for r in links]) == roots(signed.values(), true)


def test_licenses(spark, odd_docs, no_docs):
    texts = [
        "Intro.\nLicensed under the Apache License, Version 2.0.\nApache license", "the MIT-License (MIT LICENSE)", "Apache K License", "cc\nby",
        "Nothing here", None, "apache licenses", "This work is licensed under the GNU General Public License, version 3.",
        "version 3 of the public GNU license, under which this general work is licensed",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in license_scan.licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(license_scan.WORD, (text or "").translate(LOWER))
        places = [(k, label) for label, p in license_scan.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
    assert found[0].labels == "apache,apache-2.0" and found[4].labels == "" and found[4].score == 0
    assert found[7].labels == "gpl,gpl-3.0"
    assert (found[8].base_labels, found[8].labels) == ("", "gpl-3.0")
    assert license_scan.licenses(odd_docs).count() == odd_docs.count()
    assert license_scan.licenses(no_docs).count() == 0


def license_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in license_scan.licenses(docs).orderBy("doc_id").collect()]


def test_licenses_need_their_names(spark):
    """Notices of other licenses or versions, and words that stand far apart, are no match."""
    apart = "released " + "word " * 20 + "under " + "word " * 20 + "the mit " + "word " * 20 + "license"
    texts = ["Released under the Apache License", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 3.0.", apart, "Released under the MIT License."]
    assert license_labels(spark, texts) == ["apache", "cc-by", "cc-by", "", "mit"]


def test_every_license_of_a_line(spark):
    """All notices on one line count, but a longer notice isn't taken for the shorter one within it."""
    apache, agpl, gpl = (license_scan.TEMPLATES[label] for label in ("apache-2.0", "agpl-3.0", "gpl-3.0"))
    texts = [f"{apache} {license_scan.TEMPLATES['mit-text']}", agpl, f"{agpl} {gpl}", f"{gpl} {agpl}", f"{agpl} This program is free and the work is licensed."]
    assert license_labels(spark, texts) == ["apache,apache-2.0,mit-text", "agpl-3.0", "agpl-3.0,gpl,gpl-3.0", "agpl-3.0,gpl,gpl-3.0", "agpl-3.0"]


def test_wrapped_licenses(spark):
    """Notices are found across line breaks, wherever they stand in a text."""
    for before in (0, 17, 40):
        texts = ["word " * before + text.replace(" ", "\n# ") + " word" * 30 for text in license_scan.TEMPLATES.values()]
        assert all(label.split("/")[0] in found.split(",") for label, found in zip(license_scan.TEMPLATES, license_labels(spark, texts)))


def test_related_licenses_are_told_apart(spark):
    notice = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    file_notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    cases = {
        notice.format("NonCommercial"): "cc-by-nc-4.0", notice.format("NoDerivatives"): "cc-by-nd-4.0", notice.format("ShareAlike"): "cc-by-sa-4.0",
        notice.format("NonCommercial-ShareAlike"): "cc-by-nc-sa-4.0", notice.format("NonCommercial-NoDerivatives"): "cc-by-nc-nd-4.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl-3.0",
        file_notice.format(3): "gpl,gpl-3.0", file_notice.format(2): "gpl,gpl-2.0",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by",
    }
    assert license_labels(spark, list(cases)) == list(cases.values())


def test_templates_equal_a_search_of_every_stretch(spark):
    """Made-up texts of words from the templates, some kept in order and some not."""
    pick, templates = random.Random(4), {k: re.findall(license_scan.WORD, t.lower()) for k, t in license_scan.TEMPLATES.items()}
    texts = []
    for _ in range(120):
        words = []
        for name in pick.sample(sorted(templates), 3):
            part = [w for w in templates[name] if pick.random() > 0.12]
            if pick.random() < 0.3:
                pick.shuffle(part)
            words += part + ["word"] * pick.randint(0, 12)
        texts.append(" ".join(words))
    expected = []
    for text in texts:
        words, labels = text.split(), set()
        for name, template in templates.items():
            own, telling, span = set(template), set(license_scan.TELLING[name].split()), -(-len(template) * 5 // 4)
            for i in range(len(words)):
                stretch = set(words[i : i + span])
                if telling <= stretch and 5 * len(own & stretch) >= 4 * len(own) and not stretch & set(license_scan.rivals(license_scan.TELLING[name])):
                    labels.add(name.split("/")[0])
        places = " ".join(words)
        labels |= {label for label, phrase in license_scan.PHRASES.items() if f" {phrase} " in f" {places} "}
        expected.append(",".join(sorted(labels)))
    assert license_labels(spark, texts) == expected


def test_byte_bpe_equals_the_library(odd_docs):
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    perfect = byte_bpe.PerfectHash(tokens)
    assert sorted(perfect.slots) == list(range(len(tokens))) and all(perfect.find(t) == i for i, t in enumerate(tokens))
    bpe, rand = byte_bpe.ByteBPE(perfect, limit=50), random.Random(1)
    for _ in range(5000):
        text = "".join(rand.choices("ab  \n\t'sT7é中<|>.\x1cre🙂", k=rand.randrange(20)))
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == known.encode_ordinary(text)
        assert bpe.decode(bpe.encode(text)) == text.encode()
    for r, (_, text) in zip(byte_bpe.round_trips(odd_docs).collect(), pairs(odd_docs)):
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_packing(odd_docs, no_docs):
    capacity = 64
    found = packing.packed(odd_docs, capacity).collect()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for doc_id, text in pairs(odd_docs):
        ids = known.encode(text, add_special_tokens=False).ids + [1]
        for at in range(0, len(ids), capacity):
            part = ids[at : at + capacity]
            want[doc_id, at // capacity, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    assert_gapless([(r.sequence_id, r.offset, r.length) for r in found], capacity)
    assert packing.packed(no_docs).count() == 0


def assert_gapless(placed, capacity):
    ends = defaultdict(int)
    for sequence, offset, length in sorted(placed):
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values()) <= capacity
    return len(ends)


def test_plan_is_close_to_the_least_number_of_sequences():
    for seed in range(30):
        rand, capacity = random.Random(seed), 100
        counts = Counter(rand.choice([rand.randint(1, 100), rand.randint(1, 20)]) for _ in range(rand.choice([3, 50, 3000])))
        placed = []
        rows = packing.plan(counts, capacity)
        for k, (length, first, each, sequence, offset) in enumerate(rows):
            later = [r[1] for r in rows if r[0] == length and r[1] > first]
            for n in range(min(later, default=counts[length]) - first):
                placed.append((sequence + n // each, offset + n % each * length, length))
        assert Counter(length for _, _, length in placed) == counts
        used, tokens = assert_gapless(placed, capacity), sum(n * c for n, c in counts.items())
        least = max(-(-tokens // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
        assert used <= least * 11 / 9 + 1


def test_quality_of_held_out_documents(spark, odd_docs, no_docs):
    rand = random.Random(2)
    word = lambda: "".join(rand.choices(["en", "ta", "ro", "li", "su"], k=rand.randint(1, 4)))
    good = lambda: "\n".join(" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(rand.randint(1, 5)))
    bad = lambda: good().replace(" ", rand.choice(["*** ", " | "]))
    rows = [(i, bad() if i % 3 == 0 else good(), int(i % 3 != 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.train_on(docs, docs.select("doc_id", "quality"))
    found = {r.doc_id: r for r in line_quality.quality_scores(docs, model).collect()}
    held = [(i, q) for i, _, q in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].held_out for i, _ in held) and sum(r.held_out for r in found.values()) == len(held)
    assert sum(found[i].predicted == q for i, q in held) >= 0.97 * len(held)
    assert line_quality.keep_good(docs, model).count() == sum(r.predicted for r in found.values())
    assert all(0 <= r.score <= 1 for r in line_quality.quality_scores(odd_docs, model).collect())
    blank = line_quality.train_on(no_docs, docs.select("doc_id", "quality"))
    assert line_quality.quality_scores(odd_docs, blank).where("score = 0.5").count() == odd_docs.count()


def test_pipeline_stages_keep_the_columns(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == odd_docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == docs.count()
