"""Text operators against plain Python on small rows that the tests make up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.llm import (
    decontamination, deobfuscation, licenses, lm_selection, main_text, mixing, near_duplicates, repeated_lines,
    repeated_passages, repetition, toxicity,
)

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("dal", "fen", "gor", "hul", "jas", "pim", "vet", "zon", "qar", "wex")]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n, per_line=9):
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]
    return "\n".join(" ".join(words[k : k + per_line]) for k in range(0, n, per_line))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, edited copies, shared passages, odd and empty texts."""
    base = [prose(k, 120) for k in range(6)]
    edited = base[0].split(" ")
    edited[40] = "changed"
    return {
        1: base[0], 2: base[1], 3: base[0], 4: " ".join(edited), 5: base[2] + "\n" + base[1][:700], 6: None, 7: "", 8: " \t\n\x0b ",
        9: "one", 10: "one", 11: "spam " * 300, 12: "spam " * 200, 13: "Ünïcode — wörds here 漢字 " * 3, 14: base[3] + "\n" + base[3],
        15: base[4] * 40, 16: base[5],
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with clashing column names and null metadata."""
    rows = [(i, t, None, "x", 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, starts string, copies int, n_removed int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_near_duplicates(docs, nothing):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert len(groups) == 16
    assert groups[3] == groups[4] == 1 and groups[10] == 9 and groups[7] == 6
    assert all(groups[i] == i for i in (1, 2, 5, 8, 9, 13, 14, 15, 16))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups.values())
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_large_families_of_edited_texts_stay_together(spark):
    # Every second text is only like the one before it, not like the text that all derive from.
    original, family = prose(0, 150).split(), []
    for k in range(300):
        rng, words = random.Random(k), list(original)
        places = rng.sample(range(5, 145, 6), 5)
        for edits in (places[:3], places[3:]):
            for place in edits:
                words[place] = f"edit{k}"
            family.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate([" ".join(original), *family])), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    rarity = near_duplicates.shingle_rarity(docs)
    bands = {r.doc_id: r.bands for r in near_duplicates.sketches(docs, rarity).collect()}
    pairs = [(i, j) for j in range(1, 601) for i in {0, j - 1} if any(x == y for x, y in zip(bands[i], bands[j], strict=True))]
    sides = [pa.array([" ".join(original) if k == 0 else family[k - 1] for k in side]) for side in zip(*pairs, strict=True)]
    alike = near_duplicates._similarities(*sides, rarity) >= near_duplicates.SIMILARITY
    assert alike.sum() > 590
    assert [pair for pair, found in zip(pairs, alike, strict=True) if found and groups[pair[0]] != groups[pair[1]]] == []


def shingles_of(text):
    words = words_of(text)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_texts_from_one_template_are_hardly_compared(spark):
    template, texts = prose(0, 200).split(), []
    for k in range(500):
        rng, words = random.Random(k), list(template)
        for place in rng.sample(range(5, 195, 5), 9):
            words[place] = f"edit{k}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, k, text) for k, text in enumerate(texts)], "id long, label long, text string")
    rarity = near_duplicates.shingle_rarity(docs)
    links = near_duplicates.rare_links(near_duplicates.rare_shingles(docs, rarity, 0.8), 0.8)
    assert links.count() < 500
    groups = near_duplicates.near_duplicate_groups(docs.withColumnRenamed("id", "doc_id"))
    assert groups.where("doc_id = group_id").count() == 500


def test_near_duplicates_against_all_pairs(spark):
    rng, texts = random.Random(9), []
    for k in range(60):
        texts.append(prose(k, rng.randint(40, 200)))
        for _ in range(4):
            words = texts[-1].split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    sets = [shingles_of(text) for text in texts]
    alike = [(i, j) for j in range(len(sets)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(alike) > 300 and sum(groups[i] == groups[j] for i, j in alike) >= 0.99 * len(alike)
    assert all(i // 5 == group // 5 for i, group in groups.items())


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, two, three = prose(1, 100), prose(2, 100), prose(3, 100)
    rows = [(1, one), (1, two), (5, two + " end"), (None, one + " end"), (None, three), (None, three), (None, None), (7, ""), (8, three + " x"), (None, prose(4, 50)), (None, prose(4, 50) + " y")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, digest string, group_id int")
    found = sorted((r.doc_id or 0, r.group_id or 0) for r in near_duplicates.near_duplicate_groups(docs).collect())
    assert found == [(0, 0), (0, 0), (0, 1), (0, 7), (0, 8), (0, 8), (1, 1), (1, 1), (5, 1), (7, 7), (8, 8)]
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, (r.text or "")[:20]) for r in kept) == sorted([(1, one[:20]), (1, two[:20]), (7, ""), (8, three[:20]), (0, prose(4, 50)[:20])])


def test_samples_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(3)
    agree = []
    for _ in range(60):
        shingles = rng.integers(1, 2**43, 150).astype(np.uint64)
        sides = [near_duplicates.band_keys(np.zeros(100, np.int64), shingles[s], np.ones(100, np.float32))[1] for s in (slice(0, 100), slice(20, 120))]
        agree.append((sides[0] == sides[1]).mean())
    assert abs(np.mean(agree) - (80 / 120) ** near_duplicates.BAND_SAMPLES) < 0.06


def test_repeated_passages(docs, texts, nothing):
    first, expected = {}, {}
    for i, text in sorted(texts.items()):
        words, gone = words_of(text), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found == expected and found[3][0] == "" and found[12][2] == 200
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_repeated_lines(docs, texts, nothing):
    first, expected = {}, {}
    for i, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        worded, gone = [k for k, line in enumerate(lines) if words_of(line)], set()
        for k in range(len(worded) - 3):
            run = worded[k : k + 4]
            if first.setdefault(tuple(lines[j] for j in run), (i, k)) != (i, k):
                gone.update(run)
        expected[i] = (text and "\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone))
    cut = repeated_lines.remove_repeated_lines(docs)
    assert sorted(cut.columns) == sorted(docs.columns)
    assert {r.doc_id: (r.text, r.n_removed) for r in cut.collect()} == expected
    assert repeated_lines.remove_repeated_lines(nothing).count() == 0


def test_repeated_lines_with_many_words(spark):
    paragraphs = [prose(k, 60, 60) for k in range(3)] + [prose(k, 30, 30) for k in range(3, 6)] + [prose(k, 20, 20) for k in range(6, 10)]
    one, two, three, short = paragraphs[:1], paragraphs[3:5], paragraphs[6:9], paragraphs[8:]
    rows = {1: [*one, "a", *two, "b", *three, "c", *short], 2: ["d", *one, "e"], 3: ["", *two, "f"], 4: [*three], 5: ["g", *short, "h"], 6: [two[1], "i", three[0]], 7: [*one, *one, "a"]}
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in rows.items()], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.remove_repeated_lines(docs).collect()}
    kept = {2: ["d", "e"], 3: ["", "f"], 4: [], 7: []}
    assert found == {i: ("\n".join(kept.get(i, lines)), len(lines) - len(kept.get(i, lines))) for i, lines in rows.items()}


def test_repetition(docs, texts, nothing):
    found = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    for i, text in texts.items():
        words, lines, covered = words_of(text), Counter(), set()
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        for k in range(len(words) - 4):
            if windows[tuple(words[k : k + 5])] > 1:
                covered.update(range(k, k + 5))
        lines.update(line for line in (text or "").split("\n") if words_of(line))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_dup_lines == lines.total() - len(lines)
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert found[1].kept and not found[11].kept and not found[6].kept
    assert repetition.repetition_rules(nothing).count() == 0


def test_copies_are_told_by_whole_hashes():
    hashes = np.array([5, 5 + 2**20, 5, 5, 7], np.uint64) + np.uint64(2**60)
    later, any_copy = repetition._copies(np.array([0, 0, 0, 1, 1]), hashes)
    assert later.tolist() == [False, False, True, False, False] and any_copy.tolist() == [True, False, True, False, False]


def test_decontamination(spark, docs, texts, nothing):
    items = [("a", " ".join(words_of(texts[16])[20:50])), ("b", "KEbadal, one!"), ("c", "ONE"), ("d", None), ("e", "..."), ("f", " ".join(words_of(texts[16])[30:45]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def tokens(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for name, text in items:
        words = tokens(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(name)
    found = {r.doc_id: r for r in decontamination.benchmark_overlap(docs, benchmark).collect()}
    for i, text in texts.items():
        words, hit, names = tokens(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= owners
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(words), len(hit), sorted(names))
    assert found[16].n_hit == 30 and found[9].contaminated
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == set(texts) - {9, 10, 16}
    cut = {r.doc_id: r.text for r in decontamination.remove_benchmark_spans(docs, benchmark).collect()}
    assert words_of(cut[16]) == words_of(texts[16])[:20] + words_of(texts[16])[50:] and cut[1] == texts[1] and cut[6] is None
    assert decontamination.benchmark_overlap(nothing, benchmark).count() == 0
    assert decontamination.benchmark_overlap(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmarks_larger_than_a_block_are_scanned_in_blocks(spark, docs, texts, monkeypatch):
    benchmark = spark.createDataFrame([(1, texts[16]), (2, texts[2])], "item_id long, text string")
    whole = sorted(decontamination.benchmark_overlap(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 60)
    assert sorted(decontamination.benchmark_overlap(docs, benchmark).collect()) == whole


def test_licenses(spark, nothing):
    rows = [(1, "Text before.\nReleased under the MIT License."), (2, "licensed UNDER the Apache license version 2.0"), (3, "a license"), (4, None),
            (5, prose(1, 301) + " Licensed under CC BY-NC 4.0. " + prose(2, 90)), (6, "Released under the terms of the license")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "Apache-2.0"), (5, "CC-BY-NC-4.0")}
    assert licenses.license_notices(nothing).count() == 0


def test_license_headers_and_full_texts(spark):
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that",
        "GPL-2.0": header.format("", "2"), "GPL-3.0": header.format("", "3"), "AGPL-3.0": header.format("Affero ", "3"),
        "LGPL-2.1": header.format("Lesser ", "2.1"), "LGPL-3.0": header.format("Lesser ", "3"),
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC-BY-4.0": creative.format(""), "CC-BY-SA-4.0": creative.format("-ShareAlike"), "CC-BY-NC-4.0": creative.format("-NonCommercial"),
    }
    docs = spark.createDataFrame([(name, f"{prose(1, 90)} {text} {prose(2, 90)}") for name, text in texts.items()], "doc_id string, text string")
    assert sorted((r.doc_id, r.license) for r in licenses.license_notices(docs).collect()) == sorted((name, name) for name in texts)


def test_targets_and_mix(spark, docs, nothing):
    assert mixing.source_targets([100, 100, 100]).tolist() == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.source_targets([10, 0, 1000]).tolist() == pytest.approx([20, 0, 1495])
    rows = [(i, "w " * random.Random(i).randint(1, 400), ("a", "b", None)[i % 3]) for i in range(600)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.source_mix(corpus).toPandas()
    assert (mix.taken <= 2 * mix["size"]).all() and mix["size"].sum() == sum(len(t.split()) for _, t, _ in rows)
    for _, group in mix.groupby("source", dropna=False):
        assert abs(group.taken.sum() / group.target.iloc[0] - 1) < 0.01
    again = mixing.source_mix(corpus.repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.copies, strict=True)) == dict(zip(mix.doc_id, mix.copies, strict=True))
    assert mixing.mixed_documents(corpus).count() == mix.copies.sum()
    assert mixing.source_mix(docs).count() == 16 and mixing.source_mix(nothing).count() == 0


def test_disguised_words_are_restored(spark):
    model = deobfuscation.character_model(spark.createDataFrame([("the villain lurks; a villain hides, villains grin",)], "text string"))
    # Made-up disguises of one harmless word.
    for disguised in ("v1lla1n", "v i l l a i n", "villaaaaain", "v!ll@in", "v.i.l.l.a.i.n"):
        assert deobfuscation.restored_words(f"the {disguised} is", model, {}) == ["villain"]
    assert deobfuscation.restored_words("plain words, nothing else.", model, {}) == []


def test_toxicity(spark, docs, nothing):
    # "villain" and "rascal" stand for toxic words here; one held-out text disguises one.
    bad = {i: ("villain", "rascal")[i % 2] if i % 4 < 2 else None for i in range(400)}
    rows = [(i, prose(i, 30) + f" {word or 'kedal'} " + prose(i + 1000, 30)) for i, word in bad.items()]
    rows.append((1000, prose(5, 20) + " v1lla1n " + prose(6, 20)))
    labels = spark.createDataFrame([(i, int(word is not None)) for i, word in bad.items()] + [(1, None)], "doc_id long, toxic int")
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(corpus, labels).collect()}
    held_out = [i for i in bad if found[i].held_out]
    assert 40 < len(held_out) < 120 and all(found[i].predicted == (bad[i] is not None) for i in held_out)
    assert found[1000].predicted == 1
    assert {r.doc_id for r in toxicity.drop_toxic(corpus, labels).collect()} == {i for i, word in bad.items() if word is None}
    scores = toxicity.toxicity_scores(docs, labels.limit(0)).collect()
    assert len(scores) == 16 and all(0 <= r.score < 0.5 for r in scores)
    assert toxicity.toxicity_scores(nothing, labels).count() == 0


def test_selection_prefers_texts_like_the_target(spark, docs, nothing):
    def text(i):
        rng = random.Random(i)
        half = WORDS[:40] if i % 2 else WORDS[40:]
        return " ".join(rng.choice(half) for _ in range(60))

    corpus = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string")
    target = corpus.where("doc_id % 2 = 1 and doc_id < 100")
    scores = {r.doc_id: r.score for r in lm_selection.cross_entropy_difference(corpus, target).collect()}
    assert max(scores[i] for i in range(101, 200, 2)) < min(scores[i] for i in range(100, 200, 2))
    odd = {r.doc_id: r for r in lm_selection.cross_entropy_difference(docs, docs.where("doc_id = 1")).collect()}
    assert len(odd) == 16 and odd[6].score is None and odd[7].n_words == 0
    assert lm_selection.cross_entropy_difference(nothing, nothing).count() == 0


@pytest.mark.parametrize("part_bytes", [1 << 23, 2000])
def test_losses_against_plain_models(spark, part_bytes):
    """Every word of these made-up texts is rare; some rows lack a ``doc_id`` or repeat one."""
    rng = random.Random(5)
    rows = [(k, " ".join(f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(rng.choice([0, 1, 40, 90])))) for k in range(120)]
    rows += [(3, rows[3][1]), (None, "w1 w2 w3"), (None, None), (130, "w1 w1\nw1")]
    corpus, target = spark.createDataFrame(rows, "doc_id long, text string"), {k for k in range(0, 120, 3)}
    half = {r.doc_id: r.half for r in corpus.selectExpr("doc_id", "pmod(xxhash64(doc_id, 'half'), 2) as half").collect()}
    single, pairs = Counter(), Counter()
    for k, text in rows:
        words = words_of(text)
        for model in ["all"] + ["target"] * (k in target):
            single.update((model, half[k], w) for w in words)
            pairs.update((model, half[k], *pair) for pair in zip(words, words[1:]))
    sizes = Counter()
    for (model, of, _), n in single.items():
        sizes[model, of] += n
    vocabulary = len({w for _, _, w in single})

    def loss(k, words, model):
        of, total = 1 - half[k], 0
        scale = sizes["target", of] / sizes[model, of]
        for before, word in zip([None, *words], words):
            alone = (single[model, of, word] * scale + 1) / (sizes["target", of] + vocabulary)
            total -= math.log((pairs[model, of, before, word] * scale + 20 * alone) / (single[model, of, before] * scale + 20))
        return total / len(words)

    ids = spark.createDataFrame([(k,) for k in [*target, 0, None]], "doc_id long")
    found = lm_selection.cross_entropy_difference(corpus, ids, part_bytes).collect()
    expected = [(k, len(w), *((round(loss(k, w, m), 9) for m in ("target", "all")) if w else (None, None))) for k, w in ((k, words_of(t)) for k, t in rows)]
    got = [(r.doc_id, r.n_words, *(None if x is None else round(x, 9) for x in (r.target_loss, r.corpus_loss))) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_main_text(spark):
    menu = "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>"
    story = "<h1>A &amp; B</h1><p>One   <b>bold</b>\n word<p>Short.<div class='share'><a href=x>Share</a></div><p>" + "long text " * 20
    comments = "<section id='comments'><article><p>" + "I agree with this " * 9 + "</p></article></section>"
    pages = [
        (1, None, f"<html><head><title>T</title></head><body>{menu}<article>{story}</article>{comments}<footer>&copy; x</footer>"),
        (2, "u", None), (3, "u", ""), (4, "u", f"<script>var a='</p>'</script>{menu}<!-- <p>hidden</p> -->"), (5, "u", "<p>" + "plain page text " * 9),
    ]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1].text == "\n\n".join(["A & B", "One bold word", "Short.", " ".join(["long text"] * 20)])
    assert found[2].text == found[3].text == found[4].text == "" and found[5].n_chars == len(found[5].text) == 16 * 9 - 1
    tree = main_text.train_tree(spark)
    assert all(main_text._kept(tree, row[:8]) == bool(row[8]) for row in main_text.LABELLED_BLOCKS)


def test_articles_inside_elements_that_sound_like_furniture(spark):
    """Made-up pages: the names and the form around each article must not hide it, but those around adverts and comments must count."""
    tree = main_text.train_tree(spark)
    text = "The council met on Monday and agreed to mend the bridge. " * 3
    article, wanted = f"<h1>Bridge</h1><p title='a > b'>{text}</p><p>{text}</p>", "\n\n".join(["Bridge", text.strip(), text.strip()])
    around = [
        "<div class='content-sidebar-wrap'>{}</div>", "<form id='aspnetForm'>{}</form>", "<div class='market-share report'>{}</div>",
        "<article class='post has-comments'>{}</article>", '<div class="layout sidebar"><article>{}</article></div>',
    ]
    extra = "<nav><a href=/>Home</a></nav><div class='site-footer'><p>" + "Printed on paper from our own woods. " * 3 + "</p></div>"
    comments = "<section class='comment-list'><h2>Comments</h2><p>" + "I cross this bridge every day on my way. " * 20 + "</p></section>"
    for frame in around:
        assert main_text.main_text(frame.format(article) + extra, tree) == wanted, frame
    assert main_text.main_text(f"<article>{article}</article>{comments}", tree) == wanted
