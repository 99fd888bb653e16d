"""Classifiers on held-out rows, nearest neighbours, URL rules, segmentation and packing against brute force."""

from __future__ import annotations

import random
import zlib

import numpy as np

from panelspark.llm.nearest import nearest
from panelspark.llm.packing import pack_documents, tokenizer_definition
from panelspark.llm.quality import fit_quality, score_quality
from panelspark.llm.segmentations import Pieces, decode, encode_n_best
from panelspark.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from panelspark.llm.url_rules import judge_pages


def labelled(spark, mark):
    """Made-up texts of which every fourth carries ``mark``; labels for the first 400."""
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdgl" for b in "aeiou" for c in ("n", "rt", "sk")]
    rows = [(i, " ".join(mark(rng.choice(words), rng) if i % 4 == 0 else rng.choice(words) for _ in range(30))) for i in range(600)]
    rows += [(1000, None), (1001, ""), (None, "text without an id")]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string"), labels


def test_toxicity_on_unseen_rows(spark):
    # The insult is made up for the test.
    docs, labels = labelled(spark, lambda w, rng: "grumblefoot" if rng.random() < 0.2 else w)
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]
    assert sum(right) >= 195 and len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() < 480
    unlabelled = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in score_toxicity(docs, unlabelled).collect()} == {0.0}


def test_quality_on_unseen_rows(spark):
    docs, labels = labelled(spark, lambda w, rng: w.upper() + "!!")
    model = fit_quality(docs, spark.createDataFrame([(i, 1 - t) for i, t in labels], "doc_id long, quality int"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    bad, good = [scores[i] for i in range(400, 600, 4)], [scores[i] for i in range(400, 600) if i % 4]
    assert max(bad) < min(good) and 0 <= scores[1001] <= 1 and scores[1000] == scores[1001]


def test_nearest_equal_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 24))
    vectors[300:330] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(df, df.where("vec_id % 20 = 0"), k=10, block=200, query_block=16).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for q in range(0, 600, 20):
        score = (vectors * vectors[q]).sum(1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(600), -score))[:10]
        hits += len(set(best.tolist()) & set(found[q].values()))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.95 * 300


def test_blocks_reach_aliases_and_explicit_allows_win(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://bad.example.net/x", ""),
        (2, "https://Mirror.example.com/a#top", link.format("http://bad.example.net/x")),
        (3, "http://third.example.com/b", '<meta http-equiv="refresh" content="0; url=https://mirror.example.com/a">'),
        (4, "http://www.example.net/en/ok", link.format("http://bad.example.net/x")),
        (5, "http://alone.example.com/de/1", None),
        (6, "no address", ""),
        (7, None, None),
        (8, "http://site.org/fr/page?x=1", ""),
        (9, "http://site.com", link.format("http://site.com/other")),
    ]
    found = {r.page_id: (r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("net/", "block"),
        2: (None, "block"),
        3: (None, "block"),
        4: ("example.net/en/", "allow"),
        5: ("example.com/de/", "block"),
        6: (None, "allow"),
        7: (None, "allow"),
        8: ("org/fr/", "allow"),
        9: (None, "allow"),
    }


TEXTS = {1: "Hello, wörld!  It's 12 o'clock...", 2: None, 3: "", 4: "a\n b\t梦 <|endoftext|> END", 5: "word " * 90, 6: "…. x≠y é"}


def test_words_across_line_breaks_are_segmented_together(monkeypatch):
    pieces = Pieces.load()
    words = ["▁end.\nThe", "▁a\n\n\tb", "\n", "▁plain"]
    expected = {w: pieces.two_best(w) for w in words}
    monkeypatch.setattr(Pieces, "two_best", None)
    assert pieces.two_best_of_all(words) == expected


def test_n_best_segmentations_equal_enumeration_and_decode(spark):
    pieces = Pieces.load()

    def every(word: str, end: int) -> list[tuple[float, tuple[int, ...]]]:
        if not end:
            return [(0.0, ())]
        return [(s + score, head + ids) for start, ids, score in pieces.arcs(word, end) for s, head in every(word, start)]

    for word in ("▁hello", "▁wörld!", "▁梦x"):
        expected = sorted(every(word, len(word)), key=lambda f: (-f[0], f[1]))
        assert pieces.n_best(word, 6) == expected[:6]
    text = "hello wörld"
    whole = sorted((a[0] + b[0] for a in every("▁hello", 6) for b in every("▁wörld", 6)), reverse=True)
    docs = spark.createDataFrame([*TEXTS.items(), (9, text)], "doc_id long, text string")
    rows = decode(encode_n_best(docs, pieces, 4), pieces).collect()
    assert [r.score for r in sorted(rows, key=lambda r: r["rank"]) if r.doc_id == 9] == whole[:4]
    assert all(r.text == ((TEXTS | {9: text})[r.doc_id] or "") for r in rows)


def test_all_words_at_once_equal_one_by_one_and_ties_stay_cheap():
    """Made-up words with letters outside the vocabulary, of all lengths."""
    rng = random.Random(4)
    pieces = Pieces.load()
    words = ["▁" + "".join(rng.choice("abcdeéß梦🙂-") for _ in range(rng.randint(0, 40))) for _ in range(500)]
    assert pieces.two_best_of_all(words) == {w: pieces.two_best(w) for w in words}
    assert pieces.two_best_of_all([]) == {}
    # Very many segmentations of these are equally good.
    for word, n in (("▁" + "-" * 3000, 3), ("▁" + "ab" * 300, 10)):
        found = pieces.n_best(word, n)
        assert len(set(found)) == n and found[0][0] == pieces.two_best(word)[1] and [f[0] for f in found] == sorted((f[0] for f in found), reverse=True)


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_definition())
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_definition(), 64).collect()
    pieces = {(r.doc_id, r.start): (r.length, r.ids_crc32) for r in rows}
    expected = {}
    for k, text in TEXTS.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for at in range(0, len(ids), 64):
            expected[k, at] = (len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes()))
    assert pieces == expected
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64
