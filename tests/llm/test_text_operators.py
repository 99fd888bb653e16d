"""Operators on document texts against brute-force versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelspark.llm.components import connected_components
from panelspark.llm.fingerprints import compare_with_edits
from panelspark.llm.line_chunks import chunk_borders, remove_repeated_chunks, without_chunks
from panelspark.llm.repeats import keep_first_of_repeats, without_repeats
from panelspark.llm.shingle_join import SizeBands, common_grams, keep_first_of_similar, shingle_sets, signatures, similar_documents

SCHEMA = "doc_id long, text string, sketch string, score double"


def frame(spark, texts: dict):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, v, "own", 1.0) for k, v in texts.items()], SCHEMA)


def sample_texts(seed: int) -> dict:
    """Made-up texts: random words, near copies, exact copies, shared passages, empty, NULL and odd characters."""
    rng = random.Random(seed)
    words = [rng.choice("bcdfgé") + rng.choice("aeiou") + str(i) for i in range(400)]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = {i: make(rng.randint(1, 120)) for i in range(40)}
    for i in range(40, 70):
        copy = texts[rng.randrange(10)].split(" ")
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts[i] = " ".join(copy)
    passage = make(40)
    for i in range(70, 80):
        texts[i] = make(rng.randint(0, 30)) + " " + passage + "\n" + make(rng.randint(0, 30))
    return texts | {80: "", 81: None, 82: "  \t ", 83: "One", 84: "oNE", 85: "a b c", 86: "x" * 500, 87: "日本 " * 80}


def test_similar_documents_equal_brute_force(spark):
    texts = sample_texts(1)
    sets = {}
    for k, text in texts.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets[k] = {tuple(words[i : i + 4]) for i in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} - {()}
    name = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    found = similar_documents(frame(spark, texts), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), name[k]) for k in texts}
    assert len(set(name.values())) < len(texts)


@pytest.mark.parametrize("percent", [80, 85])
def test_only_similar_sets_share_signatures(percent):
    rng, bands = np.random.default_rng(3), SizeBands(percent)
    draw = lambda n: rng.integers(0, 1 << 64, n, np.uint64)
    for n in [*range(8, 60), 110, 250, 900]:
        own = draw(n)
        for gone in range(n * (100 - percent) // 100 + 1):
            # As many new members as the similarity still allows.
            new = max((100 * (n - gone) - percent * n) // percent, 0)
            other = np.concatenate([own[gone:], draw(new)])
            assert np.intersect1d(signatures(own, bands), signatures(other, bands)).size or n * 100 // percent == n
    signed = [np.unique(signatures(draw(110), bands)) for _ in range(300)]
    shared = sum(map(len, signed)) - len(np.unique(np.concatenate(signed)))
    assert shared < 300


def test_a_shared_passage_brings_no_documents_together(spark):
    """Made-up texts of 30 words of their own around a passage of 60 that all of them hold."""
    passage = " ".join(f"p{i}" for i in range(60))
    own = lambda k, part: " ".join(f"w{k}-{i}" for i in part)
    texts = [f"{own(k, range(15))} {passage} {own(k, range(15, 30))}" for k in range(400)]
    common = common_grams(frame(spark, dict(enumerate(texts))), 4)
    assert len(common.grams) == 57 and common.counts.min() > 1
    signed = np.concatenate([signatures(s, SizeBands(85), common) for s in shingle_sets(pa.array(texts), 4)])
    assert len(signed) >= 400 and len(np.unique(signed)) == len(signed)


def test_near_copies_keep_their_first(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = frame(spark, {5: text, 7: text + " end", 9: "other words stand here alone", 10: None})
    kept = keep_first_of_similar(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {5, 9, 10}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_strings_equal_brute_force(spark, keep_first):
    length, texts = 80, {k: (v or "").encode() for k, v in sample_texts(2).items()}
    starts = Counter(b[i : i + length] for b in texts.values() for i in range(len(b) - length + 1))
    seen, expected = set(), {}
    for k, b in texts.items():
        covered = bytearray(len(b))
        for i in range(len(b) - length + 1):
            window = b[i : i + length]
            if window in seen if keep_first else starts[window] > 1:
                covered[i : i + length] = b"\1" * length
            seen.add(window)
        expected[k] = bytes(c for c, gone in zip(b, covered) if not gone)
    found = without_repeats(frame(spark, sample_texts(2)), length, keep_first).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_repeated_runs_of_words_equal_brute_force(spark):
    length, texts, seen, expected = 12, sample_texts(4), set(), {}
    shared = " ".join(f"w{i}" for i in range(length))
    # Made up: just long enough, one word too short, other white space, and a script without spaces.
    texts |= {90: "a " + shared, 91: shared.replace(" ", "\n") + " b", 92: "c " + shared[: shared.rindex(" ")]}
    texts |= {93: "春夏秋冬東西南北上中下左右", 94: "x 夏秋冬東西南北上中下左右y"}
    for k, text in texts.items():
        found = list(re.finditer(r"[\u3000-\u9fff][^\s\u3000-\u9fff]*|[^\s\u3000-\u9fff]+", text or ""))
        gone = set()
        for i in range(len(found) - length + 1):
            run = tuple(m[0] for m in found[i : i + length])
            if run in seen:
                gone |= set(range(i, i + length))
            seen.add(run)
        kept, low = "", 0
        for i in sorted(gone):
            kept += (text[low : found[i].start()] if i - 1 not in gone else "")
            low = found[i].end()
        expected[k] = kept + (text or "")[low:]
    rows = without_repeats(frame(spark, texts), length, keep_first=True, in_words=True).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in rows} == expected
    assert expected[91] == " b" and expected[92] == texts[92]


def test_pipeline_removes_short_passages_of_over_50_words(spark):
    long, short = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("long-word-", 50)))
    texts = {1: f"one {long} here", 2: f"two {long} there", 3: f"three {short} now", 4: f"four {short} then"}
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, frame(spark, texts), "").collect()}
    assert len(long) < 400 < len(short) and kept == texts | {2: "two  there"}


def test_near_copies_leave_no_signatures_behind(spark):
    """The signed sets take more room than all later tables together, and nothing reads them once near copies have met."""
    folder = urlparse(spark.sparkContext.getCheckpointDir()).path
    before = set(os.listdir(folder))
    found = similar_documents(frame(spark, sample_texts(3)))
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert "sketches" in left and "signatures" not in left
    assert found.count() == len(sample_texts(3))


@pytest.mark.parametrize("stage", ["drop_repeated_lines", "drop_repeated_passages"])
def test_pipeline_drops_only_documents_it_emptied(spark, stage):
    passage = "\n".join(f"line {i} of a shared passage" for i in range(20))
    texts = {1: passage, 2: passage, 3: "", 4: "  ", 5: None, 6: "\n" + passage + "\n\n"}
    docs = frame(spark, texts)
    kept = getattr(corpus_pipeline, stage)(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id: r.text for r in kept.collect()} == {k: texts[k] for k in (1, 3, 4, 5)}


@pytest.mark.parametrize("stage", ["drop_repeated_lines", "drop_near_copies", "drop_repeated_passages"])
def test_pipeline_keeps_columns_named_like_its_own(spark, stage):
    names = ["_id", "_kept", "_repeated", "removed_chunks", "_had_text", "signature", "component_id"]
    passage = "\n".join(f"line {i} of a shared passage" for i in range(20))
    docs = frame(spark, {1: passage, 2: passage, 3: "own text"}).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    kept = getattr(corpus_pipeline, stage)(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r[names[0]] + r[names[3]] for r in kept.collect()} == {i: f"_id{i}removed_chunks{i}" for i in (1, 3)}


def test_first_passage_stays_whole(spark):
    passage = " ".join(f"word{i}" for i in range(90))
    docs = frame(spark, {1: "start " + passage, 2: passage + " finish", 3: None, 4: "é" * 10})
    kept = {r.doc_id: r.text for r in keep_first_of_repeats(docs).collect()}
    assert kept == {1: "start " + passage, 2: " finish", 3: None, 4: "é" * 10}


def test_shortened_texts_are_moved_twice_at_most(spark):
    """Once to compare surroundings and once to cut; replacement characters of the text itself stay."""
    passage = " ".join(f"word{i}" for i in range(90))
    docs = frame(spark, {1: "start " + passage, 2: passage + " fin\ufffdish", 3: "é" * 10})
    kept = keep_first_of_repeats(docs)
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "start " + passage, 2: " fin\ufffdish", 3: "é" * 10}
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 2


def test_repeated_lines_go_after_the_first_occurrence(spark):
    passage = "\n".join(f"shared line number {i}" for i in range(30))
    texts = {1: "first\n" + passage + "\nlast", 2: "one\ntwo\n" + passage + "\nother end", 3: None, 4: "", 5: "single line", 6: "single line"}
    rows = {r.doc_id: r for r in remove_repeated_chunks(frame(spark, texts)).collect()}
    assert rows[1].text == texts[1] and rows[1].removed_chunks == 0
    assert rows[2].removed_chunks > 0 and rows[2].text.startswith("one\ntwo") and rows[2].text.endswith("other end")
    assert len(rows[2].text) < len(texts[2]) / 2
    assert [rows[i].text for i in (3, 4, 5, 6)] == [None, "", "single line", "single line"]


def test_repeated_runs_of_lines_equal_brute_force(spark):
    """Made-up lines from a small stock, so runs of two lines and more repeat often, within a text too."""
    rng = random.Random(5)
    texts = {i: "\n".join(rng.choice(["", "é", *map(str, range(12))]) for _ in range(rng.randint(1, 9))) + "\n" * (i % 2) for i in range(60)}
    seen, expected = set(), {}
    for k, text in texts.items():
        lines, gone = text.splitlines(keepends=True), set()
        for i in range(len(lines) - 1):
            pair = lines[i].rstrip("\n"), lines[i + 1].rstrip("\n")
            if pair in seen:
                gone |= {i, i + 1}
            seen.add(pair)
        expected[k] = "".join(line for i, line in enumerate(lines) if i not in gone), len([i for i in gone if i - 1 not in gone])
    rows = remove_repeated_chunks(frame(spark, texts)).collect()
    assert {r.doc_id: (r.text, r.removed_chunks) for r in rows} == expected


def test_chunk_borders_follow_the_lines_and_matches_compare_bytes():
    passage = [b"shared line %d" % i for i in range(40)]
    own = {i for i in chunk_borders(passage) if 4 <= i < 36}
    shifted = {i - 3 for i in chunk_borders([b"one", b"two", b"three", *passage, b"end"])}
    assert len(own) >= 5 and len(own & shifted) >= len(own) - 1
    assert chunk_borders([b"alone"]) == [0, 1] and min(b - a for a, b in zip(chunk_borders(passage), chunk_borders(passage)[1:])) >= 2
    # Made-up matches: the second names lines whose bytes differ from those found first.
    found = [{"line": 0, "content": b"a\nb"}, {"line": 2, "content": b"c\nx"}]
    assert without_chunks("a\nb\nc\nd", found) == ("c\nd", 1)


def test_fingerprints_follow_generalised_jaccard(spark):
    texts = sample_texts(3) | {90: "same text here", 91: "same text here"}
    rows = {r.doc_id: r for r in compare_with_edits(frame(spark, texts), slices=3).collect()}
    ordered, gaps = sorted(texts), []
    for i, k in enumerate(ordered):
        own, after = texts[k] or "", texts[ordered[(i + 1) % len(ordered)]] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert rows[k].n_chars == len(own) and rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = Counter(own.split()), Counter(edited.split())
        if a | b:
            gaps.append(rows[k].near_edited - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(gaps) / len(gaps)) < 0.05 and rows[90].fingerprint == rows[91].fingerprint and rows[90].near_next == 1.0


def test_fingerprints_weigh_a_dominant_word(spark):
    texts = {}
    for i in range(20):
        rest = " ".join(f"w{i}x{j}" for j in range(70))
        texts |= {2 * i: rest + f" top{i}" * 1000, 2 * i + 1: f"{rest} top{i}"}
    near = [r.near_next for r in compare_with_edits(frame(spark, texts), slices=2).collect() if r.doc_id % 2 == 0]
    assert len(near) == 20 and abs(sum(near) / 20 - 71 / 1070) < 0.05


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_empty_tables(spark):
    none = frame(spark, {1: "x"}).where("false")
    assert similar_documents(none).isEmpty() and without_repeats(none).isEmpty()
    assert remove_repeated_chunks(none).isEmpty() and compare_with_edits(none, 2).isEmpty()
    assert connected_components(none.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))).isEmpty()
