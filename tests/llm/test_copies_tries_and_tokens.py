"""Exact copies, the trie of conversation beginnings and token alignment, against brute force on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from panelspark.llm.content_sort import COPIES_SQL, document_copies, equal_texts
from panelspark.llm.prefix_trie import prefix_trie
from panelspark.llm.token_alignment import document_token_links, token_links

EMPTY = hashlib.sha256(b"").hexdigest()


@pytest.fixture
def many_ranges(spark):
    """Small ranges that stay apart, so that equal texts span several of them."""
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, ["13", "false"]):
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_equal_texts_that_span_ranges(spark, many_ranges):
    """Most rows hold one text; the rest are short texts, differing in white space, made up for the test."""
    rng = random.Random(1)
    texts = {i: rng.choice(["all the same", "all  the\tsame", "", None, " ", "a b", "a\nb", f"own {i % 40}", "é" * 9000]) for i in range(100)}
    texts |= {i: "all the\n\n same" for i in range(100, 400)}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    # The operator uses names like part, run and kept itself.
    rows = spark.createDataFrame([(i, t, "x", 1, True) for i, t in texts.items()], "doc_id long, text string, part string, run int, kept boolean")
    assert {tuple(r) for r in equal_texts(rows.repartition(7)).collect()} == want


def test_equal_texts_of_repeated_rows_and_missing_ids(spark):
    rows = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in equal_texts(rows).collect())
    assert found == Counter([(3, 3, 3, True), (3, 3, 3, False), (None, 3, 3, False), (None, None, 2, True), (None, None, 2, False)])
    assert equal_texts(rows.limit(0)).collect() == []


def test_document_copies_equal_reference_sql(spark, sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(sf0001, 'documents.parquet')}')")
    assert {tuple(r) for r in document_copies(spark, sf0001).collect()} == set(con.execute(COPIES_SQL).fetchall())


def trie(talks: dict) -> set:
    """The rows that ``prefix_trie`` has to return for lists of (role, text) by conversation."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    ends = lambda node: ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    }


TURNS = "conv_id long, turn long, role string, text string, name string, depth int"


@pytest.mark.parametrize("longest", [0, 1, 2, 7, 8, 37])
def test_prefix_trie_equals_brute_force(spark, longest):
    """Made-up talks over very few different turns, so that many of them begin alike."""
    rng = random.Random(longest)
    talks = {i * 7: [(rng.choice("ua"), rng.choice(["", "x", "hé"])) for _ in range(rng.randint(0, longest))] for i in range(60)}
    talks |= {1000 + i: [("u", "hello")] * longest for i in range(30)}
    rows = [(conv, turn, role, text or None, "n", 1) for conv, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    assert {tuple(r) for r in found.collect()} == trie(talks)


def test_prefix_trie_orders_missing_turns_first_and_skips_missing_ids(spark):
    rows = [(1, 5, "u", "b", "", 0), (1, None, "u", "a", "", 0), (1, 5, "u", "b", "", 0), (None, 1, "u", "z", "", 0), (2, 0, None, None, "", 0)]
    rows = spark.createDataFrame(rows, TURNS)
    assert {tuple(r) for r in prefix_trie(rows).collect()} == trie({1: [("u", "a"), ("u", "b"), ("u", "b")], 2: [("", "")]})
    assert prefix_trie(rows.limit(0)).collect() == []


def aligned(texts: list) -> list[tuple]:
    """What ``token_links`` has to return for texts, from the tokenizers' own files and libraries."""
    import sentencepiece
    from tokenizers import Tokenizer, pre_tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    # Each byte's character, read off single characters that UTF-8 spells with it.
    byte = {}
    for c in map(chr, [*range(0x800), *range(0x800, 0x110000, 0x1000)]):
        if not 0xD800 <= ord(c) < 0xE000:
            byte |= zip("".join(w for w, _ in pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)), c.encode())
    spell_a = lambda i: bytes(byte[c] for c in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        ids, places = [[], []], [{0: 0}, {0: 0}]
        if text:
            ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)]
        for side, spell in enumerate((spell_a, spell_b)):
            end = 0
            for n, i in enumerate(ids[side], 1):
                end += len(spell(i))
                places[side][end] = n
        if any(b"".join(map(spell, x)) != (" " + (text or "")).encode() for spell, x in zip((spell_a, spell_b), ids)):
            ids, places = [[], []], [{0: 0}, {0: 0}]
        cuts = [(places[0][end], places[1][end]) for end in sorted(places[0].keys() & places[1].keys())]
        groups = [(ids[0][i:k], ids[1][j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]
        links = [(x[-1], y[-1]) for x, y in groups]
        counts.update(links)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((*map(len, ids), links, hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(n, m, len(x), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), h) for n, m, x, h in found]


def test_token_links_equal_brute_force(spark, monkeypatch):
    """Made-up texts with characters outside the vocabularies, special tokens' strings, odd spaces and one long text."""
    rng = random.Random(2)
    words = ["the", "Then", "naïve", "日本語", "<|endoftext|>", "</s>", "x1", "don't", "  ", "\t\n", "🙂", "\x00", "ﬁne", " ", "é"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(40)]
    texts += [None, "", " ", "▁ is its own sign", "same", "same", "long text " * 30_000]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int")
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", "rb") as b:
        files = a.read(), b.read()
    want = {(i, *row) for i, row in enumerate(aligned(texts))}
    assert {tuple(r) for r in token_links(rows, *files).collect()} == want
    # With few broadcast pairs most are joined by a shuffle.
    monkeypatch.setattr("panelspark.llm.token_alignment.BROADCAST_PAIRS", 5)
    assert {tuple(r) for r in token_links(rows, *files).collect()} == want
    assert token_links(rows.limit(0), *files).collect() == []


def test_document_token_links_have_a_row_for_each_document(spark, sf0001):
    found = document_token_links(spark, sf0001)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert found.count() == spark.read.parquet(os.path.join(sf0001, "documents.parquet")).count()
