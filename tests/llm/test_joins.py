"""Token alignment, hard negatives and the n-gram join against brute force. All rows are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creasebook.llm import hard_negatives, ngram_join, token_alignment
from creasebook.llm.queries import ALIGNED_TOKENIZERS, aligned_tokens, similar_documents
from creasebook.llm.words import pieces


@pytest.fixture(scope="module")
def tokenizers():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]


def test_aligned_tokens(spark, tokenizers, monkeypatch):
    texts = [
        "It's  12345,67 don't!!\n\n a\t b<|endoftext|> <s> x", "", None, "▁y", " lead  ", "é ﬁ 　 z 漢字 \U0001f600 a", "word " * 500, "x", "x",
    ]
    rows = [(k if k else None, t, "groups") for k, t in enumerate(texts)]
    a, b = Tokenizer.from_file(tokenizers[0]), SentencePieceProcessor(model_file=tokenizers[1])
    a.encode_special_tokens = True
    expected, counts = {}, Counter()
    for doc_id, text, _ in rows:
        if not text or "▁" in text:
            expected[doc_id] = ("", [])
            continue
        one = a.encode(" " + text, add_special_tokens=False)
        other = b.encode(text)
        # Byte-level entries have a letter for each byte; pieces are their own text, or one byte.
        ends = [[0], [0]]
        for token in one.tokens:
            ends[0].append(ends[0][-1] + len(token))
        for i in other:
            ends[1].append(ends[1][-1] + (1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())))
        links = [(one.ids[i], other[j]) for i in range(len(one.ids)) for j in range(len(other))
                 if max(ends[0][i], ends[1][j]) < min(ends[0][i + 1], ends[1][j + 1])]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        sides = [["," .join(str(x) for x, e in zip(ids, at[1:], strict=True) if lo < e <= hi) for ids, at in ((one.ids, ends[0]), (other, ends[1]))]
                 for lo, hi in pairwise(cuts)]
        expected[doc_id] = (";".join("|".join(s) for s in sides), links)
        counts.update(links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    for portion in (token_alignment.PORTION, 40):
        monkeypatch.setattr(token_alignment, "PORTION", portion)
        got = token_alignment.align_tokens(docs, *tokenizers).collect()
        assert len(got) == len(rows)
        for r in got:
            groups, links = expected[r["doc_id"]]
            assert r["groups"] == groups and r["n_links"] == len(links)
            assert r["count_sum"] == sum(counts[x] for x in links)
            assert r["n_best"] == sum(counts[x] == best[x[1]] for x in links)
    assert token_alignment.align_tokens(docs.limit(0), *tokenizers).count() == 0


def test_remembered_links_are_counted_in_blocks(tokenizers, monkeypatch):
    """A worker never handles the links of all remembered chunks at once, and counts the same."""
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [" some words that are some invented words"]})

    def counted():
        return [found.to_pydict() for found in token_alignment._linked(tuple(tokenizers), iter([batch]))]

    whole = counted()
    monkeypatch.setattr(token_alignment, "BLOCK", 2)
    assert counted() == whole != []
    assert max(len(sizes) for _, sizes, _ in token_alignment.aligner(*tokenizers).blocks()) == 2


def test_workers_forget_chunks_within_a_batch(tokenizers, monkeypatch):
    """However many texts come at once, a worker remembers few chunks, and counts the same."""
    batch = pa.RecordBatch.from_pydict({"doc_id": range(40), "text": [f" invented word{k} again" for k in range(40)]})

    def counted():
        found = Counter()
        for part in token_alignment._linked(tuple(tokenizers), iter([batch])):
            for row in part.to_pylist():
                found[row["a"], row["b"]] += row["n"]
        return found

    whole = counted()
    monkeypatch.setattr(token_alignment, "REMEMBERED", 5)
    monkeypatch.setattr(token_alignment, "pieces", partial(pieces, limit=60))
    assert counted() == whole
    assert len(token_alignment.aligner(*tokenizers).known) < 15


def test_aligned_tokens_query(spark, data_dir):
    got = aligned_tokens(spark, os.path.join(data_dir, "sf0.001"))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert got.where("n_links != n_a + n_b - n_groups OR (n_a > 0) != (length(groups_sha256) = 64)").count() == 0


def test_hard_negatives(spark, monkeypatch):
    pick = random.Random(5)
    rows = [(k, k % 3, [pick.gauss(0, 1) for _ in range(6)], "x") for k in range(300)]
    rows += [(300 + k, k % 2, rows[0][2], "tie") for k in range(20)]
    odd = [(400, None, [1.0] * 6, ""), (401, 1, None, ""), (402, 1, [math.nan] * 6, ""), (403, 1, [None] * 6, ""), (404, 1, [math.inf] * 6, ""), (None, 1, [1.0] * 6, "")]
    vectors = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, label int, embedding array<float>, rank string")
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, label, v in
             (tuple(r)[:3] for r in vectors.dropDuplicates(["vec_id"]).where("vec_id < 400").collect())}
    expected = set()
    for k in range(0, 320, 50):
        score = {j: sum(x * y for x, y in zip(v, whole[k][1], strict=True)) for j, (_, v) in whole.items()}
        order = sorted(score, key=lambda j: (-score[j], j))
        for p in [j for j in order if whole[j][0] == whole[k][0] and j != k][:5]:
            near = [j for j in order if whole[j][0] != whole[k][0] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            expected |= {(k, p, n + 1, j, score[p], score[j]) for n, j in enumerate(near[:3])}
    monkeypatch.setattr(hard_negatives, "BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "FIRST_READ", 4)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def brute_force(rows: list[tuple]) -> dict:
    """Size and component of each document, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return {rows[k][0]: (len(sets[k]), min(rows[j][0] for j, g in enumerate(group) if g == group[k])) for k in range(len(rows))}


def test_similar_documents(spark, tmp_path):
    # A text with edited copies of every degree, chains of revisions, and short and odd texts.
    pick = random.Random(3)

    def words(n):
        return ["".join(pick.choices("abcdef", k=4)) for _ in range(n)]

    base, texts = words(150), []
    for k in range(120):
        copy = base.copy()
        for at in pick.sample(range(150), k % 9):
            copy[at] = f"edit{pick.random()}"
        texts.append(copy)
    chain = words(200)
    for _ in range(12):
        chain = chain.copy()
        chain[pick.randrange(200)] = chain[pick.randrange(200)] = f"next{pick.random()}"
        texts.append(chain)
    texts += [words(100), ["One", "two"], ["one", "TWO"], ["one"], [], words(20_000)]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)] + [(900, None), (901, " \n")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, set_id string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = similar_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == brute_force(rows)


def test_ngrams_of_sets_are_shuffled_once(spark, capsys):
    sets = spark.createDataFrame([(1, [5, 6]), (2, [6, 7])], "set_id long, grams array<long>")
    ngram_join._members(sets, 50).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(gram#") == 1


def test_similar_documents_when_the_filter_lets_others_pass(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FILTER_BITS", 1 << 15)
    monkeypatch.setattr(ngram_join, "_marks", lambda keys: np.full(1 << 12, 255, np.uint8))
    text = " ".join(f"word{k}" for k in range(100))
    rows = [(1, text), (2, text + " more"), (3, text), (4, "nothing like the others at all"), (5, None)]
    got = ngram_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute_force(rows)


def test_similar_documents_of_an_empty_table(spark):
    assert ngram_join.join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
