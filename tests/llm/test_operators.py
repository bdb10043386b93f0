"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from itertools import combinations, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest

from creasebook.llm import chat, decontaminate, language_model, near_duplicates, pack, quality, secret_scan, token_store, toxicity, urls
from creasebook.llm.queries import tokenizer_file
from creasebook.llm.words import pieces, words

SCHEMA = "doc_id long, text string, lang string, text_id string, score int"


def prose(seed: int, n: int) -> str:
    """Made-up words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long, copy = prose(1, 300), prose(1, 300).split()
    copy[150] = "changed"
    return [
        (1, long), (2, " ".join(copy)), (3, long), (3, long), (4, None), (5, ""), (None, prose(2, 80)), (6, prose(3, 20_000)),
        (7, "two words"), (8, "Ünï ☃ 42's <|endoftext|>"), (9, prose(4, 100) + " " + prose(9, 40) + " " + prose(5, 100)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "other", 7) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    found = sorted(near_duplicates.near_duplicates(docs).collect(), key=str)
    classes = {r["doc_id"]: r["class_id"] for r in found}
    assert len(found) == 11
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, None: None, 6: 6, 7: 7, 8: 8, 9: 9}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "6", "7", "8", "9", "None"]
    assert near_duplicates.near_duplicates(empty).count() == 0


def revisions() -> list[str]:
    """A text with many slightly edited copies, its revision, and the revision of that, which resembles the second only.

    The two revisions share sketches only where the first text has them, too.
    """
    first, pick = prose(1, 300).split(), random.Random(105)
    texts = [first]
    for word in ("once", "twice"):
        texts.append(texts[-1].copy())
        for k in pick.sample(range(300), 6):
            texts[-1][k] = word
    copies = [[*first[:k], f"copy{k}", *first[k + 1 :]] for k in range(0, 300, 12)]
    return [" ".join(x) for x in texts + copies]


def test_near_duplicates_by_way_of_another_text(spark):
    texts = [*revisions(), prose(7, 300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert classes == {k: 0 for k in range(len(texts) - 1)} | {len(texts) - 1: len(texts) - 1}


def test_near_duplicates_among_edits_of_edits(spark):
    """Many texts made up by editing earlier ones, so that most resemble a few others only."""
    pick = random.Random(2)
    word = lambda: f"w{pick.randrange(10**6)}"
    texts = [[word() for _ in range(120)]]
    while len(texts) < 300:
        texts.append(list(pick.choice(texts[-40:])))
        for _ in range(pick.choice([1, 2, 2, 3])):
            texts[-1][pick.randrange(120)] = word()
    texts = [" ".join(x) for x in texts]
    shingles = [near_duplicates.labelled_shingles(words(t).hashes) for text in texts for t in pieces(pa.array([text]))]
    classes = list(range(300))
    for a, b in combinations(range(300), 2):
        if classes[a] != classes[b] and near_duplicates.similarity(shingles[a], shingles[b]) >= near_duplicates.SIMILARITY:
            least, other = sorted((classes[a], classes[b]))
            classes = [least if c == other else c for c in classes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(classes))


def test_benchmark_items(spark, docs, empty):
    items = spark.createDataFrame([(1, prose(9, 40).upper() + "!"), (2, prose(10, 40)), (3, None), (4, "")], "item_id int, text string")
    assert [tuple(r) for r in decontaminate.find_benchmark_items(docs, items).collect()] == [(9, 1, 1.0)]
    assert decontaminate.drop_contaminated(docs, items).count() == 10
    assert decontaminate.find_benchmark_items(empty, items).count() == 0
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 11


def test_shortened_benchmark_items(spark):
    item = prose(11, 59).split()
    rows = [(1, item[:-2]), (2, item[1:]), (3, item[:30]), (4, item[:3]), (5, prose(12, 50).split()), (6, item)]
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in rows], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, " ".join(item)), (2, prose(13, 70))], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 3) for r in decontaminate.find_benchmark_items(docs, items).collect()}
    assert found == {(1, 1): round(53 / 55, 3), (2, 1): round(54 / 55, 3), (6, 1): 1.0}
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()) == [3, 4, 5]


def test_packing_places_every_token_once(docs, empty):
    rows = pack.pack_documents(docs, tokenizer_file(), (64, 256, 1024)).toPandas()
    assert rows.groupby(["bin_id"]).n_tokens.sum().le(rows.groupby("bin_id").capacity.first()).all()
    for _, own in rows.sort_values("bin_start").groupby("bin_id"):
        assert own.bin_start.tolist() == [0, *own.n_tokens.cumsum()[:-1]]
    assert rows[rows.doc_id == 4].n_tokens.tolist() == [1]
    six = rows[rows.doc_id == 6].sort_values("part")
    assert six.part_start.tolist() == [0, *six.n_tokens.cumsum()[:-1]]
    assert pack.pack_documents(empty, tokenizer_file()).count() == 0


def test_packing_wastes_little():
    sizes = np.random.default_rng(1).integers(1, 1000, 3000)
    bins, _, capacity = pack.best_fit(sizes, (256, 512, 1024))
    used = np.bincount(bins, weights=sizes)
    assert (used <= capacity).all() and used.sum() > 0.98 * capacity.sum()


def test_stored_tokens_read_back(spark, docs, empty, texts, tmp_path):
    token_store.write_tokens(docs, f"file://{tmp_path}/a", tokenizer_file(), 1)
    rows = sorted(token_store.read_tokens(spark, f"file://{tmp_path}/a").collect(), key=lambda r: r["start"])
    from tokenizers import Tokenizer

    encode, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, (doc_id, text) in zip(rows, sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_store.write_tokens(empty, f"file://{tmp_path}/b", tokenizer_file(), 1)
    assert token_store.read_tokens(spark, f"file://{tmp_path}/b").count() == 0


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    index = token_store.KeyIndex.build(keys)
    assert sorted(index.look_up(keys).tolist()) == list(range(len(keys)))
    assert (index.look_up(keys + 1) == -1).all()


def test_secrets_in_layers():
    plain = "password=hunter2secret"  # made up
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in plain)
    for text in (base64.b64encode(plain.encode()).decode(), quote(packed, safe=""), escaped, quote(quote("secret: " + "x" * 9))):
        found = secret_scan.find_secrets(f"é {text} end")
        assert [(s.kind, s.start) for s in found] == [("assign", 2)] and found[0].depth > 0
    assert [s[:3] for s in secret_scan.find_secrets("AKIA" + "B" * 12 + " " + "0f" * 16)] == [("access", 0, 16), ("hex", 17, 49)]
    assert secret_scan.find_secrets("token=short AKIA1 %25%25 abc") == []


def test_repeated_encoded_secret_is_found_at_each_place():
    line = base64.b64encode(b"password=hunter2secret").decode()  # made up
    outer = base64.b64encode(f"see {line}".encode()).decode()
    text = f"{outer} a {line} b {line}"
    starts = [0, len(outer) + 3, len(outer) + len(line) + 6]
    assert [(s.kind, s.start) for s in secret_scan.find_secrets(text)] == [("assign", k) for k in starts]
    assert secret_scan._redacted(text, "*") == "* a * b *"


def test_shortest_secrets_in_base64():
    for plain in ("token=hunter22", "secret=hunter22", "apikey=hunter22"):  # made up
        text = base64.b64encode(plain.encode()).decode()
        for chunk in (text, text.rstrip("=")):
            assert secret_scan.find_secrets(f"a {chunk} b") == [("assign", 2, 2 + len(chunk), 1)]


@pytest.mark.parametrize("newline", ["\n", "\r\n", "\n  "])
@pytest.mark.parametrize("before", ["", "key: ", "-----BEGIN DATA-----\n", "some words\n"])
@pytest.mark.parametrize("after", ["", "\nThe end", "\n-----END DATA-----"])
def test_secrets_in_wrapped_base64(newline, before, after):
    plain = f"{prose(1, 17)} password=hunter2secret {prose(2, 20)}".encode()  # made up; it crosses a line
    for data in (plain, plain + b"!", gzip.compress(plain)):
        whole = base64.b64encode(data).decode()
        for width in (64, 76, 150):
            lines = newline.join(whole[k : k + width] for k in range(0, len(whole), width))
            found = secret_scan.find_secrets(before + lines + after)
            assert ("assign", len(before), len(before + lines), 1) in found


def test_secrets_in_unclean_layers():
    secret = b"password=hunter2secret"  # made up, as are all texts around it
    encode = lambda data: base64.b64encode(data).decode()
    for before in ("http://h.org/abc/", "key_", "x-", "a/", ""):
        for data in (secret, b"\xff" + secret, secret + b"\xfe!", gzip.compress(secret), zlib.compress(secret), gzip.compress(b"\xff" + secret)):
            found = secret_scan.find_secrets(f"{before}{encode(data)} end")
            assert {s.kind for s in found} == {"assign"}, (before, data)
    filler = random.Random(1).randbytes(2000)
    members = gzip.compress(b"first") + gzip.compress(secret)
    across = gzip.compress(secret[:12]) + gzip.compress(secret[12:])
    cut = gzip.compress(secret + b" " + filler)[:-900]
    broken = cut[:1200] + b"\0" * 50 + cut[1250:]
    for data in (members, across, cut, broken, gzip.compress(gzip.compress(members))):
        assert [s[:3] for s in secret_scan.find_secrets(encode(data))] == [("assign", 0, len(encode(data)))]
    assert [s.start for s in secret_scan.find_secrets("%FF%70assword%3Dhunter2secret")] == [0]
    assert [s[:2] for s in secret_scan.find_secrets("note=my+secret+%3D+hunter2xyz")] == [("assign", 8)]


def test_secret_behind_much_compressed_text():
    packed = gzip.compress(b" " * (100 << 20) + b"password=hunter2secret", 1)  # made up
    text = base64.b64encode(packed).decode()
    assert secret_scan.find_secrets(text) == [("assign", 0, len(text), 1)]


def test_layers_that_lead_back_to_themselves_end():
    text = "secret=hunter2xyz"  # made up
    for _ in range(1500):
        text = zlib.compress(text if isinstance(text, bytes) else text.encode(), 0)
    assert [s.kind for s in secret_scan.find_secrets(base64.b64encode(text).decode())] == ["assign"]


def test_secrets_of_odd_rows(docs, empty):
    assert [len(r["found"]) for r in secret_scan.scan_secrets(docs).collect()] == [0] * 11
    assert secret_scan.redact_secrets(docs).exceptAll(docs).count() == 0
    assert secret_scan.scan_secrets(empty).count() == 0


def test_fluency_by_brute_force(docs, empty, texts):
    texts = [x for x in texts if x[0] != 8]  # its snowman counts as a letter, which the pattern below doesn't do
    words = [re.findall(r"[^\W_]+", (t or "").lower()) for _, t in texts]
    single, pair = Counter(w for x in words for w in x), Counter(p for x in words for p in zip(x, x[1:], strict=False))
    want = []
    for (doc_id, _), own in zip(texts, words, strict=True):
        one, two, total = Counter(own), Counter(zip(own, own[1:], strict=False)), 0.0
        for k, w in enumerate(own):
            before = own[k - 1] if k else None
            n, of = pair[before, w] - two[before, w], single[before] - one[before]
            total += math.log(min(1, n / of if n and of else 0.4 * max(single[w] - one[w], 0.5) / single.total()))
        want.append((str(doc_id), len(own), round(total / max(1, len(own)), 4)))
    found = language_model.score_fluency(docs.where("doc_id IS NULL OR doc_id != 8")).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], round(r["score"], 4)) for r in found) == sorted(want)
    assert language_model.score_fluency(empty).count() == 0


def test_fluency_of_rare_and_common_words(spark, monkeypatch):
    """Joined counts and those that tasks hold give the same scores, for words of one letter too."""
    pick = random.Random(3)
    texts = [" ".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=1 + k % 5)) for k in range(150)]
    single, pair = Counter(w for t in texts for w in t.split()), Counter(p for t in texts for p in pairwise(t.split()))
    want = []
    for k, own in enumerate(t.split() for t in texts):
        one, two, total = Counter(own), Counter(pairwise(own)), 0.0
        for b, w in zip([None, *own], own, strict=False):
            n = pair[b, w] - two[b, w]
            total += math.log(n / (single[b] - one[b]) if n else 0.4 * max(single[w] - one[w], 0.5) / single.total())
        want.append((k, len(own), round(total / len(own), 6)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for share in (0, 0.03, 2):
        monkeypatch.setattr(language_model, "COMMON", share)
        found = language_model.score_fluency(docs).collect()
        assert sorted((r["doc_id"], r["n_words"], round(r["score"], 6)) for r in found) == want


def test_fluency_keeps_shuffle_files_of_one_step(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return set(re.findall(r"shuffle_(\d+)_", manager.getAllFiles().mkString(" ")))

    before = shuffles()
    docs = spark.createDataFrame([(k, prose(k, 50)) for k in range(40)], "doc_id long, text string")
    scores = language_model.score_fluency(docs)
    end = time.monotonic() + 10
    while len(shuffles() - before) > 3 and time.monotonic() < end:
        time.sleep(0.2)
    assert len(shuffles() - before) <= 3
    assert scores.count() == 40


def test_toxicity_tells_classes_apart(spark, docs, empty):
    pick = random.Random(1)

    def text(seed: int, toxic: int) -> str:
        words = prose(seed, 100).split()
        for _ in range(4 * toxic):
            words.insert(pick.randrange(100), pick.choice(["vile", "awful"]))
        return " ".join(words)

    rows = [(text(k, k % 2), k % 2) for k in range(600)]
    known = [(k, *row) for k, row in enumerate([*rows[:400], (None, 1), ("x", None)])]
    known = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(known, known)
    judged = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows[400:])], "doc_id long, text string")
    right = [(r["score"] >= 0.5) == r["doc_id"] % 2 for r in toxicity.score_toxicity(judged, model).collect()]
    assert sum(right) > 190
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    nothing = toxicity.learn_toxicity(empty, empty.selectExpr("doc_id", "1 AS toxic"))
    assert toxicity.score_toxicity(docs, nothing).count() == 11
    assert toxicity.drop_toxic(empty, model).count() == 0


def test_quality_measures_and_verdicts(spark, docs, empty):
    text = "a b c a b c\na b\n\n a b\na b\n# x|"
    row = quality.judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [row[m] for m in quality.MEASURES[:6]] == [14, 15, 2, 5, 1, 12]
    good = [(k, prose(k, 200)) for k in range(60)]
    bad = [(100 + k, "#$ ".join(prose(k + 99, 200).split())) for k in range(6)]
    judged = quality.judge_quality(spark.createDataFrame(good + bad, "doc_id long, text string")).collect()
    assert all((r["quality"] >= 0.5) == (r["doc_id"] < 100) for r in judged)
    assert quality.judge_quality(docs).count() == 11
    assert quality.judge_quality(empty).count() == 0


def test_chat_from_each_view(spark):
    rows = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", "yo"), (1, 2, "bob", "yo"), (1, 3, None, None), (2, None, "ann", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    views = {(r["conv_id"], r["speaker"]): r for r in chat.render_perspectives(turns).collect()}
    assert sorted(views) == [(1, "ann"), (1, "bob"), (1, "unknown"), (2, "ann")]
    bob = views[1, "bob"]
    assert [bob["text"][s["start"] : s["end"]] for s in bob["learn"]] == ["yo<|im_end|>"]
    assert "<|im_start|>user name=ann\nhi < |im_end|><|im_end|>\n<|im_start|>assistant\nyo" in bob["text"]
    assert chat.render_perspectives(turns.limit(0)).count() == 0


@pytest.mark.parametrize("conv_id", [1, None])
@pytest.mark.parametrize("block", [chat.BLOCK, 2])
def test_sections_of_a_long_chat_are_the_whole_dialogue(spark, monkeypatch, conv_id, block):
    monkeypatch.setattr(chat, "BLOCK", block)
    said = [("system", "be kind"), ("cat", "hello"), *((("ann", "bob")[k % 3 % 2], f"turn {k} \u2603") for k in range(318))]  # made up
    rows = [(conv_id, 100 * k, *x) for k, x in enumerate(said)]
    turns = spark.createDataFrame([*rows, rows[70], (2, 1, "ann", "short")], "conv_id long, turn long, role string, text string")
    found = chat.render_perspectives(turns.repartition(5)).where("conv_id IS NULL OR conv_id = 1").collect()
    assert sorted((r["speaker"], r["section"]) for r in found) == [(who, k) for who in ("ann", "bob", "cat") for k in range(5)]
    for who in ("ann", "bob", "cat"):
        sections = sorted((r for r in found if r["speaker"] == who), key=lambda r: r["section"])
        names = {who: "assistant", "system": "system"}
        whole = "".join(f"<|im_start|>{names.get(role, f'user name={role}')}\n{text}<|im_end|>\n" for role, text in said)
        assert "".join(r["text"] for r in sections) == whole
        assert all(whole.startswith(r["text"], r["begin"]) for r in sections)
        learnt = [whole[s["start"] : s["end"]] for r in sections for s in r["learn"]]
        assert learnt == [f"{text}<|im_end|>" for role, text in said if role == who]


def test_urls(spark, monkeypatch):
    hosts = [f"h{k}.net" for k in range(500)]
    rows = [(k, f"http://{h.upper()}/x") for k, h in enumerate(hosts)] + [(900, None), (901, "no"), (902, "http://a.org/b?c://d"), (903, "x://a.org")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    listed = spark.createDataFrame([(h,) for h in hosts[::7]] + [(None,)], "host string")
    for most in (urls.HOSTS, 40):
        monkeypatch.setattr(urls, "HOSTS", most)
        found = {r["page_id"]: r for r in urls.judge_urls(pages, ["org/"], ["a.org/b"], listed).collect()}
        assert len(found) == 504
        assert [k for k in range(500) if found[k]["verdict"] == "block"] == list(range(0, 500, 7))
        assert [(found[k]["host"], found[k]["path"], found[k]["rule"]) for k in (900, 902, 903)] == [("", "", None), ("a.org", "/b", "a.org/b"), ("a.org", "", None)]
    assert urls.judge_urls(pages.limit(0), [], [], listed).count() == 0


def test_default_tokenizer_is_in_the_named_folder():
    assert tokenizer_file() == os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
