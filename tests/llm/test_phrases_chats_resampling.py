"""Collocations, chat formatting and importance resampling on small made-up tables, against plain Python."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrafold.llm import chat_format, collocations, importance

DOCUMENTS = "doc_id long, text string, lang string, source string, phrase string, rank int"
#: A-Z only, unlike str.lower.
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- collocations

def best_phrases(rows, threshold, kept):
    """All contracted figures by counting every run of words."""
    runs, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                runs[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in runs.items():
        frequent = {p for p in f if f[p] >= threshold and len(p) > 1}
        inner = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for p in frequent - inner:
            score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, p, -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:kept], start=1)}
    return out


@pytest.mark.parametrize("threshold,kept", [(3, 10_000), (8, 15)])
def test_collocations_match_brute_force(spark, monkeypatch, threshold, kept):
    monkeypatch.setattr(collocations, "GATHERED", 500)
    monkeypatch.setattr(collocations, "_SEGMENT", 200)
    draw = np.random.default_rng(4)
    vocabulary = ["The", "the", "cat", "É", "é", "a\x0bb", "x-y", "\x1c", "new", "york", "city", "of", ",", "end.", "\t"]
    rows = [(" ".join(draw.choice(vocabulary, 60)), ["en", "de", None][i % 3]) for i in range(60)]
    rows += [("New York  City of\tlight", "en")] * 9 + [(None, "en"), ("", None), (" \t\n", "fr"), ("word " * 20_000, "long")]
    docs = spark.createDataFrame([(i, text, lang, "s", "x", 1) for i, (text, lang) in enumerate(rows)], DOCUMENTS)
    found = [tuple(r) for r in collocations.collocations(docs, threshold=threshold, kept=kept).collect()]
    assert len(found) == len(set(found)) and set(found) == best_phrases(rows, threshold, kept)


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert collocations.collocations(docs).count() == 0


def test_full_summaries_lose_no_frequent_key():
    draw = np.random.default_rng(1)
    keys = np.minimum(draw.zipf(1.3, 60_000), 1 << 30).astype(np.uint32)
    summary = collocations.Summary(len(keys) // 100 + 1)
    for part in np.split(keys, 60):
        summary.add(part, np.ones(len(part), np.int64))
        summary.merge()
    kept = set(summary.reaching(100).tolist())
    assert summary.lowered and len(summary.keys) <= summary.capacity
    assert {key for key, n in Counter(keys.tolist()).items() if n >= 100} <= kept


# ---------------------------------------------------------------- chats

def test_chats_read_back_whatever_they_say(spark):
    # texts are made up for the test; most look like control strings or parts of them
    odd = ["<<", "<<a", "a>>", "[\\INST]", "[INST]", "<\\\\/s>", "</s>", "<<x>>", "<<<x>>>", "\\", "[/INST]", "<", "[", ">>", "", None, "[\\/INST] <<system>> [", "<</s>>", "word " * 30_000]
    roles = ["user", "assistant", "sys <>[] é", None, "assistant", "user"]
    turns = {c: list(zip(roles, (a, b, a, b, a, b))) for c, (a, b) in enumerate(itertools.product(odd, odd))}
    rows = [(c, i, role, text, "extra") for c, own in turns.items() for i, (role, text) in enumerate(own)]
    formatted = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, pieces string"))
    read = {r.conv_id: r for r in formatted.select("conv_id", "text", "pieces", chat_format.parsed_turns(F.col("text")).alias("turns")).collect()}
    for c, own in turns.items():
        assert [tuple(t) for t in read[c].turns] == [(role or "", text or "") for role, text in own]
        assert "".join(p.text for p in read[c].pieces) == read[c].text
    assert read[0].text.startswith("[INST]<<[/INST]<<</s><<sys+")


def test_chat_digests(spark):
    # made up for the test: a repeated row, a missing turn number, and turns out of order
    rows = [(1, 2, "assistant", "b [INST]"), (1, 1, "user", "a"), (1, 2, "assistant", "b [INST]"), (1, None, "system", None), (None, 0, "assistant", "é😀")]
    found = {r.conv_id: tuple(r)[1:] for r in chat_format.chat_digests(chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    length = len("<<system>>[INST]a" + 2 * "[/INST]b [\\INST]</s>")
    assert found[1] == (4, sha256("system\n\nuser\na\n" + 2 * "assistant\nb [INST]\n"), 16, sha256(2 * "b [INST]"), length)
    assert found[None] == (1, sha256("assistant\né😀\n"), 2, sha256("é😀"), 13)
    assert chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


# ---------------------------------------------------------------- resampling

def test_resampling_matches_plain_python(spark):
    draw = np.random.default_rng(7)
    vocabulary = ["Red", "red", "É", "é1", "x_y", "9", "a-b", "blue", "green", "\x7f"]
    texts = [" ".join(draw.choice(vocabulary, n)) for n in draw.integers(0, 60, 300)] + [None, "", "red " * 50_000]
    target = ["red é1", "RED red", None]
    words = lambda text: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    bucket = lambda word: zlib.crc32(word.encode()) % 10_000
    s, t = (Counter(bucket(w) for text in some for w in words(text)) for some in (texts, target))
    ratio = lambda b: (t[b] + 1.0) * (s.total() + 10_000.0) / ((s[b] + 1.0) * (t.total() + 10_000.0))
    expected = {}
    for i, text in enumerate(texts):
        own = words(text)
        weight = sum(math.floor(1000 * math.log(ratio(bucket(w)))) for w in own) // max(len(own), 1)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in expected if expected[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[: 10 * len(able) // 100], start=1):
        expected[i][3] = rank
    docs = spark.createDataFrame([(i, text, "en", "s", "x", 1) for i, text in enumerate(texts)], DOCUMENTS)
    found = importance.resample(docs, spark.createDataFrame([(text,) for text in target], "text string")).collect()
    assert len(found) == len(texts) and {r.doc_id: list(r)[1:] for r in found} == expected


def test_features_join_words():
    words = importance.words_of("A b C")
    assert list(importance.features(words, 3)) == [zlib.crc32(run) for run in (b"a", b"b", b"c", b"a b", b"b c", b"a b c")]


def test_resampling_of_odd_rows(spark):
    long_text = "one two three " * 10
    rows = [(None, long_text), (None, long_text), (3, long_text), (3, long_text), (4, None)]
    docs = spark.createDataFrame([(i, text, "en", "s", "x", 1) for i, text in rows], DOCUMENTS)
    found = importance.resample(docs, docs.where("false").select("text"), percent=100).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4] and [r.doc_id for r in found if not r.rank] == [4]
    assert importance.resample(docs.where("false"), docs.select("text")).count() == 0
