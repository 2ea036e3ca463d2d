"""Collocations, personal data and fill-in-the-middle against plain Python, on rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorscope.llm import collocations, middle_filling, personal_data

SCHEMA = "doc_id long, text string, lang string, n int, key string, output string"


def _docs(spark, texts, langs=("en", "fr", None)):
    # The last columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, langs[i % len(langs)], 7, "k", "o") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _plain_collocations(rows, min_count, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * count[p[i:i + n]]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 5])
def test_collocations_equal_plain_counts(spark, top):
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "é", "ÉTÉ", "a\x1cb", "well-known", "x"]
    texts = [" ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    texts += [None, "", " \t", "new york city " * 40, "new york city " * 40, "one", "...", "same same " * 50]
    docs = _docs(spark, texts)
    got = collocations.collocations(docs, min_count=10, top=top).collect()
    assert sorted(map(tuple, got)) == _plain_collocations([(r.lang, r.text) for r in docs.collect()], 10, top)


def test_an_empty_corpus_has_no_collocations(spark):
    assert collocations.collocations(_docs(spark, ["a"]).limit(0)).collect() == []
    assert collocations.collocations(_docs(spark, [None, "", "a b"])).collect() == []


def test_full_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(2)
    i, j = (rng.integers(0, 3000, 120_000) ** 2 // 3000 for _ in range(2))
    got = {(a, b): n for a, b, n in zip(*(x.tolist() for x in collocations.count_pairs(i, j)))}
    assert got == Counter(zip(i.tolist(), j.tolist()))
    assert np.bincount(i // collocations.TILE * 100 + j // collocations.TILE).max() > collocations.DENSE


def _plain_spans(text):
    def digits(t):
        return [int(c) for c in t if c in "0123456789"]

    def luhn(t):
        return sum(d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(reversed(digits(t)))) % 10 == 0

    patterns = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
                (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: max(map(int, t.split("."))) <= 255),
                (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(t)),
                (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15)]
    return [(k, *m.span()) for k, (pattern, check) in enumerate(patterns) for m in re.finditer(pattern, text) if check(m[0])]


def test_known_forms_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["1", "2", "25", ".", ".", " ", "-", "+", "(", ")", "a", "@", "b.c", "4", "é", "%", "4111 1111 1111 1111", "+1 (555) 010-7788"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert personal_data.known_spans(text) == _plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 10**6, "a" * 10**6, "a." * 10**6 + "@", "@" * 10**6, "+1" * 10**6, "1." * 10**6):
        personal_data.known_spans(text)


def test_context_gives_unknown_forms_away(spark):
    # Invented numbers: a local number has no known form, but follows the same words as full ones.
    texts = [f"é {i} then call me at +1 555 010 {1000 + i} or not" for i in range(40)] + ["é you can call me at 555-7712, please"] * 2
    texts += ["the order at shop 555-8813 is late", None, "", "me at", "call me at noon"]
    got = {r.doc_id: r for r in personal_data.personal_data(_docs(spark, texts)).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].known] == _plain_spans(text or "")
        assert [text[s.start:s.end] for s in got[i].found] == (["555-7712"] if "555-7712" in (text or "") else [])


def test_words_that_precede_anything_give_nothing_away(spark):
    texts = [f"it is +1 555 010 {1000 + i}" for i in range(10)] + ["it is late"] * 5 + ["it is 555-7712"]
    assert all(r.found == [] for r in personal_data.personal_data(_docs(spark, texts)).collect())
    assert personal_data.personal_data(_docs(spark, texts).limit(0)).collect() == []


def test_rearranged_texts_equal_plain_slices(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "é", "你", "😀", " ", "\n", "\x00", "<", "S>"]) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "x", "has <M> inside", "é" * 300_000, "<", "ends with <S"]
    docs = _docs(spark, texts)
    rows = middle_filling.fill_in_middle(docs).withColumn("back", middle_filling.restore_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text, digest = texts[r.doc_id] or "", hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            want = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            want = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (r.n, r.back) == (len(text), text)
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == want


def test_rows_without_an_id_are_rearranged_too(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, "some text")], "doc_id long, text string")
    first, second = middle_filling.fill_in_middle(docs).collect()
    assert first == second and first.n == 9
    assert middle_filling.fill_in_middle(docs.limit(0)).collect() == []
