"""Corpus operators against brute force, on small rows made up for these tests."""

import base64
import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from donorscope.llm import byte_bpe, languages, license_templates, licenses, line_chunks, mixing, near_duplicates, quality_model, quality_rules, repeated_passages, vector_search
from donorscope.llm.jobs import RANK_FILE

SCHEMA = "doc_id long, text string, source string, size int, words string"


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["river", "stone", "The", "of", "and", "blue", "ferry", "é", "night", "to", "lamp"]) + rng.choice(["", "", ".", "s"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [_sentence(rng, rng.randint(12, 120)) for _ in range(25)]
    rows = list(base)
    rows += [base[0], base[0], base[1] + " tail", base[2].replace("river", "lake", 1), "intro line\n" + base[3] + "\n" + base[4], base[3] + "\n" + base[4] + "\nend"]
    rows += [None, "", " \t\n", "one", "ONE", "a b", "\x1c odd\x00bytes 你好 😀\r\n\r\n  x", "a" * 350, "long " * 3000, "it's 12,345    we'll"]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns have names that operators use for results of their own.
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_measures_equal_plain_counts(docs, texts):
    for row in quality_rules.quality_verdicts(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = text.encode().split()
        places = {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k:k + 5]), []).append(k)
        repeated = {i for found in places.values() if len(found) > 1 for k in found for i in range(k, k + 5)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_rows_delivered_twice_stay_once(spark):
    rng = random.Random(6)
    one, two, three = (_sentence(rng, 60) for _ in range(3))
    rows = [(5, one), (5, one), (5, two), (None, three), (None, three), (None, two + " end"), (7, ""), (7, ""), (8, None), (None, None)]
    out = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out), key=str) == sorted([(5, one), (5, two), (None, three), (7, ""), (8, None), (None, None)], key=str)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for row in near_duplicates.duplicate_groups(docs).collect():
        i = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[i]), group[i], group[i] == i)


@pytest.mark.parametrize("bucket_bytes", [repeated_passages.BUCKET_BYTES, 400])
def test_repeated_passages_equal_a_scan_of_all_windows(docs, texts, bucket_bytes):
    found = {r["doc_id"]: r for r in repeated_passages.drop_repeated_passages(docs, bucket_bytes=bucket_bytes).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        assert bytes(found[i]["kept"]) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert found[i]["n_removed"] == gone.sum()


def test_token_ids_equal_a_whole_text_encoder_and_decode_back(docs, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    for row in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["tokens"], "<u4").tolist() == encoder.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_mix_meets_targets_within_limits(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "c", None])) for i in range(3000)]
    copies, targets = mixing.mix_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5.0, 2.0, 1.0))
    taken = {r["source"]: r["n"] for r in copies.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n")).collect()}
    wanted = {r["source"]: r["target"] for r in targets.collect()}
    assert sum(wanted.values()) == pytest.approx(sum(len(r[1]) // 2 for r in rows))
    assert all(abs(taken[s] - wanted[s]) <= 60 for s in wanted)
    assert copies.agg(F.max("copies")).first()[0] <= 3


def test_mixing_keeps_columns_and_takes_odd_rows(docs):
    assert mixing.mix_documents(docs, (5.0, 2.0, 1.0)).columns == docs.columns


def test_line_chunks_cut_shared_lines_only(spark):
    shared = "\n".join(f"shared line number {i} with several words in it" for i in range(12))
    rows = [(1, shared), (2, "own start\n" + shared + "\nown end"), (3, "a text of its own\nwith two lines"), (4, None), (5, "")]
    out = {r["doc_id"]: r for r in line_chunks.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i]["text"] for i in (1, 3, 4, 5)] == [rows[0][1], rows[2][1], None, ""]
    assert out[2]["n_removed_lines"] == 12
    assert out[2]["text"] == "own start\nown end"


def test_shared_passages_of_any_length_go_whole(spark):
    rng = random.Random(8)
    line = lambda: " ".join(str(rng.randrange(10**6)) for _ in range(rng.choice([3, 5, 12])))
    rows, left = [], {}
    for i in range(0, 200, 2):
        shared = [line() for _ in range(4 if i % 8 == 0 else 2 + i % 8 // 2)] + ["seven more words end this shared passage"]
        own = [[line() for _ in range(3)] for _ in range(3)]
        rows += [(i, "\n".join([*own[0], *shared, *own[1]])), (i + 1, "\n".join([*own[2][:2], *shared, own[2][2]]))]
        left |= {i: rows[-2][1], i + 1: "\n".join(own[2])}
    rows += [(200, rows[0][1]), (0, rows[0][1]), (None, rows[1][1]), (201, "\n".join(["the same line of seven words again"] * 3)),
             (202, "\n".join(["", rows[0][1].split("\n")[0], ""]))]
    out = [(r["doc_id"], r["text"]) for r in line_chunks.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    expected = [*left.items(), (200, ""), (0, ""), (None, ""), *rows[-2:]]
    assert sorted(out, key=str) == sorted(expected, key=str)


def test_blank_lines_cost_no_more_than_their_bytes(spark):
    passage = "five words in this line\n\nand five more in this"
    rows = [(1, passage), (2, "\n" * 1_000_000 + passage + "\n \n"), (3, "own line\n\n" + passage + "\n\nown end"), (4, "\n" * 1_000_000)]
    data = np.frombuffer("".join(text for _, text in rows).encode(), np.uint8)
    starts = np.cumsum([0, *(len(text) for _, text in rows)])
    text, begins, ends = line_chunks.shortest_runs(data, starts, 10)
    assert set(text.tolist()) == {0, 1, 2}
    assert (ends - begins).sum() < 1000
    out = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: passage, 2: "", 3: "own line\n\n\nown end", 4: rows[3][1]}


def test_copied_documents_leave_no_row(spark):
    rng = random.Random(9)
    texts = ["\n".join(_sentence(rng, rng.randint(1, 14)) for _ in range(rng.randint(4, 9))) for _ in range(30)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts + texts)], "doc_id long, text string")
    left = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(30))


def test_license_notices_and_clean_text(spark):
    rows = [(1, "Some text.\nreleased under the MIT license\nmore"), (2, "Nothing here about a licence."), (3, None)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["license"]) for r in found] == [(1, "MIT")]


def test_licence_versions_and_wrapped_notices(spark):
    grant = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    code = "\n".join(f"value_{i} = compute(value_{i - 1}, {i})" for i in range(1, 21))
    bsd = license_templates.TEMPLATES["BSD-3-Clause text"]
    cases = [(grant.format("", 2), "GPL-2.0 header"), (grant.format("Affero ", 3), "AGPL-3.0 header"), (grant.format("Lesser ", "2.1"), "LGPL-2.1 header"),
             ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0 notice"), (bsd, "BSD-3-Clause text"),
             (textwrap.fill(grant.format("", 3), 70) + "\n" + code, "GPL-3.0 header"),
             ("The parser is small and quick. Released under the MIT License. It has no dependencies and runs anywhere.", "MIT"),
             (license_templates.TEMPLATES["GPL-2.0 text"], "GPL-2.0 text"), (grant.format("", 9), None)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["license"]) for r in licenses.license_notices(docs).collect())
    assert found == [(i, name) for i, (_, name) in enumerate(cases) if name]


def test_nearest_vectors_find_most_true_neighbours(spark):
    points = np.random.default_rng(2).normal(size=(1500, 24))
    points[7] = points[11] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1500, None), (1501, [0.0] * 24), (1502, [float("nan")] * 24), (1503, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id < 40")).toPandas()
    hits = 0
    for query, rest in found.groupby("query_id"):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(far)), far)) if i != query][:10]
        hits += len(set(order) & set(rest["vec_id"]))
        assert np.allclose(rest["score"], far[rest["vec_id"]])
    assert hits >= 0.9 * 400


def test_queries_dealt_in_blocks_find_the_same(spark, monkeypatch):
    points = np.random.default_rng(4).normal(size=(300, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = lambda: sorted(map(tuple, vector_search.nearest_vectors(vectors, vectors.where("vec_id < 40")).collect()))
    together = found()
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    assert found() == together and len(together) == 400


def test_short_text_follows_its_site(spark):
    rows = [("the river and the stone are blue tonight", "en")] * 30 + [("der fluss und der stein sind heute blau", "de")] * 30
    names, table = languages.fit_text_model(spark.createDataFrame(rows, "text string, language string"))
    records = [(i, text, label, label, f"host.{label}") for i, (text, label) in enumerate(rows)] + [(90, "x", None, None, "host.de"), (91, None, None, None, None)]
    out = languages.identify_languages(spark.createDataFrame(records, "id long, text string, declared string, suffix string, host string"), names, table)
    found = {r["id"]: r["language"] for r in out.collect()}
    assert all(found[i] == label for i, (_, label) in enumerate(rows)) and found[90] == "de" and 91 in found


def test_rare_languages_are_found_among_many(spark):
    # Made-up languages, each with letters of its own; the later ones have few texts.
    rng = random.Random(5)
    word = lambda i: "".join(chr(0x4E00 + 20 * i + rng.randrange(20)) for _ in range(4))
    rows = [(" ".join(word(i) for _ in range(20)), f"x{i:02}") for i in range(70) for _ in range(12 if i < 55 else 3)]
    names, table = languages.fit_text_model(spark.createDataFrame(rows, "text string, language string"), rows_per_language=6)
    assert len(names) == 70
    records = spark.createDataFrame([(i, text, None, None, None) for i, (text, _) in enumerate(rows)], "id long, text string, declared string, suffix string, host string")
    found = {r["id"]: r["language"] for r in languages.identify_languages(records, names, table).collect()}
    assert all(found[i] == label for i, (_, label) in enumerate(rows))


def test_quality_model_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = [(i, _sentence(rng, 40) + (" ### $$$ !!" * 9 if i % 3 == 0 else ""), "site", None, i % 3 != 0) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, site string, section string, good boolean")
    model, rate = quality_model.fit_document_model(frame.where("doc_id < 300"))
    held = quality_model.classify(frame.where("doc_id >= 300"), model, rate).join(frame.select("doc_id", "good"), "doc_id")
    assert held.where("kept = good").count() >= 95


def test_empty_tables(spark, docs):
    empty = docs.where("doc_id < 0")
    assert quality_rules.quality_verdicts(empty).isEmpty()
    assert near_duplicates.duplicate_groups(empty).isEmpty()
    assert repeated_passages.drop_repeated_passages(empty).isEmpty()
    assert line_chunks.drop_repeated_lines(empty).isEmpty()
    assert mixing.mix_documents(empty, (1.0,)).isEmpty()
    assert licenses.license_notices(empty).isEmpty()


def test_whole_licences_in_front_of_code_and_pieces_without_words(spark):
    code = "\n".join(f"value_{i} = compute(value_{i - 1}, {i})" for i in range(1, 601))
    whole = {name: text for name, text in license_templates.TEMPLATES.items() if name.endswith(" text")}
    rows = [(i, text + "\n" + code) for i, text in enumerate(whole.values())]
    rows += [(100, "\nReleased under the MIT License."), (101, "-----\nReleased under the MIT License.\n-----\n\n"), (102, "\n\n---"), (103, code)]
    rows += [(104, "Released under the MIT License.\nsome other words\n" * 3000)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = {i: {r["license"] for r in found if r["doc_id"] == i} for i, _ in rows}
    assert all(name in names[i] for i, name in enumerate(whole))
    assert names[100] == names[101] == names[104] == {"MIT"} and not names[102] and not names[103]


def test_clean_texts_of_other_languages_stay_in_the_pipeline(spark):
    # Words in random order, made up for this test.
    words = {"ru": "река течёт мимо старого города и несёт лодки к морю где рыбаки ждут вечера".split(),
             "it": "il fiume scorre lento accanto alla vecchia torre mentre le barche tornano verso porto".split(),
             "zh": ["".join(random.Random(k).sample("河水慢流过古老的城市桥渔民在港口等待傍晚到来船只", 18)) for k in range(20)],
             "fi": "joki virtaa hitaasti vanhan kaupungin ohi ja veneet palaavat illalla kohti satamaa".split()}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(own) for _ in range(70)), lang, "s", 0) for i, (lang, own) in enumerate(words.items())]
    rows.append((9, rows[3][1], "en", "s", 0))
    kept = corpus_pipeline.keep_good_documents(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 3}


def test_small_sites_are_drawn_towards_the_whole(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(["fine", "river", "stone"] if i % 3 else ["spam", "buy", "stone"]) for _ in range(30)), f"site{i // 2}", None) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, section string")
    model, rate = quality_model.fit_document_model(docs.withColumn("good", F.col("doc_id") % 3 != 0))
    out = {r["doc_id"]: r for r in quality_model.classify(docs, model, rate).collect()}
    whole = sum(r["text_quality"] for r in out.values()) / len(out)
    for i, r in out.items():
        # The other document of the site alone would say nearly 0 or 1.
        alone = out[i ^ 1]["text_quality"]
        assert abs(r["place_quality"] - whole) < 0.6 * abs(alone - whole)


def test_models_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text", "a", "b")], "doc_id long, text string, site string, section string")
    model, rate = quality_model.fit_document_model(docs.withColumn("good", F.lit(None).cast("boolean")))
    assert [r["text_quality"] for r in quality_model.classify(docs, model, rate).collect()] == [0.5]
    assert quality_model.classify(docs.limit(0), model, rate).collect() == []
    known, table = languages.fit_text_model(docs.select("text", F.lit(None).cast("string").alias("language")))
    records = docs.select(F.col("doc_id").alias("id"), "text", *[F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host")])
    assert [tuple(r) for r in languages.identify_languages(records, known, table).collect()] == [(1, None, None, None)]
