"""Corpus operators against plain versions, exact round trips and held-out labels.

All texts, pages and labels here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from etlforge.llm import (corpus, html_text, licenses, mixing, pieces, quality_model, quality_rules, simhash, toxicity,
                          url_rules)

ODD_TEXTS = [None, "", " ", "\n\n", "a", "word " * 3000, "one two three four", "one two three four", "x" * 50_000, "é漢🎉 ▁ \t\n end"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 4 == 0 else "s", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[3]], "doc_id long, text string, source string, rating int")


def prose(rng, words=60, extra=()):
    stock = "the river runs past old stone houses and of quiet fields where people in town walk to market every morning".split()
    found = [rng.choice(stock) for _ in range(words)]
    for word in extra:
        found[rng.randrange(len(found))] = word
    return " ".join(found)


def test_fingerprint_by_bits():
    import xxhash
    text = "One two THREE four five six"
    words = text.lower().split()
    codes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(c >> b & 1 for c in codes) * 2 > len(codes))
    assert simhash.simhash64(text) == want
    assert simhash.simhash64("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.simhash64(None) == simhash.simhash64(" \n") == 0


@pytest.mark.parametrize("chunk", [1 << 20, 5])
def test_linked_fingerprints_equal_brute_force(spark, chunk):
    rng = np.random.default_rng(3)
    prints = []
    for center in rng.integers(0, 2**63, 12):
        for _ in range(25):
            prints.append(int(center) ^ sum(1 << int(b) for b in set(rng.integers(0, 63, rng.integers(0, 6)))))
    prints = np.unique(np.array(prints, np.int64))
    near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= 4
    label = simhash.smallest_reachable(len(prints), *np.where(near))
    found = simhash.connected(simhash.linked_fingerprints(spark.createDataFrame([(int(p),) for p in prints], "print long"), chunk=chunk))
    root = dict(map(tuple, found.collect()))
    assert [root.get(int(p), int(p)) for p in prints] == [int(prints[i]) for i in label]


def test_near_duplicates_of_odd_rows(spark, odd):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd).collect()}
    assert [found[i] for i in (0, 1, 2, 3)] == [0, 0, 0, 0] and found[7] == found[6] == 6
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*found.values()})
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_pieces_round_trip_and_repeat(spark, odd):
    path = pieces.model_path()
    first = {r.doc_id: r for r in pieces.encode_documents(odd, path).collect()}
    again = {r.doc_id: r for r in pieces.encode_documents(odd.repartition(5), path).collect()}
    assert first == again
    assert all(first[i].lossless for i, t in enumerate(ODD_TEXTS) if t is not None) and first[0].pieces is None
    vocabulary = pieces.Vocabulary.load(path)
    back = pieces.encode_documents(odd, path).select("doc_id", pieces.decode(F.col("pieces"), vocabulary).alias("t"))
    assert {r.doc_id: r.t for r in back.collect()} == dict(enumerate(ODD_TEXTS))


def test_pieces_follow_path_weights():
    vocabulary = pieces.Vocabulary.load(pieces.model_path())
    ids = {s.decode(): i for i, s in enumerate(vocabulary.surfaces) if s and i not in set(vocabulary.byte_ids.tolist())}

    def paths(text):
        if not text:
            yield (), 1.0
        for n in range(1, len(text) + 1):
            if text[:n] in ids:
                for rest, weight in paths(text[n:]):
                    yield (ids[text[:n]], *rest), weight * np.exp(vocabulary.weights[ids[text[:n]]])

    weights = dict(paths(" them"))
    n = 20_000
    drawn = [tuple(map(int, p)) for p in pieces.segment(["them"] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919), vocabulary)]
    for path, weight in weights.items():
        assert abs(drawn.count(path) / n - weight / sum(weights.values())) < 0.01


def test_licenses(spark, odd):
    texts = ["Released UNDER the MIT-License. Under the MIT license", "(Apache License, Version 2.0)", "CC BY-NC", "under the mit",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of the software and associated documentation files"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [r.licenses for r in licenses.scan(docs).orderBy("doc_id").collect()]
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (2, 1, 5, "mit"), (1, 0, 0, "apache-2"), (1, 0, 0, "cc-by-nc"), (0, None, None, ""), (0, None, None, "")]
    assert rows[4].labels == "mit" and 0.8 <= rows[4].score < 1
    assert licenses.scan(odd).where("licenses.labels <> ''").count() == 0 and licenses.scan(odd.limit(0)).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href="/x">Menu, menu</a></li></ul></nav><div class="cookie-notice"><p>We use cookies, many, many.</p></div>
    <article><h1>Head &amp; line</h1><p>First  paragraph,\n with <b>bold</b> text, long enough.<p>Second&nbsp;one<br>after break</p>
    <div class="ad">Buy, buy, buy</div></article><div id="comments"><p>Nice post, really, truly, so good, yes.</p></div>
    <footer>&copy; Site</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line\nFirst paragraph, with bold text, long enough.\nSecond one after break"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""
    plain = "<div><div><p>A long enough paragraph, with commas, here.</p><p>And another, also here.</p></div><div><a href=x>More</a></div></div>"
    assert html_text.main_text(plain) == "A long enough paragraph, with commas, here.\nAnd another, also here."


def test_main_text_keeps_all_siblings_that_are_not_links():
    long = "A long paragraph, with commas, and many words, to score well. " * 9
    page = f"""<body><div class=text><p>{long}</p><p>{long}</p></div><h3>More</h3><div class=text><p>Short end.</p></div>
    <ul><li>One</li><li>Two</li></ul>Loose <b>text</b> with <a href=x>link</a> inside<table><tr><td>Cell</td></tr></table>
    <blockquote>Quote</blockquote><pre>code</pre><ul><li><a href=y>Elsewhere</a></li></ul><div class=sidebar>Aside</div></body>"""
    assert html_text.main_text(page).split("\n")[2:] == ["More", "Short end.", "One", "Two", "Loose text with link inside", "Cell", "Quote", "code"]


def test_quality_rules_equal_plain_counts(spark, odd):
    rng = random.Random(5)
    texts = ODD_TEXTS + [" ".join(rng.choice("ab# cd") for _ in range(rng.randrange(80))) + "\na b\n\na b\n" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.apply_rules(docs).collect():
        text, got = row.text or "", row.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 500 else set(windows)
        covered = {i + n for i, w in enumerate(windows) if w in often for n in range(5)} if len(set(windows)) < len(windows) else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got.n_words, got.word_chars, got.n_repeat_words, got.n_dup_lines, got.n_symbols) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert not (got.base_failed and got.kept)


def test_url_rules(spark):
    urls = ["http://a.NET/x", "https://www.example.net/en/1?q", "http://example.net/de/", "http://example.com/de/x#y", "http://b.org/fr/x",
            "http://badnet/", "http://a.net", None, "no scheme", "http://a.NET/x"]
    table = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = url_rules.judge(table, url_rules.rule_table(spark)).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["net/", "example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, "net/"]
    assert [r.verdict for r in found][:6] == ["block", "allow", "block", "block", "allow", "allow"]
    assert found[0].host == "a.net" and found[7].host == found[7].path == ""


def test_mixture_stays_within_a_block_of_its_weights(spark, odd):
    rows = [(i, "abc"[i % 7 % 3]) for i in range(3000)]
    weights = {"a": 5.0, "b": 3.0, "c": 2.0}
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mix = mixing.schedule(docs, weights).select("source", "mix.*").collect()
    assert len({r.position for r in mix}) == len(rows) and all(r.release <= r.slot < r.deadline for r in mix)
    horizon = min(max(r.slot for r in mix if r.source == s) for s in weights)
    for slot in range(0, horizon, 7):
        for source, weight in weights.items():
            served = len({r.slot for r in mix if r.source == source and r.slot <= slot})
            assert abs(served - weight / 10 * (slot + 1)) < 1
    few = mixing.schedule(docs, weights, most_blocks=50).select("source", "doc_id", "mix.*").collect()
    assert len({r.position for r in few}) == len(rows) and len({r.slot for r in few}) <= 50 and all(r.release <= r.slot < r.deadline for r in few)
    ordered = mixing.in_mixed_order(odd)
    assert ordered.columns == odd.columns and ordered.count() == odd.count() and mixing.in_mixed_order(odd.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [{"a": 1.0, "b": 1.0, "c": 1.0}, {"a": 0.6999, "b": 0.3, "c": 0.0001}, {"a": 7**0.7, "b": 90**0.7, None: 1.0}])
def test_mixture_keeps_its_bound_over_many_blocks(weights):
    total, shares = 60_000, {s: w / sum(weights.values()) for s, w in weights.items()}
    plan = mixing.schedule_blocks(weights, {s: int(total * share) for s, share in shares.items()})
    name, slot = np.array(plan["name"].to_pylist(), object), plan["slot"].to_numpy()
    assert len(set(slot.tolist())) == len(slot) and (plan["release"].to_numpy() <= slot).all() and (slot < plan["deadline"].to_numpy()).all()
    upto = np.arange(1, total - 20_000)
    for source, share in shares.items():
        served = np.searchsorted(np.sort(slot[name == source]), upto)
        assert np.abs(served - share * upto).max() < 1


def test_tokenized_documents_keep_the_order_of_the_mixture(spark, odd, scratch):
    import corpus_pipeline
    docs = spark.createDataFrame([(i, "word " * (i % 50), "abc"[i % 7 % 3]) for i in range(2000)], "doc_id long, text string, source string")
    want = [r.doc_id for r in mixing.schedule(docs).orderBy("mix.position").collect()]
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert [r.doc_id for r in mixed.collect()] == want
    # Files of unequal size, which are read in another order.
    for part, keep in enumerate(["doc_id < 50", "doc_id between 50 and 1500", "doc_id > 1500"]):
        mixed.where(keep).coalesce(1).write.parquet(f"{scratch}/mixed/part={part}")
    done = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{scratch}/mixed"), "")
    done.write.parquet(f"{scratch}/done")
    assert [r.doc_id for r in spark.read.parquet(f"{scratch}/done").orderBy("position").collect()] == want
    places = [r.position for r in mixing.with_position(odd).collect()]
    assert None not in places and len(set(places)) == odd.count()


def test_grades_of_any_number_and_bounded_samples(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, extra=["dreadful"] * (10 - i % 9)), i % 9 / 2) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, stars double")
    sample = corpus.labelled_sample(docs, docs, F.col("stars"), 50, most=45).groupBy("label").count().collect()
    assert len(sample) == 9 and {r["count"] for r in sample} == {5}
    model = quality_model.train(docs, docs, "stars", most=450)
    assert model.grades == tuple(n / 2 for n in range(9))
    rated = quality_model.grade(docs, model).select("stars", "rating.expected_grade").collect()
    assert np.corrcoef([r.stars for r in rated], [r.expected_grade for r in rated])[0, 1] > 0.8
    assert quality_model.train(docs.limit(0), docs, "stars") is None


def test_clashing_names_and_empty_tables(spark, odd):
    clash = odd.withColumns({n: F.lit("mine") for n in ("gone_id", "component_id", "fingerprint", "label", "id", "mix", "position", "licenses")})
    assert simhash.keep_one_per_group(clash).columns == clash.columns
    assert "label" in quality_model.select_good(clash, None).columns and mixing.in_mixed_order(clash).columns == clash.columns
    assert licenses.scan(clash).count() == clash.count()
    none = odd.limit(0)
    assert quality_rules.apply_rules(none).count() == pieces.encode_documents(none).count() == quality_model.grade(none, None).count() == 0


def test_models_on_held_out_documents(spark, odd):
    rng = random.Random(1)
    insults, rows = ["fleebnit", "grotzel"], []
    for i in range(600):
        toxic, good = i % 3 == 0, i % 5 != 0
        text = prose(rng, extra=[rng.choice(insults)] if toxic else ())
        rows.append((i, text if good else re.sub(r"(\w+)", r"\1***", text), int(toxic), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality")
    seen = labels.where("doc_id < 400")
    guessed = toxicity.score(table, toxicity.train(docs, seen)).where("doc_id >= 400")
    assert guessed.where((F.col("toxicity") >= 0.5).cast("int") == F.col("toxic")).count() >= 195
    model = toxicity.train(docs, seen)
    altered = spark.createDataFrame([("he is a f.l.e.e.b.n.i.t",), ("what a grotxzel",), ("the old market",)], "text string")
    assert [r.toxicity >= 0.5 for r in toxicity.score(altered.coalesce(1), model).collect()] == [True, True, False]
    graded = quality_model.train(docs, seen)
    rated = quality_model.grade(table, graded).where("doc_id >= 400")
    assert rated.where((F.col("rating.tail_probability") >= 0.5).cast("int") == F.col("quality")).count() >= 195
    assert toxicity.drop_toxic(odd, model).columns == quality_model.select_good(odd, graded).columns == odd.columns
    assert toxicity.score(odd, model).where("toxicity is null").count() == 0
    assert toxicity.train(docs, seen.limit(0)) is None and quality_model.train(docs, seen.limit(0)) is None


def test_every_label_value_enters_the_sample(spark):
    table = spark.range(900).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), (F.col("id") % 300).alias("rating"))
    counts = corpus.labelled_sample(table, table, F.col("rating"), 2).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in counts} == dict.fromkeys(range(300), 2)


def test_ordinal_thresholds_are_ordered():
    rng = np.random.default_rng(0)
    grade = rng.integers(0, 4, 800)
    x = np.abs(np.column_stack([grade + rng.normal(0, 0.3, 800), rng.random((800, 6))])).astype(np.float32)
    model = quality_model.fit(x, grade)
    assert model.grades == (0, 1, 2, 3) and (np.diff(model.thresholds) > 0).all()
    score = x[:, :-1] @ model.weights + model.repeat_weight * x[:, -1]
    assert np.corrcoef(model.tails(score).sum(axis=1), grade)[0, 1] > 0.9


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() > 0.6 * docs.count()
    done = corpus_pipeline.run(spark, folder)
    assert done.where("not lossless").count() == 0 and done.count() > 0.5 * docs.count()
