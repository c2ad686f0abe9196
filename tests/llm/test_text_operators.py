"""Text corpus operators on small made-up rows, against brute force, round trips and held-out rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wikilake.llm import chat, decontaminate, language, mixing, pages, quality, search, simhash, toxicity
from wikilake.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, taken string, h string"


def sentences(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Made-up words, different for each seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def table(spark, texts, **columns):
    """Documents numbered from 0; extra columns have names that operators use themselves."""
    rows = [
        (i, t, columns.get("lang", ["aa"] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], None, "x", "y", "z")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n", "!", "word", "é", "x" * 50_000, "a b " * 30_000, "same text", "same text"]


# language


def test_language_on_held_out_text(spark):
    words = [sentences(n, 60).split() for n in range(2)]  # the vocabularies of two made-up languages
    texts = [" ".join(random.Random(i).choices(words[i % 2], k=40)) for i in range(60)]
    docs = table(spark, texts, lang=["odd" if i % 2 else "even" for i in range(60)])
    model = language.fit_dictionaries(docs.where("doc_id < 40"))
    found = language.identify_language(docs.where("doc_id >= 40"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and r["accepted"] and 0 < r["score"] <= 1 for r in found)


def test_text_of_an_unknown_language_is_rejected(spark):
    """Made-up languages with words and letters of their own; one is left out of the learning."""
    letters = ["abcdefg", "efghijk", "ijklmno", "cdfgijklm"]
    words = [sentences(n, 300, letters[n]).split() for n in range(4)]
    texts = [" ".join(random.Random(i).choices(words[i % 4], k=150)) for i in range(160)]
    docs = table(spark, texts, lang=[f"l{i % 4}" for i in range(160)])
    model = language.fit_dictionaries(docs.where("doc_id < 80 and lang != 'l3'"))
    found = language.identify_language(docs.where("doc_id >= 80"), model).collect()
    known, unknown = ([r["accepted"] for r in found if (r["lang"] == "l3") == left_out] for left_out in (False, True))
    assert sum(known) >= 0.98 * len(known) and sum(unknown) <= 0.1 * len(unknown)


def test_language_of_odd_rows(spark):
    model = language.fit_dictionaries(table(spark, ["some words here", "andere worte hier"], lang=["en", "de"]))
    found = {r["doc_id"]: r for r in language.identify_language(table(spark, ODD), model).collect()}
    assert len(found) == len(ODD)
    assert [found[i]["lang_pred"] for i in range(4)] == ["und"] * 4
    assert not any(found[i]["accepted"] for i in range(4))
    assert found[4]["lang_pred"] in ("en", "de")
    empty = language.fit_dictionaries(table(spark, ["text"], lang=[None]))
    assert empty == {} and language.identify_language(table(spark, ["text"]), empty).first()["lang_pred"] == "und"


# pages

PAGE = (
    "<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie notice'>We use cookies</div>"
    "<article><h1>Head &amp; line</h1><p>First  <b>bo</b>ld<p>Second<br>line<!-- no --></article>"
    "<form>Mail <input></form><script>var a='<p>x</p>'</script><footer>&copy; us</footer></body></html>"
)


def test_page_text_keeps_the_article_only(spark):
    states = pages.states_from_markup(PAGE)
    model = pages.fit_content_model([(PAGE, states)] * 30)
    assert model.main_text(PAGE) == "Head & line First bold Second line"
    inner = PAGE.replace("</article>", "<div class=comments><p>Reader says</p></div></article>")
    assert model.main_text(inner) == "Head & line First bold Second line"
    around = PAGE.replace("<nav>", "<form><nav>").replace("</article>", "</article></form>", 1)
    assert model.main_text(around) == "Head & line First bold Second line"


@pytest.mark.parametrize("icon", ["<svg class='i' />", "<svg/>", "<svg-icon></svg-icon>", "<svg><path d='M0'/></svg>"])
def test_icons_do_not_cut_the_page(icon):
    model = pages.fit_content_model([(PAGE, pages.states_from_markup(PAGE))] * 30)
    assert model.main_text(PAGE.replace("<p>First", f"{icon}<p>First")) == "Head & line First bold Second line"


@pytest.mark.parametrize("start", ["<article class='post category-social'>", "<main class='no-sidebar'>"])
def test_one_class_does_not_exclude_an_article(start):
    model = pages.fit_content_model([(PAGE, pages.states_from_markup(PAGE))] * 30)
    page = PAGE.replace("<body>", "<body class='has-sidebar'>").replace("<article>", start)
    assert model.main_text(page.replace("</article>", f"</{start[1:].split()[0]}>")) == "Head & line First bold Second line"


def test_page_messages_give_exact_marginals():
    model = pages.ContentModel({"good": 1.0, "bad": -2.0, "never": -9.0}, {False: (0.1, 0.8), True: (0.3, 0.9)})
    nodes = [pages.Node(-1, "", ()), pages.Node(0, "div", ("good",)), pages.Node(1, "text", ("bad",), "t"), pages.Node(0, "p", ("good",))]
    total, content = 0.0, np.zeros(4)
    for code in range(16):
        state = [code >> i & 1 for i in range(4)]
        p = 0.01 if state[0] else 1.0
        for i, node in enumerate(nodes[1:], 1):
            yes = model.child[node.text is not None][state[node.parent]]
            p *= (yes if state[i] else 1 - yes) * np.exp(sum(model.weights[f] for f in node.features) * state[i])
        total += p
        content += p * np.array(state)
    assert model.marginals(nodes) == pytest.approx(content / total)


@pytest.mark.parametrize("html", [None, "", "plain", "<", "<p", "<a href='x", "</p></p>", "<!--", "<script>x", "<div>" * 3000, "<p \"'>x"])
def test_broken_pages_do_not_fail(html):
    assert isinstance(pages.fit_content_model([]).main_text(html), str)


# quality


def test_quality_draws_target_like_text_and_exactly_k(spark):
    texts = [sentences(i, 60, "abcd" if i % 2 else "wxyz") for i in range(80)]
    docs = table(spark, texts).withColumn("is_target", F.col("doc_id") % 4 == 1)
    found = quality.resample(docs, quality.fit_importance(docs), share=0.5).collect()
    assert sum(r["selected"] for r in found) == 40
    assert sum(r["selected"] and r["doc_id"] % 2 for r in found) >= 38
    odd = quality.resample(table(spark, ODD), quality.fit_importance(docs))
    assert odd.count() == len(ODD)
    assert quality.resample(docs.limit(0), np.zeros(quality.BUCKETS)).count() == 0


def test_kth_largest_with_ties(spark):
    values = [1.5, 2.0, 2.0, 2.0, -7.0, 1e9, 2.0000000001]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert [quality.kth_largest(rows, "v", k) for k in range(1, 8)] == sorted(values, reverse=True)


# decontamination


def overlap(text, items, window=10):
    """Hit positions and item names by trying every window."""
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in (text, *items.values())]
    hit, names = set(), set()
    for name, item in zip(items, words[1:]):
        size = min(len(item), window)
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words[0]) - size + 1):
                if words[0][j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(name)
    return len(words[0]), sorted(hit), sorted(names)


@pytest.mark.parametrize("shortest", [1, 2, 4, 12])
@pytest.mark.parametrize("block_chars", [4_000_000, 60])
def test_benchmark_text_against_all_windows(spark, monkeypatch, shortest, block_chars):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block_chars)
    draw = random.Random(shortest)
    few = lambda n: " ".join(draw.choice(["a", "B", "é", "7"]) for _ in range(n))
    items = {str(i): few(n) for i, n in enumerate((shortest, 14, 25, shortest + 3))} | {"9": "", "10": "..."}
    texts = [few(n) for n in (0, 1, 9, 60, 200)] + [items["1"].upper() + "! " + items["2"], None]
    benchmark = spark.createDataFrame([*items.items(), ("11", None)], "item_id string, text string")
    docs = table(spark, texts)
    apart, together = (decontaminate.find_benchmark_text(d, benchmark).collect() for d in (docs, docs.coalesce(1)))
    for row in apart + together:
        hits = row["hits"]
        positions = [i for s in hits["spans"] for i in range(s["start"], s["end"])]
        assert (hits["words"], positions, hits["items"]) == overlap(row["text"], items)


def test_benchmark_text_is_cut_and_clean_text_stays(spark):
    item, clean = sentences(1, 20), sentences(2, 60)
    texts = [clean, f"Before, {clean} -- {item.upper()}. After!", item, *ODD]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: r["text"] for r in decontaminate.decontaminate(table(spark, texts), benchmark).collect()}
    assert found == {0: clean, 1: f"Before, {clean} -- . After!"} | {i + 3: t for i, t in enumerate(ODD)}


def test_every_stretch_of_benchmark_text_is_cut_and_no_column_lost(spark):
    item = sentences(1, 12)
    texts = [f"é {sentences(2, 40)} ({item}) ü, {sentences(3, 40)} {item}", f"{item}! {sentences(4, 40)}"]
    docs = table(spark, texts).withColumn("hits", F.lit("own"))
    found = decontaminate.decontaminate(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: t.replace(item, "") for i, t in enumerate(texts)}
    assert {r["hits"] for r in found} == {"own"}


def test_a_mix_keeps_columns_with_names_of_its_own(spark):
    docs = table(spark, [sentences(i, 50) for i in range(20)])
    docs = docs.withColumns({name: F.lit(name) for name in ("target", "source_size", "parts")})
    mixed = mixing.take_mix(docs)
    assert set(docs.columns) <= set(mixed.columns) and mixed.count() > 0
    assert {tuple(r) for r in mixed.select("target", "source_size", "parts").collect()} == {("target", "source_size", "parts")}


# toxicity


def test_severity_of_held_out_text(spark):
    insults = ["vilo", "grubmok", "zzarf"]  # made up for the test
    texts = [sentences(i, 50) + "".join(f" {w}" for w in insults[: i % 4]) for i in range(400)]
    docs = table(spark, texts).withColumn("grade", F.least(F.col("doc_id") % 4, F.lit(2)))
    model = toxicity.fit_severity(docs.where("doc_id < 300"))
    assert len(model.thresholds) == 2 and model.thresholds[0] <= model.thresholds[1]
    severity = toxicity.expected_severity(spark, model, F.col("text"))
    found = docs.where("doc_id >= 300").withColumn("s", severity).groupBy("grade").agg(F.min("s"), F.max("s")).orderBy("grade")
    ranges = [(r[1], r[2]) for r in found.collect()]
    assert ranges[0][1] < 0.5 < ranges[1][0] and ranges[1][1] < ranges[2][0]
    assert table(spark, ODD).where(severity.isNotNull()).count() == len(ODD)
    assert toxicity.fit_severity(docs.limit(0)).exceeds(np.zeros(1)).sum() < 1e-9


def test_grades_have_the_highest_likelihood():
    """No small change of weights or thresholds makes the labels, weighted by grade, likelier."""
    draw = np.random.default_rng(5)
    grades = np.repeat([0, 1, 2], [90, 60, 30])
    has = draw.random((180, 4)) < np.array([0.1, 0.4, 0.8])[grades][:, None]
    doc, feature = np.nonzero(has)
    model = toxicity.fit_grades(grades, doc, feature, rounds=3000)

    def loss(weights, thresholds):
        above = 1 / (1 + np.exp(thresholds - (has[:, model.features] @ weights)[:, None]))
        chance = [1 - above[:, 0], above[:, 0] - above[:, 1], above[:, 1]]
        return -np.mean([np.log(chance[g][grades == g]).mean() for g in range(3)]) + 0.002 * np.abs(weights).sum()

    best = loss(model.weights, model.thresholds)
    for size in (0.3, 0.03):
        for _ in range(100):
            assert best <= 1e-7 + loss(model.weights + draw.normal(0, size, 4), np.sort(model.thresholds + draw.normal(0, size, 2)))


def test_thresholds_without_features_are_the_shares_of_the_grades():
    none = np.empty(0, np.int64)
    assert np.allclose(toxicity.fit_grades(np.array([0, 0, 0, 1, 2, 2]), none, none).thresholds, [-np.log(2), np.log(2)], atol=1e-3)


def test_severe_documents_are_graded_by_the_other_half(spark):
    insults = ["vilo", "grubmok", "zzarf"]  # made up for the test
    texts = [sentences(i, 50) + (" " + " ".join(insults[: 1 + i % 3]) if i % 2 else "") for i in range(400)]
    docs = table(spark, texts + [None, ""]).withColumn("toxic", F.when(F.col("doc_id") < 400, F.col("doc_id") % 2))
    found = {(r["toxic"], r["grade"]) for r in toxicity.grade_by_certainty(docs).collect()}
    assert found <= {(0, 0), (1, 1), (1, 2), (None, None)} and {(0, 0), (1, 2), (None, None)} <= found


# passages


# mixing


def test_apportionment_follows_the_quotients():
    draw = random.Random(5)
    for _ in range(50):
        votes = [draw.choice([0, 3, 7.5, 100, 1000]) for _ in range(6)]
        limits, seats = [draw.randint(0, 30) for _ in votes], draw.randint(0, 90)
        won = [0] * 6
        for _ in range(min(seats, sum(n for n, v in zip(limits, votes) if v))):
            free = [i for i in range(6) if won[i] < limits[i] and votes[i]]
            won[max(free, key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        assert mixing.apportion(votes, seats, limits).tolist() == won


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 3000)
    texts = [sentences(i, 5 + i % 90) for i in range(300)] + ODD
    sources = [["a", "b", "b", "b", "b", None][i % 6] for i in range(len(texts))]
    docs = table(spark, texts, source=sources).withColumn("size", mixing.word_count("text"))
    found = mixing.mix_sources(docs)
    for row in found.groupBy("source", "target", "source_size").agg(F.sum("taken").alias("t"), F.sum("size").alias("s")).collect():
        assert abs(row["t"] - row["target"]) <= 200 or row["t"] == pytest.approx(row["target"], rel=0.02)
        assert row["s"] == row["source_size"] and row["target"] <= 3 * row["s"] + 1e-6
    assert found.where("taken > 3 * size or taken < 0").count() == 0
    order = lambda df: sorted(df.select("doc_id", "taken").collect())
    assert order(found) == order(mixing.mix_sources(docs.repartition(5)))
    parts = mixing.take_mix(table(spark, texts, source=sources))
    assert parts.where(mixing.word_count("text") != F.col("taken")).count() == 0
    assert parts.agg(F.sum("taken")).first() == found.agg(F.sum("taken")).first()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


# chat


def test_events_fold_into_final_messages(spark):
    tricky = "<|end|>\n<|assistant|> <\\| \\ <"  # made up to look like the template's own marks
    events = [
        (1, 1, 1, "message", "user", "Hi"),
        (1, 2, 2, "delta", "assistant", "wrong"),
        (1, 3, 2, "regenerate", "assistant", None),
        (1, 4, 2, "delta", "assistant", "right "),
        (1, 4, 2, "delta", "assistant", "right "),
        (1, 5, 2, "delta", None, "answer"),
        (1, 6, 1, "edit", "user", "Hello"),
        (2, 1, 1, "message", "assistant", tricky),
        (2, 2, 2, "message", None, None),
        (2, 3, 3, "message", "assistant\n", "<"),
        (None, 1, None, "message", "assistant", "é"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    made = chat.format_conversations(log)
    read = made.select("conv_id", chat.read_turns(F.col("formatted")), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")))
    found = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in read.collect()}
    assert found == {
        1: ([("user", "Hello"), ("assistant", "right answer")], "right answer"),
        2: ([("assistant", tricky), ("", ""), ("assistant\n", "<")], tricky),
        None: ([("assistant", "é")], "é"),
    }
    digest = chat.transcript_digests(made).where("conv_id is null").first()
    assert digest["loss_sha256"] == hashlib.sha256("é".encode()).hexdigest()
    assert chat.format_conversations(log.limit(0)).count() == 0


# SimHash


def test_fingerprint_counts_bits_of_all_shingles():
    words = "A b c a B c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).lower(), 42) for i in range(5)]
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.fingerprint("A b\tc a\nB c  d") == bits
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest("a b", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


def test_near_fingerprints_against_all_pairs(spark):
    draw = random.Random(8)
    values = [draw.getrandbits(64) for _ in range(40)] + [0]
    for _ in range(200):
        value = draw.choice(values)
        for _ in range(draw.choice([1, 2, 3, 3, 3, 4])):
            value ^= 1 << draw.randrange(64)
        values.append(value)
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    parent = {v: v for v in signed}
    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and parent[a] != parent[b]:
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    rows = spark.createDataFrame([(v,) for v in signed + signed[:5] + [None]], "fingerprint long")
    assert {r[0]: r[1] for r in simhash.near_fingerprints(rows).collect()} == parent


def test_one_of_each_group_stays(spark):
    base = sentences(1, 400)
    docs = table(spark, [base, base, base + " end", sentences(2, 50), *ODD])
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    kept = sorted(r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == [0, 3, 4, 7, 8, 9, 10, 11, 12]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r[0]: r[1] for r in found} == {i: 0 for i in range(51)} | {100: 100, 101: 100}


# search


@pytest.mark.parametrize("scale", [1, 2**20])
def test_products_against_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(search, "BUCKET_ROWS", 64)
    monkeypatch.setattr(search, "QUERY_ROWS", 7)
    draw = np.random.default_rng(1)
    vectors = draw.integers(-9, 10, (400, 6)) * draw.integers(1, 6, (400, 1)) * scale
    vectors[50:60] = vectors[50]
    vectors[3] = 0
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)], "vec_id long, vector array<long>")
    found = search.top_products(rows.where("vec_id % 10 = 0"), rows).orderBy("query_id", "rank").collect()
    expected = []
    for i in range(0, 400, 10):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:5]
        expected += [(i, n + 1, int(j), int(scores[j])) for n, j in enumerate(order)]
    assert [tuple(r) for r in found] == expected
    assert search.top_products(rows.limit(0), rows).count() == 0
    assert [r["rank"] for r in search.top_products(rows.where("vec_id = 1"), rows.where("vec_id < 3")).collect()] == [1, 2]


def test_products_for_an_id_asked_twice(spark):
    rows = spark.createDataFrame([(1, [3]), (2, [5]), (2, [5]), (4, [1])], "vec_id long, vector array<long>")
    found = search.top_products(rows.where("vec_id = 2"), rows).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(2, 1, 1, 15), (2, 2, 4, 5)]


def test_many_short_documents_are_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", 50)
    docs = table(spark, [""] * 500 + ["some words"] * 500).withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix_sources(docs)
    assert (mixed.count(), mixed.where("taken > 3 * size").count()) == (1000, 0)
    assert abs(mixed.agg(F.sum("taken")).first()[0] - 1000) <= 16 * 21  # a block for each shard


def test_weights_are_the_ratio_of_the_two_models(spark):
    """Summed over all words and word pairs, counted plainly."""
    texts = [sentences(i % 7, 1 + i % 30) for i in range(60)]
    docs = table(spark, texts).withColumn("is_target", F.col("doc_id") % 3 == 0)
    weights = quality.fit_importance(docs)
    units = lambda t: [(w,) for w in t.split()] + list(zip(t.split(), t.split()[1:]))
    counts = [{}, {}]
    for i, text in enumerate(texts):
        for unit in units(text):
            for side in (0, 1) if i % 3 == 0 else (0,):
                counts[side][unit] = counts[side].get(unit, 0) + 1
    totals = [sum(c.values()) + quality.BUCKETS for c in counts]
    ratio = lambda u: np.log((counts[1].get(u, 0) + 1) / totals[1]) - np.log((counts[0][u] + 1) / totals[0])
    found = docs.select("doc_id", quality.importance(spark, weights, F.col("text")).alias("w")).collect()
    errors = [abs(r["w"] - sum(map(ratio, units(texts[r["doc_id"]])))) for r in found]
    assert np.median(errors) < 1e-9 and max(errors) < 2  # two units may share a counter


def test_products_of_several_files_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(search, "BUCKET_ROWS", 64)
    draw = np.random.default_rng(2)
    # The longest vectors are all alike, so their file is the smallest and is read last.
    vectors = np.concatenate((draw.integers(-99, 100, (700, 6)), np.full((100, 6), 500)))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    before = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        found = search.top_products(rows.where("vec_id < 40"), rows).orderBy("query_id", "rank").collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    expected = []
    for i in range(40):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((np.arange(800), -scores)) if j != i][:5]
        expected += [(i, n + 1, int(j), int(scores[j])) for n, j in enumerate(order)]
    assert [tuple(r) for r in found] == expected
