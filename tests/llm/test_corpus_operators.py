"""The corpus operators on small made-up rows, odd ones included, against brute force or laws."""

import collections
import math
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from roundtable.llm.decontamination import find_contained
from roundtable.llm.embedding_duplicates import MultiIndex, near_duplicate_vectors
from roundtable.llm.html_text import extract_main_text, main_text
from roundtable.llm.language_id import identify_languages, train_languages
from roundtable.llm.language_model import corpus_counts, score_texts
from roundtable.llm.mixing import mix_sources, source_targets
from roundtable.llm.near_duplicates import linked_sets, near_duplicates
from roundtable.llm.quality import grade_documents, train_grades
from roundtable.llm.sharding import assign_shards, descend

DOCS = "doc_id long, text string, lang string, source string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]


def sentence(n):
    return " ".join(rng.choices(VOCABULARY, k=n))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, k):
    w = words(text)
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set())


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, edited copies, short, empty, NULL, repeated and very long ones."""
    out = [sentence(60) for _ in range(30)]
    for i in range(40):
        w = out[i % 30].split()
        for _ in range(rng.randint(0, 3)):
            w[rng.randrange(len(w))] = "changed"
        out.append(" ".join(w))
    return out + [None, "", " \t\n", "one", "ONE", "two words", sentence(40_000), "é" * 5000, out[0].upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else "yy", None if i % 5 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_equal_brute_force(docs, texts):
    clashing = docs.withColumns({"id": F.lit("x"), "component_id": F.lit(1), "family": F.lit(None).cast("int")})
    got = {r.doc_id: r for r in near_duplicates(clashing, width=4).collect()}
    sets = [shingles(t, 4) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    assert [got[i].component_id for i in range(len(texts))] == smallest
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i].kept == (smallest[i] == i) for i in got)


def test_linked_sets_checks_pairs_between_large_components():
    base = [np.arange(k * 1000, k * 1000 + 100, dtype=np.uint64) for k in range(2)]
    bridge = np.unique(np.concatenate([base[0][:98], base[0][:1] + np.uint64(500)]))
    assert len(set(linked_sets([base[0], base[1], base[0][1:], base[1][1:], bridge], 80))) == 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == 0
    assert score_texts(none, corpus_counts(none)).count() == 0
    assert identify_languages(none, train_languages(none)).count() == 0
    assert mix_sources(none).count() == 0
    assert assign_shards(none).count() == 0
    assert find_contained(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert train_grades(none, spark.createDataFrame([], "doc_id long, grade int")) is None
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_grades_separate_held_out_documents(spark):
    # Made-up labels: harmful texts hold one of two words, poor ones shout.
    rows = []
    for i in range(300):
        w = sentence(50).split()
        if i % 3 == 0:
            w[7], w[30] = "vilest", "hateful"
        rows.append((i, " ".join(x.upper() + "!!" for x in w) if i % 3 == 1 else " ".join(w), i % 3))
    table = spark.createDataFrame([*rows, (900, None, 2), (901, "", 0)], "doc_id long, text string, grade int")
    model = train_grades(table, table.filter("doc_id < 200 OR doc_id >= 900").select("doc_id", "grade"))
    got = {r.doc_id: r for r in grade_documents(table, model).collect()}
    right = [got[i].accepted == (g == 2) for i, _, g in rows if i >= 200]
    assert sum(right) >= 0.95 * len(right)
    assert not got[900].accepted and got[901].expected_grade == 0.0
    assert all(r.accepted for r in grade_documents(table, None).collect())


def test_scores_match_baseline_and_prefer_known_text(docs, texts):
    got = {r.doc_id: r for r in score_texts(docs, corpus_counts(docs.filter("doc_id % 7 != 2"))).collect()}
    tokens = [[*words(t), None] for t in texts]
    count = collections.Counter(w for i, t in enumerate(tokens) if i % 7 != 2 for w in t)
    total, kinds = sum(count.values()), len(count)
    for i, t in enumerate(tokens):
        want = sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in t)
        assert got[i].base_score == pytest.approx(want) and got[i].n_tokens == len(t)
        assert got[i].n_known == sum(count[w] > 0 for w in t) and got[i].train_tokens == total
        assert got[i].score <= 0
    assert got[1].bits_per_byte < 4  # a uniform byte costs 8 bits


def test_scores_use_every_context(spark):
    """The weighted context tree, worked out node by node, also when few contexts are broadcast."""
    corpus = [sentence(8) for _ in range(6)]
    asked = [*corpus[:2], sentence(5), "", "zz \u00e9\u4e2d"]

    def steps(text):
        data = b"\n" * 5 + " ".join(words(text)).encode() + b"\n"
        for i in range(5, len(data)):
            for level in range(8):
                yield data[i - 5:i], (1 << level) | data[i] >> (8 - level), data[i] >> (7 - level) & 1

    seen, longer = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)
    for text in corpus:
        for context, place, bit in steps(text):
            for depth in range(6):
                seen[context[5 - depth:], place][bit] += 1
                if depth:
                    longer[context[6 - depth:], place].add((context[5 - depth:], place))

    def own(node):
        a, b = seen[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def whole(node):
        if len(node[0]) == 5:
            return own(node)
        return float(np.logaddexp(own(node), sum(map(whole, longer[node])))) - math.log(2)

    def chance(context, place):
        mixed, left, final = 0.0, 1.0, 0.5
        for depth in range(6):
            node = context[5 - depth:], place
            if node not in seen:
                break
            estimate = (seen[node][1] + 0.5) / (sum(seen[node]) + 1)
            final = mixed + left * estimate
            stop = math.exp(own(node) - math.log(2) - whole(node)) if depth < 5 else 1.0
            mixed, left = mixed + left * stop * estimate, left * (1 - stop)
        return final

    want = [sum(math.log10(p if bit else 1 - p) for context, place, bit in steps(text) for p in [chance(context, place)])
            for text in asked]
    counts = corpus_counts(spark.createDataFrame([(t,) for t in corpus], "text string"))
    table = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    for resolution in (1 << 20, 50):
        got = {r.doc_id: r.score for r in score_texts(table, counts, resolution=resolution).collect()}
        assert [got[i] for i in range(len(asked))] == pytest.approx(want, rel=1e-5)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="with-sidebar">
<header>Site name</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>{}
<aside>More to read</aside><section id="comments"><p>Great text, I liked every single word of it!</p></section>
<form><label>Mail</label><input name=m></form><footer>&copy; 2026</footer></body></html>"""
PARTS = "<h1>Tea &amp; milk</h1><p>First  part\nwith <b>bold</b> words, long enough to read.<p>So.</p><!-- x --><p>Last<br>line</p>"
WANT = "Tea & milk\n\nFirst part with bold words, long enough to read.\n\nSo.\n\nLast line"


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<main>{}</main>", '<div class="content">{}</div>'])
def test_main_text_of_usual_layouts(wrap):
    assert main_text(PAGE.format(wrap.format(PARTS))) == WANT


@pytest.mark.parametrize("wrap", [
    '<form action="/page.aspx"><label>Find</label><input name=q><button>Go</button>{}</form>',
    "<form><article>{}</article></form>", '<div class="page has-sidebar">{}</div>',
    '<form><div class="with-sidebar"><div>{}</div><div class="sidebar">Latest posts</div></div></form>'])
def test_wrappers_around_the_page_stay(wrap):
    assert main_text(PAGE.format(wrap.format(PARTS))) == WANT


LONG = "A long paragraph about the history of tea and how it came to be known in many lands."


@pytest.mark.parametrize("page, want", [
    (f'<article><p>{LONG}</p><section id="discussion"><h2>Discussion</h2><p>{LONG}</p></section></article>',
     [LONG, "Discussion", LONG]),
    (f'<article><p>{LONG}</p><h2 id="social-history">Society</h2><p>{LONG}</p></article>', [LONG, "Society", LONG]),
    (f'<article><p>{LONG}</p><div id="login-methods">Use a key.</div></article>', [LONG, "Use a key."]),
    (f'<main><article><h1>One</h1><p>{LONG}</p></article><article><h2>Two</h2><p>{LONG}</p><p>{LONG}</p></article></main>',
     ["One", LONG, "Two", LONG, LONG]),
    (f'<article><p>{LONG}</p><div id="related"><a href="/">More</a></div><div id="comments">Nice!</div></article>',
     [LONG])])
def test_names_do_not_cut_an_article(page, want):
    assert main_text(page) == "\n\n".join(want)


def test_main_text_of_deep_pages_takes_linear_time():
    start = time.perf_counter()
    assert main_text("<div>" * 100_000 + "deep") == "deep"
    assert main_text("<a " * 300_000 + "<!-- open") == " ".join(["<a"] * 300_000)
    assert time.perf_counter() - start < 30


def test_main_text_of_odd_pages(spark):
    pages = ["", None, "plain  words", "<p>open <b>never closed", "<" * 2000, "<div>" * 3000 + "deep" + "</div>" * 10,
             '<p title="unclosed>text</p>', "<script>only()", "<p>" + "long " * 100_000]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("text", F.lit("old"))
    got = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert (got[0], got[1], got[2], got[3], got[5], got[7]) == ("", "", "plain words", "open never closed", "deep", "")
    assert len(got[8]) == 499_999


def brute_force_links(rows, least=0.93):
    """``(links, smallest row reached)`` of each ``(id, vector, label)``, by comparing all pairs."""
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= least) & (label[:, None] == label)
    np.fill_diagonal(linked, True)
    reached = np.array([r[0] for r in rows])
    while True:
        lower = np.array([reached[near].min() for near in linked])
        if (lower == reached).all():
            return linked.sum(axis=1) - 1, reached
        reached = lower


def test_vectors_equal_brute_force(spark):
    source = np.random.default_rng(3)
    base = source.standard_normal((900, 16))
    rows = [(int(i), [float(x) for x in base[i % 900] + source.standard_normal(16) * 0.12 * (i % 7 % 3)], int(i % 2))
            for i in range(4000)]
    odd = [(9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, rows[0][1], None),
           (9004, [1.0, None], 1), (9005, [1.0], 1), (9007, [], 1), (9008, [float("inf")] * 16, 0),
           (None, rows[0][1], 0)]
    whole = rows + [(9006, rows[0][1], 0)]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(whole + odd, "vec_id long, embedding array<double>, label int")).collect()}
    links, reached = brute_force_links(whole)
    found = np.array([got[r[0]].n_links for r in whole])
    assert (found <= links).all() and found.sum() >= 0.999 * links.sum() > 1000
    assert np.mean([got[r[0]].component_id == first for r, first in zip(whole, reached)]) > 0.995
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)
    assert len(got) == len(whole) + len(odd)


def test_rows_that_share_an_id_are_linked_one_by_one(spark):
    # Two rows bear id 1 with unlike vectors; only the first is close to row 2.
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.1], 0), (3, [1.0, 0.0], 0), (3, [1.0, 0.0], 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, got.collect())) == [(1, 0, 1, True), (1, 3, 1, True), (2, 3, 1, False),
                                                 (3, 3, 1, False), (3, 3, 1, False)]


def test_cells_are_visited_in_order_of_distance():
    vectors = np.random.default_rng(4).standard_normal((600, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = MultiIndex(vectors, 9, 0.93, 0.99)
    first, second = (((half[:, None] - book) ** 2).sum(axis=2)
                     for half, book in zip((vectors[:, :6], vectors[:, 6:]), index.books))
    sums = (first[:, :, None] + second[:, None]).reshape(600, -1)
    route = index.route(vectors)
    assert 1 < route.shape[1] < 81 and (route[:, 0] == index.homes(vectors)).all()
    assert np.allclose(np.take_along_axis(sums, route, axis=1), np.sort(sums, axis=1)[:, :route.shape[1]])


def test_contained_items_are_found_in_long_documents(spark, texts):
    items = [(1, sentence(30)), (2, sentence(200)), (3, None), (4, ""), (5, "two words"), (6, sentence(30))]
    long = sentence(20_000)
    most = " ".join(items[1][1].split()[:170])
    rows = [(1, f"{long} \"{items[0][1].title()}\", {long}"), (2, f"{sentence(50)} {most} {sentence(50)}"), (3, None),
            (4, "here are two words more"), (5, "Two words."), (6, " ".join(items[5][1].split()[:15]))]
    tables = (spark.createDataFrame(rows, "doc_id long, text string"),
              spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in find_contained(*tables).collect()} == {(1, 1), (2, 2), (4, 5), (5, 5)}
    whole = find_contained(*tables, shortest=5).collect()
    assert {(r.doc_id, r.item_id) for r in whole} == {(1, 1), (2, 2), (5, 5)}


def test_contained_items_equal_brute_force(spark):
    """Items of 1 to 60 words, whole, cut or changed inside documents; rows repeat."""
    items = [(i, sentence(n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 20, 36, 37, 60, 60])]
    rows = [(i, sentence(30)) for i in range(20)]
    for i in range(200):
        w = rng.choice(items)[1].split()
        w = w[rng.randint(0, len(w) // 4):]
        if rng.random() < 0.5:
            w[rng.randrange(len(w))] = "changed"
        rows.append((100 + i, f"{sentence(rng.randint(0, 40))} {' '.join(w)}, {sentence(rng.randint(0, 40))}"))
    rows += rows[-5:]
    want = collections.Counter()
    for doc_id, text in rows:
        for item_id, item in items:
            k = min(5, len(item.split()))
            a, b = (shingles(re.sub(r"[^a-z ]", " ", t), k) for t in (item, text))
            want[doc_id, item_id] += len(a & b) >= 0.8 * len(a)
    got = find_contained(spark.createDataFrame(rows, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert collections.Counter((r.doc_id, r.item_id) for r in got) == +want


def test_mix_meets_targets_and_limits(docs, texts):
    rows = mix_sources(docs).collect()
    taken, target, source_of = collections.Counter(), {}, {}
    for r in rows:
        taken[r.doc_id] += r.words
        target[r.number] = r.target
        source_of[r.doc_id] = r.number
    assert set(taken) == set(range(len(texts)))
    assert all(taken[i] <= 2 * len(words(t)) for i, t in enumerate(texts))
    for number, want in target.items():
        assert sum(n for i, n in taken.items() if source_of[i] == number) == pytest.approx(want, abs=0.51)
    assert sum(target.values()) == pytest.approx(1.5 * sum(len(words(t)) for t in texts))
    slots = {r.slot for r in rows if r.words}
    assert len({(r.number, r.slot) for r in rows if r.words}) == len(slots)


def test_targets_reshare_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # a and the NULL source reach twice their size at once, b after the excess is shared out.
    assert got == {"a": 20.0, "b": 200.0, "c": 1400.0, None: 180.0}


def test_languages_of_held_out_texts(spark):
    # Two made-up languages over different syllables.
    kinds = {"aa": ["ba", "ke", "lo", "mi"], "bb": ["sch", "ung", "er", "zt"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(8)), lang)
            for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !?", "bb"), (92, "ba ke lo", None)],
                                  "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(table, train_languages(table.filter("doc_id < 40"))).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and got[92].lang_pred == "aa"
    assert got[90].lang_pred == got[91].lang_pred == "und" and all(0 <= r.score <= 1 for r in got.values())


def test_shards_move_rows_only_into_the_new_one(spark):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")).unionByName(
        spark.createDataFrame([(None, None), (7, "é")], "doc_id long, text string"))
    for n in (1, 5, 24):
        rows = assign_shards(table, n).collect()
        assert {r.grown_shard for r in rows if r.grown_shard != r.shard} <= {n}
        slots = collections.defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert len(slots) == n and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) < 2 * 3000 / n
    assert {r.size for r in rows} == {8, 10}


def test_branches_are_drawn_by_their_summed_weight(spark):
    weights = [1.0, 3.0, 0.0, 2.0, 1.0, 1.0, 4.0]  # two to a rack, two racks to a region
    more = [*weights[:3], 5.0, *weights[4:]]
    key = F.col("id")
    rows = spark.range(24_000).select(*[descend(key, w, 2, 2)["shard"].alias(name)
                                        for name, w in (("old", weights), ("new", more))]).collect()
    count = collections.Counter(r.old for r in rows)
    assert [count[i] / 2000 for i in range(7)] == pytest.approx(weights, abs=0.15)
    regions = [sum(count[i] for i in part) / 2000 for part in (range(4), range(4, 7))]
    assert regions == pytest.approx([6, 6], abs=0.2)
    assert {r.new for r in rows if r.new != r.old} == {3}
    with pytest.raises(ValueError):
        descend(key, [0.0])
