"""Corpus operators on small rows: brute force, round trips and odd rows.

All texts, names and numbers here are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from neurospan.llm import (
    chat, contamination, languages, metric_search, mixing, near_duplicates, personal, repeats, toxicity, wrappers,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone garden window letter music summer winter candle bridge forest silver morning harbor copper".split()


def _prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_languages_by_rank_order(spark):
    # Made-up sentences in two languages.
    english = "the weather in the north was cold and the wind that came with the night was stronger than the day before"
    german = "das wetter im norden war kalt und der wind der mit der nacht kam war noch stärker als am tag zuvor"
    rows = [(i, t, lang, "s", 0) for i in range(20) for t, lang in [((english if i % 2 else german) * (i + 1), "en" if i % 2 else "de")]]
    odd = [(100, None, "en", "s", 0), (101, "12 34 !?", "en", "s", 0), (102, "the wind was cold", None, "s", 0), (103, "ЖЩЮ", None, "s", 0)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    found = {r.doc_id: r for r in languages.identify(docs, languages.fit_profiles(docs), ["doc_id"]).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in rows)
    assert found[100].lang_pred == found[101].lang_pred == "und"
    assert found[102].lang_pred == "en" and 0 < found[102].score <= 1
    kept = languages.in_known_language(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} | {102}
    assert languages.in_known_language(docs.limit(0)).count() == 0


def test_texts_in_other_languages_are_left_out(spark):
    # made-up sentences; only English and German ones have labels
    english = ["the weather in the north was cold and the wind that came with the night was stronger than before",
               "she had not thought of the old house for many years when the letter about it came in the morning",
               "most of the people who live near the river know that the water will be high again this spring"]
    german = ["das wetter im norden war kalt und der wind der mit der nacht kam war noch stärker als am tag zuvor",
              "sie hatte viele jahre nicht an das alte haus gedacht als am morgen der brief darüber kam",
              "die meisten leute die am fluss wohnen wissen dass das wasser in diesem frühling wieder steigen wird"]
    rows = [(3 * i + k, f"{t[k]} {t[(k + i) % 3]}", lang, "s", 0) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 6) for k in range(3)]
    italian = "gli abitanti del paese non sapevano che la vecchia casa sulla collina apparteneva ancora alla famiglia del medico"
    new = [(100, "the people in the house had not thought that the wind would be cold in the morning", None, "s", 0),
           (101, italian, None, "s", 0), (102, "xqe zzke qwxe pkvje wqzxe kkjqe vvxze qqpwe zxkve jjqxe wwzke pqxze", None, "s", 0)]
    kept = {r.doc_id for r in languages.in_known_language(spark.createDataFrame(rows + new, DOCS)).collect()}
    assert kept == {r[0] for r in rows} | {100}


def test_languages_are_learned_from_every_labelled_text(spark):
    texts = [f"{WORDS[i % 7]} {WORDS[i % 11]} {chr(0x4E00 + i) if i % 100 == 0 else 'stone'}" for i in range(3000)]
    docs = _docs(spark, texts)
    profiles = languages.fit_profiles(docs, size=1000)
    assert {ord(t[-1]) for t in texts[::100]} <= set(profiles.grams.tolist())
    scores = [languages.closest_language(t[:8], profiles)[1] for t in texts if sum(map(str.isalpha, t[:8])) < 8]
    scores += [languages.closest_language(t[:4], profiles)[1] for t in texts]
    least = np.mean(scores) - languages.DEVIATIONS * max(np.std(scores), languages.LEAST_DEVIATION)
    assert languages.fit_limits(docs, profiles)["en", 3] == pytest.approx(least, abs=1e-12)


def test_wrappers_find_the_article(spark):
    page = ("<html><head><title>x</title><script>var a='<p>';</script></head><body><nav><a href=/>Home</a></nav>"
            "<article><h1>T &amp; U</h1><p>one <b>t</b>wo<br>three<p>four</p><aside>see also</aside>"
            "<div class='comments'><p>first!</p></div></article><footer>f</footer>")
    plain = "<body><div class=menu>Home</div><div><h2>{0}</h2><p>text {0}</p></div><form>name</form></body>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, "no tags < here"),
            *[(i, "http://b.example/x", plain.format(i)) for i in (4, 5)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in wrappers.extract(pages, ["page_id", "url"]).collect()}
    text = "T & U\n\none two three\n\nfour"
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("no tags < here", 14), 4: ("4\n\ntext 4", 9), 5: ("5\n\ntext 5", 9)}


def test_layout_classes_and_lone_pages_keep_their_text(spark):
    lone = "<body><div><h1>Title</h1><p>one</p><p>two</p></div></body>"
    menu = "<body><div><h2>Site</h2><p>text {0}</p></div></body>"
    rows = [(1, "http://a.example/1", "<body class='has-sidebar'><article><p>one</p></article></body>"),
            (2, "http://b.example/1", "<div class='with-sidebar'><article><p>two</p><div class=share>x</div></article><aside>y</aside></div>"),
            (3, "http://c.example/1", lone), (4, "http://d.example/1", lone), (5, "http://d.example/2", lone),
            *[(i, "http://e.example/x", menu.format(i)) for i in (6, 7)],
            (8, "http://f.example/1", "<div><p>post</p></div><div id=comments><article class=comment-body><p>first!</p></article></div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in wrappers.extract(pages, ["page_id", "url"]).collect()}
    title = "Title\n\none\n\ntwo"
    assert found == {1: "one", 2: "two", 3: title, 4: title, 5: title, 6: "text 6", 7: "text 7", 8: "post"}


def test_wrapper_has_repeated_and_optional_parts():
    a = wrappers.page_wrapper("<div><h2>a</h2><p>b</p><h2>c</h2><p>d</p></div>")
    b = wrappers.page_wrapper("<div><h2>a</h2><p>b</p></div><ul><li>x</li></ul>")
    both = wrappers.align(a, b)
    assert [(c[0], c[2]) for c in both[4]] == [("div", False), ("ul", True)]


def test_personal_data_and_redaction(spark):
    # Invented addresses and numbers; 4111111111111111 is a common test number.
    texts = ["é mail a.b@x-y.example.org now", "ip 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (555) 010-9999.", None, "", "a@b.c_d@e.f", "a" * 50_000, "1.2.3.4.5.6.7.8"]
    docs = _docs(spark, texts)
    rows = [[f"{s['kind']}:{s['start']}:{s['end']}" for s in r._base] for r in personal.find_personal(docs, []).orderBy("doc_id").collect()]
    assert rows == [["email:7:26"], ["ip:3:13"], ["card:5:24"], ["phone:5:22"], [], [], ["email:0:5", "email:5:11"], [], ["ip:0:7", "ip:8:15"]]
    clean = {r.doc_id: r for r in personal.redact(docs).collect()}
    assert clean[0].text == "é mail [EMAIL] now" and clean[0].n_chars == len(clean[0].text)
    assert clean[4].text is None and clean[5].text == "" and len(clean) == len(texts)


def test_personal_data_written_in_other_ways(spark):
    # invented addresses and numbers; a third of each kind is not in the usual form
    address = lambda i: f"name{i} (at) host{i} dot com" if i % 3 == 0 else f"name{i}@host{i}.com"
    number = lambda i: f"{'' if i % 3 == 0 else '+1 '}555 010 {1000 + i}"
    docs = _docs(spark, [f"write to {address(i)} or so, phone {number(i)} in May; sizes 10, 20, 30, 40 fit" for i in range(300)])
    assert {r.text for r in personal.redact(docs).collect()} == {"write to [EMAIL] or so, phone [PHONE] in May; sizes 10, 20, 30, 40 fit"}


def _highest_quotients(targets, seats):
    won = [0] * len(targets)
    for _ in range(seats):
        best = max(range(len(targets)), key=lambda i: (targets[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    return won


@pytest.mark.parametrize("seed", range(3))
def test_blocks_go_to_the_highest_quotients(spark, seed):
    pick = random.Random(seed)
    targets = [pick.uniform(1, 1000) for _ in range(40)]
    table = spark.createDataFrame([(f"s{i:02}", t) for i, t in enumerate(targets)], "source string, target double")
    got = [r.blocks for r in mixing.award_blocks(table, 50).orderBy("source").collect()]
    assert got == _highest_quotients(targets, round(sum(targets) / 50))


def test_mix_keeps_targets_and_repeats(spark):
    sizes = [(i, ["a", "b", None][i % 3], 0 if i == 7 else 1 + i % 90) for i in range(3000)] + [(9999, "tiny", 3)]
    sized = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(sized, mixing.rotating_targets(sized, 3))
    rows = mixed.collect()
    assert len(rows) == len(sizes) and all(0 <= r.taken <= 3 * r.size for r in rows)
    by = {r.source: r for r in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert by["tiny"].target == 9 and all(abs(r.taken - r.target) <= 16 for r in by.values())
    assert sum(r.target for r in by.values()) == pytest.approx(sum(s[2] for s in sizes))
    assert sorted(map(tuple, mixing.mix_sources(sized.repartition(7), mixing.rotating_targets(sized, 3)).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_search_equals_comparing_all(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-40, 40, (700, 6))
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6)]
    table = metric_search.fixed_point(spark.createDataFrame(rows, "vec_id long, e array<double>"), "e", 1)
    got = metric_search.top_k(table.where("vec_id % 50 = 0"), table, 5, shard_rows=200, block_rows=5).collect()
    want = []
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_pages_of_a_tree_are_well_filled():
    vectors = np.random.default_rng(2).integers(-200, 200, (3000, 8)).astype(np.float64)
    pages, leaves = [metric_search.build_tree(np.arange(3000), vectors)], []
    while pages:
        page = pages.pop()
        pages += page.below or []
        leaves += [page.ids] if page.below is None else []
    assert sorted(np.concatenate(leaves)) == list(range(3000))
    assert len(leaves) <= 8 * 3000 / metric_search.PAGE and max(map(len, leaves)) <= metric_search.PAGE


def test_every_branch_of_a_reply_tree(spark):
    # A made-up thread: 1 <- 2 <- 4 and 1 <- 3; 8 and 9 answer each other.
    rows = [(1, 1, None, "user", "q </s>", 0.0), (1, 2, 1, "assistant", "a\\b", 1.0), (1, 3, 1, "assistant", None, 5.0),
            (1, 4, 2, "user", "[INST]", 1.0), (1, 8, 9, "user", "x", 0.0), (1, 9, 8, "user", "y", 0.0), (1, 10, 9, "user", "z", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = {r.leaf_id: r for r in chat.format_branches(messages).collect()}
    assert {k: r.branch for k, r in found.items()} == {3: 1, 4: 2}
    turns, learned = chat.read_back(found[4].formatted, [tuple(s) for s in found[4].loss_spans])
    assert turns == [("user", "q </s>"), ("assistant", "a\\b"), ("user", "[INST]")] and learned == "a\\b"
    assert "</s>" not in found[4].formatted and "[INST]" not in found[4].formatted


def test_toxic_clauses_weigh_by_context():
    classify = toxicity.WordClasses({"blarg": 3.0})
    weigh = lambda text: toxicity.clause_score(text.split(), classify)
    assert weigh("you are a blargist") > weigh("a blargist") > weigh("you are not a blargist") > 0 == weigh("a fine day")
    assert weigh("he said you idiot") < weigh("you idiot")


def test_toxicity_learns_from_labels(spark):
    rows = [(i, _prose(i, 30) + (" zorkly zorkish" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = _docs(spark, [_prose(900, 40) + " zorkable", _prose(901, 40), None, ""])
    scores = [r.score for r in toxicity.score(new, toxicity.fit(labelled), ["doc_id"]).orderBy("doc_id").collect()]
    assert scores[0] >= 0.5 > max(scores[1:])


def test_toxicity_gathers_labelled_texts_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    rows = [(i, _prose(i, 30) + (" zorkly" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(90)]
    rows += [(90, None, 0), (91, "", 1), (3, "zorkly again", 1), (None, "zorkly", 1)]
    labelled = spark.createDataFrame([*rows, (92, "zorkly", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.withColumn("text", F.udf(counted, "string")("text")))
    assert "zork" in model.stems
    assert read.value == len(rows)


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", "one two", "one two", "!!"]
    for group in range(12):
        words = _prose(group, 80).split()
        texts.append(" ".join(words))
        for edit in range(group % 5):
            texts.append(" ".join(words[: 10 * edit] + ["changed"] + words[10 * edit + 1 :]))
        texts.append(" ".join(words).upper())
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(_docs(spark, texts)).collect()}
    runs = [frozenset(zip(*[(t or "").lower().split()[i:] for i in range(5)])) for t in texts]
    runs[2] = runs[3] = frozenset(["one two"])
    near = lambda a, b: bool(a and b) and len(a & b) / len(a | b) >= 0.8
    for i, own in enumerate(runs):
        assert found[i].n_links == len({o for o in runs if o != own and near(own, o)})
        group, more = {i}, True
        while more:
            more = {j for j, o in enumerate(runs) if j not in group and any(near(o, runs[g]) for g in group)}
            group |= more
        assert found[i].class_id == min(group)


def test_a_chain_of_edited_versions_is_one_group(spark):
    # made-up text; each version changes one more word, so only versions next to each other are similar
    words, rows = _prose(60, 60).split(), []
    for edit, doc_id in enumerate([1, 3, 4, 2]):
        words[12 * edit + 6] = "changed"
        rows.append((doc_id, " ".join(words), "en", "s", 0))
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {1: (1, 1), 3: (1, 2), 4: (1, 2), 2: (1, 1)}
    assert [r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect()] == [1]


def test_leaks_with_replaced_words(spark):
    item = _prose(50, 30)
    changed = item.split()
    changed[7], changed[19] = "other", "else"
    texts = [f"{_prose(1, 50)} {item} {_prose(2, 9)}", f"{_prose(3, 5)} {' '.join(changed)}", _prose(4, 200), None, "", " ".join(item.split()[:8])]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, _prose(51, 20))], "item_id long, text string")
    docs = _docs(spark, texts)
    assert {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, benchmark).collect()} == {(0, 1), (1, 1)}
    assert {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, benchmark, block_words=15).collect()} == {(0, 1), (1, 1)}
    assert {r.doc_id for r in contamination.without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert contamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_repeats_equal_brute_force(spark):
    shared = _prose(70, 12)
    texts = [None, "", _prose(71, 30) + shared, shared + "é" + _prose(72, 20), _prose(71, 30) + shared, "ab" * 200, "x" + "ab" * 90, shared[:49], shared[5:60] * 3]
    left = {r.doc_id: r for r in repeats.remove_repeats(_docs(spark, texts), part_bytes=300).collect()}
    seen = set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        strings = [raw[p : p + 50] for p in range(len(raw) - 49)]
        gone = {p + k for p, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        kept = bytes(b for p, b in enumerate(raw) if p not in gone)
        spans = sum(1 for p in gone if p - 1 not in gone)
        assert (left[i].n_bytes, left[i].n_removed, left[i].n_spans) == (len(raw), len(gone), spans)
        assert hashlib.sha256(bytes(left[i].kept)).digest() == hashlib.sha256(kept).digest()


def test_repeats_shuffle_less_than_half_of_the_texts(spark):
    docs = repeats.shrunk_texts(_docs(spark, [_prose(i, 300) for i in range(400)]).coalesce(1))
    sizes = docs.select(F.octet_length("text").alias("size")).agg(F.sum("size")).first()[0]
    asked = repeats.asked_anchors(docs, 50, 4)
    sent = asked.agg(*(F.sum(F.octet_length(c)) for c in ("asked_docs", "asked", "known_docs", "known"))).first()
    assert sizes < 0.5 * sum(len(_prose(i, 300)) for i in range(400))
    assert sent[0] < sent[1] / 2 and sent[2] <= sent[3]  # documents take less room than the anchors' four bytes


def test_mixed_corpus_takes_what_the_mix_of_sizes_says(spark):
    # made-up texts: sources of unequal size, one without a name, and texts without words
    rows = [(i, " ".join(["w"] * (i % 7)) if i % 11 else None, ("a", "b", None)[min(i % 5, 2)], "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    wanted = {r.doc_id: r.taken for r in mixing.mix_sources(sized, mixing.rotating_targets(sized, 3)).collect() if r.taken}
    got = mixing.mix_corpus(docs)
    assert got.columns == ["doc_id", "text", "source", "target", "taken", "copies"]
    assert {r.doc_id: r.taken for r in got.collect()} == wanted
    assert mixing.mix_corpus(docs.limit(0)).count() == 0
