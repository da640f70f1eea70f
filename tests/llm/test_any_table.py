"""Filters and rewriters of documents on tables with any columns, and pages of any shape.

All texts here are made up for the tests.
"""

import pytest

import corpus_pipeline
from neurospan.llm import wrappers

SENTENCES = ["the wind in the north was cold and the night was longer than the day before it",
             "she had thought of the old house for many years when the letter came in the morning",
             "most of the people near the river know that the water will be high again in spring"]
#: Names that the operators might use for columns of their own.
NAMES = "_known _leaks _base _all _added _size _name _draw _shard size prefix same pool target a.b".split()
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, " + ", ".join(f"`{n}` string" for n in NAMES)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    benchmark = spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(30)))], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_of_any_name(spark, tables, name, stage):
    texts = [f"{SENTENCES[i % 3]} {i} {SENTENCES[(i // 3) % 3]} number{i} and so on number{i * 7}" for i in range(12)]
    rows = [(i if i else None, "s", "en", len(t), t, *[f"{n}{i}" for n in NAMES]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (99, None, None, None, None, *[None] * len(NAMES))], SCHEMA)
    left = stage(spark, docs, tables)
    assert left.columns[: len(docs.columns)] == docs.columns
    got = {r["text"]: tuple(r)[5 : len(docs.columns)] for r in left.collect()}
    for row in rows if name != "near duplicates" else rows[:1]:
        assert got[row[4]] == row[5:]
    assert stage(spark, docs.limit(0), tables).count() == 0


def _text(page, *others):
    wrapper = wrappers.page_wrapper(page)
    for other in others:
        wrapper = wrappers.align(wrapper, wrappers.page_wrapper(other))
    places = {k: frozenset(v) for k, v in wrappers.text_places(wrapper).items()}
    return wrappers.main_text(page, places)


@pytest.mark.parametrize("opening", ["<div>", "<div><section><ul><li>"])
def test_deeply_nested_pages_give_their_text(spark, opening):
    page = "<body>" + opening * 10_000 + "<p>deep {0}</p>" + "<nav>menu</nav>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(3)]
    found = wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), ["page_id"])
    assert {r.page_id: r.text for r in found.collect()} == {i: f"deep {i}" for i in range(3)}


def test_long_pages_without_a_pattern():
    tags = ["p", "h2", "table", "blockquote", "pre", "h3", "figure"]
    pages = ["".join(f"<{t}>{i} {k}</{t}>" for i in range(20_000) for t in [tags[(i * i + i // 7 + k) * 2654435761 % 4093 % 7]]) for k in (1, 2)]
    assert _text(*pages) == "\n\n".join(f"{i} 1" for i in range(20_000))
    assert len(str(wrappers.page_wrapper(pages[0]))) < 10_000


def test_headings_between_slots_belong_to_the_article():
    recipe = "<div><p>Our kitchen</p><h1>{0}</h1><h2>Ingredients</h2><ul><li>{0} flour</li></ul><p>Thanks for reading</p></div>"
    assert _text(recipe.format("cake"), recipe.format("bread")) == "cake\n\nIngredients\n\ncake flour"
