"""Short benchmark items, exact and with replaced words. All words are made up for the tests."""

import itertools
from math import ceil

import pytest

from neurospan.llm import contamination


@pytest.mark.parametrize("n", range(1, 13))
def test_every_permitted_replacement_in_a_short_item_is_found(n):
    own = [f"word{i}" for i in range(n)]
    index = contamination.build_index([(7, contamination.word_hashes(" ".join(own)))], 13, 0.8)
    misses = n - ceil(0.8 * n)
    for places in itertools.combinations(range(n), misses):
        text = ["before", "it", *(w if i not in places else "other" for i, w in enumerate(own)), "after"]
        (item, first, size, _), = contamination.overlaps(" ".join(text), index)
        assert (item, first, size) == (7, 2, n)
    wrong = ["other"] * (misses + 1) + own[misses + 1 :]
    assert not list(contamination.overlaps(" ".join(wrong), index))


def test_short_items_in_a_table(spark):
    docs = spark.createDataFrame([(1, "a b one two three four five c"), (2, "one two three"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "One two three, four five."), (2, ""), (3, None)], "item_id long, text string")
    assert [tuple(r)[:4] for r in contamination.find_leaks(docs, items).collect()] == [(1, 1, 2, 5)]
    assert [r.doc_id for r in contamination.without_leaks(docs, items).orderBy("doc_id").collect()] == [2, 3]
