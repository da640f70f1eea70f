"""Operators that clean, deduplicate, screen and mix text corpora for language-model training.

Each module is one operator with a general interface over DataFrames, and a query of
``(spark, data_dir)`` that applies it to a whole table of a data folder.

languages        language identification by rank-order n-gram profiles
wrappers         main text of web pages by wrappers inferred per host
personal         personal data: patterns plus boosted candidates, and redaction
mixing           source mixing to target weights by Sainte-Lague apportionment
metric_search    exact top-k inner-product search in M-trees
chat             reply trees formatted as conversations with a loss mask
toxicity         weighted finite-state pattern grammar over clauses
near_duplicates  n-gram Jaccard join by a MinHash LSH forest
contamination    benchmark passages found by spaced seeds
repeats          repeated byte strings removed by suffix arrays
manifest         Merkle tree of a dataset, with a proof for every row
passages         repeated word passages removed by difference-cover anchors
hard_negatives   hard negatives for contrastive training by summaries of vector segments
"""
