"""Registering models: which version is current, and what is written for it."""

import datetime as dt
from pathlib import Path

from neurospan.context import table_path
from neurospan.plans import registry
from neurospan.sources.registry import LAYER_SCHEMA, MODEL_SCHEMA, read_registry

DAY = dt.datetime(2024, 1, 1)


def _registered(spark, folder, models, layers):
    """``models``: id, seed, tag and day of saving; ``layers``: id, layer and weights."""
    rest = (1, [1], ["Id"], 0.5, [0.0], [1.0], [0.0], [1.0])
    rows = [(i, seed, tag, *rest, DAY + dt.timedelta(days=day)) for i, seed, tag, day in models]
    spark.createDataFrame(rows, MODEL_SCHEMA).write.parquet(f"{folder}/model_registry.parquet")
    spark.createDataFrame([(*x, None, None) for x in layers], LAYER_SCHEMA).drop("seed", "tag").write.parquet(
        f"{folder}/model_layers.parquet")
    found = registry.register_models(spark, folder).collect()
    return found, table_path(spark, folder, "current_registry")


def test_current_models_and_their_layers_are_stored(spark, tmp_path):
    models = [("a", 1, "x", 0), ("b", 1, "x", 1), ("c", 1, "x", 1), ("d", 1, "", 0), ("e", 1, None, 0), ("f", None, "x", 0),
              ("same", 2, "x", 0), ("same", 3, "x", 0), (None, 4, "x", 0)]
    weights = [[0.5, 1.0]]
    layers = [(i, layer, weights) for i in "abcdef" for layer in (0, 1)]
    layers += [("c", 0, weights), ("d", None, weights), ("d", None, None), ("same", 0, weights), (None, 0, weights), ("other", 0, weights)]
    found, stored = _registered(spark, str(tmp_path), models, layers)
    assert {(r.seed, r.tag): (r.model_id, r.versions) for r in found} == {
        (1, "x"): ("c", 3), (1, ""): ("d", 1), (1, None): ("e", 1), (None, "x"): ("f", 1), (2, "x"): ("same", 1),
        (3, "x"): ("same", 1), (4, "x"): (None, 1)}
    kept, parts = read_registry(spark, stored)
    order = lambda rows: sorted(rows, key=str)
    assert order((r.seed, r.tag, r.model_id) for r in kept.collect()) == order((r.seed, r.tag, r.model_id) for r in found)
    assert order((r.seed, r.tag, r.model_id, r.layer) for r in parts.collect()) == order([
        *((1, "x", "c", n) for n in (0, 1)), *((1, "", "d", n) for n in (0, 1, None)), *((1, None, "e", n) for n in (0, 1)),
        *((None, "x", "f", n) for n in (0, 1)), (2, "x", "same", 0), (3, "x", "same", 0)])


def test_folders_are_shared_out_over_tasks(spark, tmp_path):
    ids = [f"m{i}" for i in range(24)]
    _, stored = _registered(spark, str(tmp_path), [(x, i, "x", 0) for i, x in enumerate(ids)],
                            [(x, layer, [[0.5, 1.0]]) for x in ids for layer in range(3)])
    for table, rows in (("models", 24), ("layers", 72)):
        files = [f.name.split("-")[1] for f in Path(stored, table).rglob("part-*.parquet")]
        assert max(map(files.count, files)) <= 6, f"one task writes {max(map(files.count, files))} folders of {table}"
        assert spark.read.parquet(f"{stored}/{table}").count() == rows
