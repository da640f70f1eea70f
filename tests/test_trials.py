"""Trials of many seeds: waves that store their results and a rerun that resumes."""

from __future__ import annotations

import math
import tempfile

from neurospan.context import WAREHOUSE_CONF, table_path
from neurospan.operators import training
from neurospan.plans import experiments
from neurospan.plans.experiments import SEEDS_PER_WAVE_CONF


def _with_conf(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    return old


def _restore(spark, old):
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_waves_store_results_and_a_rerun_retrains_nothing(spark, small_dir):
    warehouse = tempfile.mkdtemp(prefix="trials-")
    old = _with_conf(spark, {WAREHOUSE_CONF: warehouse, SEEDS_PER_WAVE_CONF: "2"})
    try:
        first = {r["seed"]: r for r in experiments.multi_seed_trials(spark, small_dir).collect()}
        assert first, "the requests hold well-formed seeds"
        for r in first.values():
            assert r["status"] == "ok", r["message"]
            for c in ("training_error", "validation_error", "test_error"):
                assert math.isfinite(r[c])
        stored = table_path(spark, small_dir, "trial_results")
        n_stored = spark.read.parquet(stored).count()
        assert n_stored == len(first)

        calls = []
        real = experiments.run_trials
        experiments.run_trials = lambda *a, **k: calls.append(a) or real(*a, **k)
        try:
            again = {r["seed"]: r for r in
                     experiments.multi_seed_trials(spark, small_dir).collect()}
        finally:
            experiments.run_trials = real
        assert not calls, "finished seeds are not trained again"
        assert again == first
        assert spark.read.parquet(stored).count() == n_stored
    finally:
        _restore(spark, old)


def test_searches_need_no_room_for_all_rows_in_a_task(spark, small_dir, monkeypatch):
    old = _with_conf(spark, {WAREHOUSE_CONF: tempfile.mkdtemp(prefix="grid-")})
    try:
        in_tasks = experiments.evaluate_grid(spark, small_dir).collect()
        monkeypatch.setattr(training, "TASK_ROWS", 0)
        rows = experiments.evaluate_grid(spark, small_dir).collect()
        assert rows and all(r["training_error"] is not None for r in rows if r["status"] == "ok")
        for a, b in zip(in_tasks, rows, strict=True):
            assert a["status"] == b["status"] and math.isclose(a["training_error"], b["training_error"], rel_tol=1e-9)
    finally:
        _restore(spark, old)
