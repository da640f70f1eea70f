"""Training jobs: gradients, single fits, grids, coarse-to-fine searches and trials.

Rows come from the curated labelled rows of one dataset, split 50/25/25 by row
order. Every job trains through ``operators.training.train``, where one call serves
all candidates at once: a whole search stage, or the same stage for many seeds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from neurospan.context import read_table, table_path
from neurospan.operators import features as feat
from neurospan.operators import search
from neurospan.operators.training import (
    Candidate, FitResult, TrainConfig, curves_frame, row_gradient_table, summed_gradients, train,
)
from neurospan.plans.curation import N_FEATURES, N_TARGETS, curated_rows
from neurospan.sources.registry import save_models
from neurospan.sources.sinks import append_new, read_table_or_none

DEFAULT_DATASET = "ridge_2024"
DEFAULT_WIDTHS = (20, 20, 3)
DEFAULT_ACTIVATIONS = ("Tanh", "Tanh", "Id")
DEFAULT_SPACE = 1
SEARCH_LOG_COLUMNS = ["log_file", "line_no", "stage", "comb", "eta", "decay", "momentum",
                      "validation_error", "training_error", "seed", "widths", "activations"]


def split_examples(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Curated rows of one dataset with their hold-out split."""
    cur = curated_rows(spark, data_dir).filter(F.col("dataset") == dataset)
    return feat.holdout_split(cur)


def prepared_rows(split_df: DataFrame, group: str, fit_splits=("train",)) -> DataFrame:
    """Trainer input: one group, role = split, fit rows = ``fit_splits``."""
    return split_df.select(
        F.lit(group).alias("group"),
        F.col("split").alias("role"),
        F.col("split").isin(*fit_splits).alias("fit"),
        F.col("features").alias("x"),
        F.col("target").alias("y"),
    )


def search_rows(split_df: DataFrame, group: str) -> DataFrame:
    """Trainer input of a search stage: training and validation rows only.

    Searches pick winners by validation error; test rows are held out until the
    refit, so they are not scanned on every epoch of every candidate.
    """
    return prepared_rows(split_df.filter(F.col("split") != feat.TEST), group)


def regression_config(limit: float = 1e4, keep_curves: bool = True) -> TrainConfig:
    return TrainConfig(N_FEATURES, N_TARGETS, ("train", "validation", "test"),
                       divergence_limit=limit, keep_curves=keep_curves)


def _registry_dir(spark, data_dir):
    return table_path(spark, data_dir, "registry")


def _model_id(kind: str, dataset: str, seed: int, widths, acts_, eta, decay, momentum,
              epochs=None) -> str:
    parts = [kind, dataset, f"s{seed}", "-".join(map(str, widths)), "-".join(acts_),
             f"e{eta:g}", f"d{decay:g}", f"m{momentum:g}"]
    if epochs is not None:
        parts.append(f"E{epochs}")
    return "/".join(parts)


# ------------------------------------------------------------------ gradients


def _standardized_training_rows(spark, data_dir, dataset):
    split = split_examples(spark, data_dir, dataset)
    scaler = feat.fit_scaler(split.filter(F.col("split") == feat.TRAIN), ["dataset"],
                             N_FEATURES, N_TARGETS)
    std = feat.standardize(split.filter(F.col("split") == feat.TRAIN), scaler, ["dataset"])
    return std.select("datanumber", F.col("features").alias("x"), F.col("target").alias("y"))


def row_gradients(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                  seed: int = 1, widths=DEFAULT_WIDTHS, activations=DEFAULT_ACTIVATIONS,
                  weight_range: float = 0.7) -> DataFrame:
    """Per-example weight gradients of the initial network on standardized training rows."""
    from neurospan.functions.weights import initial_layers

    layers = initial_layers(seed, widths, N_FEATURES, weight_range)
    rows = _standardized_training_rows(spark, data_dir, dataset)
    return row_gradient_table(rows, layers, activations, N_FEATURES, N_TARGETS)


def _initial_candidate(dataset, seed, widths, activations, weight_range, eta=0.0, decay=0.0,
                       momentum=0.0, epochs=0, tolerance=0.0):
    return Candidate(
        _model_id("fit", dataset, seed, widths, activations, eta, decay, momentum, epochs),
        dataset, seed, tuple(widths), tuple(activations), eta, decay, momentum, epochs,
        tolerance, weight_range,
    )


def batch_gradient(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                   seed: int = 1, widths=DEFAULT_WIDTHS, activations=DEFAULT_ACTIVATIONS,
                   weight_range: float = 0.7) -> DataFrame:
    """Sum of the per-example gradients over the training split, for every weight."""
    split = split_examples(spark, data_dir, dataset)
    cand = _initial_candidate(dataset, seed, widths, activations, weight_range)
    (n, _init, grads, _sc), = summed_gradients(prepared_rows(split, dataset), [cand],
                                               regression_config())
    rows = [(layer, u, i, float(g[u, i]), int(n))
            for layer, g in enumerate(grads) for u in range(g.shape[0]) for i in range(g.shape[1])]
    return spark.createDataFrame(rows, "layer int, unit int, input int, gradient double, n bigint")


def update_weights(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                   seed: int = 1, widths=DEFAULT_WIDTHS, activations=DEFAULT_ACTIVATIONS,
                   weight_range: float = 0.7, eta: float = 0.08, decay: float = 0.001,
                   momentum: float = 0.7) -> DataFrame:
    """Weights and velocity after one momentum and decay step from the initial network."""
    split = split_examples(spark, data_dir, dataset)
    cand = _initial_candidate(dataset, seed, widths, activations, weight_range, eta, decay,
                              momentum, epochs=1)
    cfg = regression_config(limit=math.inf)
    res = train(prepared_rows(split, dataset), [cand], cfg)[0]
    if res.epochs != 1:
        raise RuntimeError(f"training stopped at epoch {res.epochs} ({res.status})")
    rows = [
        (layer, u, i, float(w[u, i]), float(v[u, i]))
        for layer, (w, v) in enumerate(zip(res.layers, res.velocity))
        for u in range(w.shape[0]) for i in range(w.shape[1])
    ]
    return spark.createDataFrame(rows, "layer int, unit int, input int, weight double, "
                                       "velocity double")


# ------------------------------------------------------------------ single fits


def fit_one(spark, data_dir, dataset, seed, widths, activations, weight_range, eta, decay,
            momentum, epochs, tolerance, limit=1e4, fit_splits=("train",)) -> FitResult:
    split = split_examples(spark, data_dir, dataset)
    cand = Candidate(
        _model_id("fit", dataset, seed, widths, activations, eta, decay, momentum, epochs),
        dataset, seed, tuple(widths), tuple(activations), eta, decay, momentum, epochs,
        tolerance, weight_range,
    )
    return train(prepared_rows(split, dataset, fit_splits), [cand], regression_config(limit=limit))[0]


def train_network(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                  seed: int = 1, widths=DEFAULT_WIDTHS, activations=DEFAULT_ACTIVATIONS,
                  weight_range: float = 0.7, eta: float = 0.08, decay: float = 0.001,
                  momentum: float = 0.7, epochs: int = 100, tolerance: float = 0.0,
                  limit: float = 1e4) -> DataFrame:
    """Full-batch training of one network on the training split; final weights.

    The model and its scaler are saved in the registry with tag ``trained``.
    """
    res = fit_one(spark, data_dir, dataset, seed, widths, activations, weight_range, eta, decay,
                  momentum, epochs, tolerance, limit)
    save_models(spark, _registry_dir(spark, data_dir),
                [(res.candidate.model_id, seed, "trained", res.network(), weight_range)])
    rows = [(layer, u, i, float(w[u, i]), int(res.epochs))
            for layer, w in enumerate(res.layers) for u in range(w.shape[0])
            for i in range(w.shape[1])]
    return spark.createDataFrame(rows, "layer int, unit int, input int, weight double, epochs int")


def learning_curves(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                    seed: int = 1, widths=DEFAULT_WIDTHS, activations=DEFAULT_ACTIVATIONS,
                    weight_range: float = 0.7, eta: float = 0.08, decay: float = 0.001,
                    momentum: float = 0.7, epochs: int = 20, tolerance: float = 0.0) -> DataFrame:
    """MSE and MEE per epoch on the training and validation splits; epoch 0 is untrained."""
    res = fit_one(spark, data_dir, dataset, seed, widths, activations, weight_range, eta, decay,
                  momentum, epochs, tolerance)
    curves = curves_frame(spark, [res], ["train", "validation"])
    return curves.select(
        "epoch",
        F.when(F.col("split") == "train", F.lit("training")).otherwise(F.col("split"))
        .alias("split"),
        "mse",
        F.col("mee"),
    )


def split_error_report(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                       seed: int = 6, updates: int = 3) -> DataFrame:
    """Errors per split after exactly three updates of a 12-20-20-3 tanh network."""
    res = fit_one(spark, data_dir, dataset, seed, DEFAULT_WIDTHS, DEFAULT_ACTIVATIONS, 0.7, 0.08,
                  0.001, 0.7, updates, 0.0, limit=math.inf)
    rows = []
    for split in ("train", "validation", "test"):
        n, mse, mee, _ = res.last(split)
        rows.append((split, int(n), _num(mse), _num(mee)))
    return spark.createDataFrame(rows, "split string, n bigint, mse double, mee double")


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


# ------------------------------------------------------------------ grids and searches


@dataclass
class Space:
    space_id: int
    hidden_activation: str
    n_outputs: int
    weight_range: float
    max_epochs: int
    tolerance: float


def _space(spark, data_dir, space_id) -> Space:
    row = read_table(spark, data_dir, "search_spaces").filter(
        F.col("space_id") == space_id).collect()
    if not row:
        raise ValueError(f"no search space {space_id}")
    r = row[0]
    return Space(r["space_id"], r["hidden_activation"], r["n_outputs"], r["weight_range"],
                 r["max_epochs"], r["tolerance"])


def _grid_rows(spark, data_dir, space_id):
    spaces = read_table(spark, data_dir, "search_spaces").filter(F.col("space_id") == space_id)
    return search.parameter_grid(spaces).select(
        "arch_idx", "comb", "widths", "eta", "decay", "momentum"
    ).collect()


def _activations_for(widths, hidden: str):
    return tuple([hidden] * (len(widths) - 1) + ["Id"])


def _candidates(grid_rows, seed, dataset, space: Space, stage: str, group=None):
    out = []
    for r in grid_rows:
        widths = tuple(int(w) for w in r["widths"])
        names = _activations_for(widths, space.hidden_activation)
        mid = "/".join([stage, dataset, f"s{seed}", f"a{r['arch_idx']}", f"c{r['comb']}",
                        f"space{space.space_id}"])
        out.append(Candidate(mid, group or dataset, int(seed), widths, names, float(r["eta"]),
                             float(r["decay"]), float(r["momentum"]), space.max_epochs,
                             space.tolerance, space.weight_range,
                             meta={"arch_idx": int(r["arch_idx"]), "comb": int(r["comb"]),
                                   "stage": stage, "seed": int(seed)}))
    return out


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("seed", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("arch_idx", T.IntegerType()),
        T.StructField("comb", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("widths", T.ArrayType(T.IntegerType())),
        T.StructField("activations", T.ArrayType(T.StringType())),
        T.StructField("eta", T.DoubleType()),
        T.StructField("decay", T.DoubleType()),
        T.StructField("momentum", T.DoubleType()),
        T.StructField("training_error", T.DoubleType()),
        T.StructField("validation_error", T.DoubleType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)


def results_frame(spark, results) -> DataFrame:
    rows = []
    for r in results:
        c = r.candidate
        _, train_mse, _, _ = r.last("train")
        _, _, val_mee, _ = r.last("validation")
        rows.append((c.meta["seed"], c.meta["stage"], c.meta["arch_idx"], c.meta["comb"],
                     c.model_id, list(c.widths), list(c.activations), c.eta, c.decay, c.momentum,
                     _num(train_mse), _num(val_mee), int(r.epochs), r.status))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def stage_winners(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-architecture winners and the overall winner of each (seed, stage)."""
    per_arch = search.best_per_architecture(results)
    per_arch = per_arch.join(
        results.select("run_id", "training_error", "activations"), "run_id"
    )
    overall = search.best_overall(per_arch, decimals=None).join(
        results.select("run_id", "training_error", "activations", "comb"), "run_id"
    )
    return per_arch, overall


def append_winners(spark, data_dir, per_arch: DataFrame, dataset: str, space_id: int) -> None:
    """Append per-architecture winners to the jobs' own search table, keyed by run and arch."""
    rows = per_arch.select(
        F.concat_ws("/", F.lit("jobs"), F.lit(dataset), F.lit(f"space{space_id}"),
                    F.concat(F.lit("seed"), F.col("seed").cast("string")),
                    F.col("stage")).alias("log_file"),
        F.col("arch_idx").alias("line_no"),
        "stage", "comb", "eta", "decay", "momentum", "validation_error", "training_error",
        "seed", "widths", "activations",
    )
    append_new(spark, rows, table_path(spark, data_dir, "search_winners"), ["log_file", "line_no"],
               ["stage"])


def evaluate_grid(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                  space_id: int = 4, seed: int = 1) -> DataFrame:
    """Train every candidate of a search space and record final errors and status."""
    space = _space(spark, data_dir, space_id)
    cands = _candidates(_grid_rows(spark, data_dir, space_id), seed, dataset, space, "grid")
    split = split_examples(spark, data_dir, dataset)
    results = train(search_rows(split, dataset), cands, regression_config(keep_curves=False))
    frame = results_frame(spark, results).cache()
    per_arch, _ = stage_winners(frame)
    append_winners(spark, data_dir, per_arch, dataset, space_id)
    out = frame.select(
        "arch_idx", "comb", "training_error", "validation_error", "epochs",
        F.when(F.col("status") == "finished", F.lit("ok")).otherwise(F.col("status"))
        .alias("status"),
    )
    rows = out.collect()  # one for each candidate
    frame.unpersist()
    return spark.createDataFrame(rows, out.schema)


def _refined_grid(spark, winners: DataFrame) -> dict:
    """Refined (arch_idx, comb, widths, eta, decay, momentum) rows per seed."""
    archs = search.refine_architectures(winners.select("seed", "widths"))
    params = search.refine_parameters(winners.select("seed", "eta", "decay", "momentum"))
    grid = archs.join(params, "seed").select(
        "seed", "arch_idx", "comb", "widths", "eta", "decay", "momentum")
    out: dict = {}
    for r in grid.collect():
        out.setdefault(int(r["seed"]), []).append(r)
    return out


def search_stages(spark, data_dir, seeds, dataset, space_id, split=None):
    """Coarse then refined search for every seed, each stage in one training call.

    Returns ``{seed: winner row}`` (refined stage) and the coarse winners frame.
    """
    space = _space(spark, data_dir, space_id)
    split = split if split is not None else split_examples(spark, data_dir, dataset)
    prepared = search_rows(split, dataset)
    grid = _grid_rows(spark, data_dir, space_id)
    coarse = [c for s in seeds for c in _candidates(grid, s, dataset, space, "coarse")]
    coarse_res = results_frame(spark, train(prepared, coarse, regression_config(keep_curves=False))).cache()
    per_arch, overall = stage_winners(coarse_res)
    append_winners(spark, data_dir, per_arch, dataset, space_id)
    refined_grid = _refined_grid(spark, overall)
    refined = [c for s, rows in refined_grid.items()
               for c in _candidates(rows, s, dataset, space, "refined")]
    refined_res = results_frame(spark, train(prepared, refined, regression_config(keep_curves=False))).cache()
    per_arch_r, overall_r = stage_winners(refined_res)
    append_winners(spark, data_dir, per_arch_r, dataset, space_id)
    winners = {int(r["seed"]): r for r in overall_r.collect()}
    coarse_best = {int(r["seed"]): r for r in overall.collect()}
    coarse_res.unpersist()
    refined_res.unpersist()
    return winners, coarse_best, space


def coarse_to_fine_search(spark: SparkSession, data_dir: str, seed: int = 1,
                          dataset: str = DEFAULT_DATASET, space_id: int = DEFAULT_SPACE) -> DataFrame:
    """Coarse grid, then a refined grid around its winner; the refined winner."""
    winners, _, _ = search_stages(spark, data_dir, [seed], dataset, space_id)
    rows = [(int(s), list(w["widths"]), w["eta"], w["decay"], w["momentum"],
             w["validation_error"], w["training_error"]) for s, w in winners.items()]
    return spark.createDataFrame(
        rows, "seed bigint, widths array<int>, eta double, decay double, momentum double, "
              "validation_error double, training_error double")


def refit_candidates(seed, dataset, widths, activations, eta, decay, momentum, epochs,
                     tolerance, weight_range, groups=("fit", "all")):
    out = []
    for g in groups:
        tag = "" if g == "fit" else "retrained"
        mid = _model_id("refit" if g == "fit" else "retrained", dataset, seed, widths,
                        activations, eta, decay, momentum, epochs)
        out.append(Candidate(mid, g, int(seed), tuple(widths), tuple(activations), float(eta),
                             float(decay), float(momentum), epochs, tolerance, weight_range,
                             meta={"seed": int(seed), "tag": tag, "set": g}))
    return out


def refit_rows(split: DataFrame) -> DataFrame:
    """Trainer input for refits, every row once per group.

    Group 'fit' fits on training plus validation rows and monitors the test rows;
    group 'all' fits on every row.
    """
    return split.select(
        F.explode(F.array(F.lit("fit"), F.lit("all"))).alias("group"),
        F.col("split").alias("role"),
        F.col("features").alias("x"),
        F.col("target").alias("y"),
    ).select(
        "group", "role",
        ((F.col("group") == "all") | (F.col("role") != feat.TEST)).alias("fit"),
        "x", "y",
    )


def refit_from_initial(spark: SparkSession, data_dir: str, seed: int = 1,
                       dataset: str = DEFAULT_DATASET, widths=DEFAULT_WIDTHS,
                       activations=DEFAULT_ACTIVATIONS, eta: float = 0.08, decay: float = 0.001,
                       momentum: float = 0.7, epochs: int = 1000, tolerance: float = 0.01,
                       weight_range: float = 0.7) -> DataFrame:
    """Retrain a configuration from its initial weights on train + validation; errors.

    The refit model is stored in the registry with tag ''.
    """
    split = split_examples(spark, data_dir, dataset)
    cand = refit_candidates(seed, dataset, widths, activations, eta, decay, momentum, epochs,
                            tolerance, weight_range, groups=("fit",))
    res = train(refit_rows(split).filter(F.col("group") == "fit"), cand,
                regression_config())[0]
    save_models(spark, _registry_dir(spark, data_dir),
                [(res.candidate.model_id, seed, "", res.network(), weight_range)])
    n_f, mse_f, mee_f, _ = res.last("fit")
    n_t, mse_t, mee_t, _ = res.last("test")
    rows = [("fit", int(n_f), _num(mse_f), _num(mee_f), int(res.epochs)),
            ("test", int(n_t), _num(mse_t), _num(mee_t), int(res.epochs))]
    return spark.createDataFrame(rows, "split string, n bigint, mse double, mee double, epochs int")


# ------------------------------------------------------------------ trials

TRIAL_SCHEMA = T.StructType(
    [
        T.StructField("seed", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("space_id", T.IntegerType()),
        T.StructField("widths", T.ArrayType(T.IntegerType())),
        T.StructField("activations", T.ArrayType(T.StringType())),
        T.StructField("eta", T.DoubleType()),
        T.StructField("decay", T.DoubleType()),
        T.StructField("momentum", T.DoubleType()),
        T.StructField("training_error", T.DoubleType()),
        T.StructField("validation_error", T.DoubleType()),
        T.StructField("test_error", T.DoubleType()),
        T.StructField("training_mee", T.DoubleType()),
        T.StructField("epochs_fit", T.IntegerType()),
        T.StructField("epochs_all", T.IntegerType()),
    ]
)


def run_trials(spark: SparkSession, data_dir: str, seeds, dataset: str = DEFAULT_DATASET,
               space_id: int = DEFAULT_SPACE):
    """Regression trials for many seeds in lockstep.

    Search stages and refits of all seeds share their training scans. Returns
    ``({seed: record tuple}, {seed: failure message})``. Finished trials are appended
    to the trial table and their two models stored in the registry.
    """
    seeds = sorted({int(s) for s in seeds})
    failures: dict[int, str] = {}
    if not seeds:
        return {}, failures
    split = split_examples(spark, data_dir, dataset).cache()
    try:
        winners, _, space = search_stages(spark, data_dir, seeds, dataset, space_id, split)
        for s in seeds:
            if s not in winners:
                failures[s] = "no candidate reached a finite validation error"
        cands = []
        for s, w in winners.items():
            cands += refit_candidates(s, dataset, tuple(w["widths"]), tuple(w["activations"]),
                                      w["eta"], w["decay"], w["momentum"], 2 * space.max_epochs,
                                      space.tolerance, space.weight_range)
        results = train(refit_rows(split), cands, regression_config(keep_curves=False)) if cands else []
    finally:
        split.unpersist()
    by_seed: dict[int, dict] = {}
    for r in results:
        by_seed.setdefault(r.candidate.meta["seed"], {})[r.candidate.meta["set"]] = r
    records, entries = {}, []
    for s, fits in by_seed.items():
        w = winners[s]
        refit, full = fits["fit"], fits["all"]
        _, _, test_mee, _ = refit.last("test")
        _, train_mse, train_mee, _ = full.last("fit")
        errs = (_num(train_mse), _num(w["validation_error"]), _num(test_mee))
        if any(e is None or not math.isfinite(e) for e in errs):
            failures[s] = "refit errors are not finite"
            continue
        records[s] = (s, dataset, space_id, list(w["widths"]), list(w["activations"]),
                      w["eta"], w["decay"], w["momentum"], errs[0], errs[1], errs[2],
                      _num(train_mee), int(refit.epochs), int(full.epochs))
        entries += [(refit.candidate.model_id, s, "", refit.network(), space.weight_range),
                    (full.candidate.model_id, s, "retrained", full.network(), space.weight_range)]
    if entries:
        save_models(spark, _registry_dir(spark, data_dir), entries)
    if records:
        append_new(spark, spark.createDataFrame(list(records.values()), TRIAL_SCHEMA),
                   table_path(spark, data_dir, "trial_results"), ["seed", "dataset", "space_id"])
    return records, failures


def regression_trial(spark: SparkSession, data_dir: str, seed: int = 1,
                     dataset: str = DEFAULT_DATASET, space_id: int = DEFAULT_SPACE) -> DataFrame:
    """Split, search coarse to fine, refit and test, refit on all rows, store and log."""
    records, failures = run_trials(spark, data_dir, [seed], dataset, space_id)
    if seed not in records:
        raise RuntimeError(f"trial for seed {seed} failed: {failures.get(seed)}")
    r = records[seed]
    return spark.createDataFrame(
        [(r[0], r[1], r[3], r[5], r[6], r[7], r[8], r[9], r[10])],
        "seed bigint, dataset string, widths array<int>, eta double, decay double, "
        "momentum double, training_error double, validation_error double, test_error double",
    )


SEEDS_PER_WAVE_CONF = "neurospan.trials.seedsPerWave"


def seeds_per_wave(spark: SparkSession) -> int:
    """Seeds trained together in one wave of ``multi_seed_trials``.

    A wave must offer enough candidates to keep every core busy, yet stay small
    enough that a stop loses little finished work: by default one seed per core of the
    cluster, so a wave of a 27-combination, 3-architecture space has 81 candidates per core.
    """
    conf = spark.conf.get(SEEDS_PER_WAVE_CONF, "")
    if conf:
        return max(1, int(conf))
    return spark.sparkContext.defaultParallelism


def _run_wave(spark, data_dir, wave, dataset, space_id):
    """Trials of a wave; if it fails as a whole, its seeds run one by one, so that only those
    that fail themselves are reported."""
    try:
        return run_trials(spark, data_dir, wave, dataset, space_id)
    except Exception as exc:
        if len(wave) == 1:
            return {}, {wave[0]: f"{type(exc).__name__}: {exc}"[:500]}
    records, failures = {}, {}
    for seed in wave:
        done, failed = _run_wave(spark, data_dir, [seed], dataset, space_id)
        records.update(done)
        failures.update(failed)
    return records, failures


def multi_seed_trials(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                      space_id: int = DEFAULT_SPACE) -> DataFrame:
    """The regression trial for every distinct well-formed requested seed.

    Seeds run in waves (``seeds_per_wave``); every wave appends its trial records
    and stores its models before the next starts, so a stopped job resumes where it
    was: seeds with a stored 'ok' record are not retrained. A seed that fails is
    reported with a message and the others go on.
    """
    from neurospan.plans.logs import validated_requests
    from neurospan.sources.seeds import well_formed_seeds

    wanted = sorted(int(r["seed"]) for r in
                    well_formed_seeds(validated_requests(spark, data_dir)).collect())
    path = table_path(spark, data_dir, "trial_results")
    stored = read_table_or_none(spark, path)
    done = {}
    if stored is not None and wanted:
        prev = stored.filter(
            (F.col("dataset") == dataset) & (F.col("space_id") == space_id)
            & F.col("seed").isin(wanted)
        ).collect()
        done = {int(r["seed"]): (r["training_error"], r["validation_error"], r["test_error"])
                for r in prev}
    todo = [s for s in wanted if s not in done]
    failures: dict[int, str] = {}
    size = seeds_per_wave(spark)
    for lo in range(0, len(todo), size):
        wave = todo[lo:lo + size]
        records, failed = _run_wave(spark, data_dir, wave, dataset, space_id)
        done.update({s: (r[8], r[9], r[10]) for s, r in records.items()})
        failures.update(failed)
    rows = []
    for s in wanted:
        if s in done:
            rows.append((s, "ok", *done[s], None))
        else:
            rows.append((s, "failed", None, None, None, failures.get(s, "not run")))
    return spark.createDataFrame(
        rows, "seed bigint, status string, training_error double, validation_error double, "
              "test_error double, message string")
