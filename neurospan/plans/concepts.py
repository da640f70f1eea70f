"""Jobs over categorical classification lines: parsing, encoding, classifiers."""

from __future__ import annotations

import itertools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurospan.context import read_table, table_path
from neurospan.operators import features as feat
from neurospan.operators import metrics
from neurospan.operators.network import Network, layers_from_rows, predict_keyed
from neurospan.operators.training import Candidate, TrainConfig, train
from neurospan.sources import concepts
from neurospan.sources.registry import save_models
from neurospan.sources.sinks import append_new, overwrite_partitions, with_markers, without_markers

CLASSIFIER_WIDTHS = (4, 1)
CLASSIFIER_ACTIVATIONS = ("Relu", "Sigmoid")
CLASSIFIER_RANGE = 0.1


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "concept_lines")


def parse_concept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the lines that parse; the others go to a quarantine table.

    Parsed rows are written partitioned by concept and file kind.
    """
    classified = concepts.classify_lines(_lines(spark, data_dir)).cache()
    try:
        parsed = classified.filter(F.col("reason").isNull()).select(
            "line_id", "concept", "file_kind", "target", *concepts.FEATURE_COLUMNS, "tag"
        )
        bad = classified.filter(F.col("reason").isNotNull()).select(
            "line_id", "concept", "file_kind", "reason", "line"
        )
        overwrite_partitions(with_markers(bad, classified, ["concept"]),
                             table_path(spark, data_dir, "concept_quarantine"), ["concept"])
        path = table_path(spark, data_dir, "concept_rows")
        # every kind of a delivered concept, also one that has no line left
        kinds = classified.select("concept").distinct().withColumn(
            "file_kind", F.explode(F.array(F.lit("train"), F.lit("test"))))
        overwrite_partitions(with_markers(parsed, kinds, ["concept", "file_kind"]), path,
                             ["concept", "file_kind"])
    finally:
        classified.unpersist()
    present = feat.bounded_broadcast(_lines(spark, data_dir).select("concept").distinct())
    return without_markers(spark.read.parquet(path), "line_id").join(present, "concept", "left_semi").select(
        "line_id", "concept", "file_kind", "target", *concepts.FEATURE_COLUMNS, "tag"
    )


def concept_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that does not parse, with one reason code."""
    return concepts.line_rejects(_lines(spark, data_dir))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator positions per observed level of each feature in each concept's training lines."""
    parsed = concepts.parse_lines(_lines(spark, data_dir))
    return concepts.fit_vocabulary(parsed).select("concept", "column", "level", "position")


def encoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # many lines fit in a small file, so they are dealt to all cores before they are parsed
    lines = _lines(spark, data_dir).repartition(spark.sparkContext.defaultParallelism)
    parsed = concepts.parse_lines(lines)
    return concepts.one_hot_encode(parsed, concepts.fit_vocabulary(parsed))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of every parsed line over its concept's vocabulary."""
    return encoded_lines(spark, data_dir)


def audit_labels(parsed: DataFrame) -> DataFrame:
    """Per concept and file kind, how far equal inputs have equal labels.

    Lines of a concept have the same input if their features are equal. Returns the number of
    ``lines``, of different ``inputs`` and of ``conflicting`` ones (with both labels), the
    ``best_accuracy`` that any classifier can reach on the lines, and the share of them whose input is
    ``seen`` in the other kind of files too. Lines are counted per input first, so hot inputs and
    large concepts are only summed up.
    """
    kinds = {"train": "test", "test": "train"}
    counts = [F.count_if((F.col("file_kind") == kind) & (F.col("target") == target)).alias(f"{kind}{target}")
              for kind in kinds for target in (0, 1)]
    per_input = parsed.groupBy("concept", *concepts.FEATURE_COLUMNS).agg(*counts)

    def of(kind: str):
        zeros, ones = F.col(f"{kind}0"), F.col(f"{kind}1")
        other = F.col(f"{kinds[kind]}0") + F.col(f"{kinds[kind]}1")
        return F.struct(F.lit(kind).alias("file_kind"), (zeros + ones).alias("n"), F.greatest(zeros, ones).alias("most"),
                        F.least(zeros, ones).alias("least"), F.when(other > 0, zeros + ones).otherwise(0).alias("again"))

    each = per_input.select("concept", F.explode(F.array(*map(of, kinds))).alias("i")).select("concept", "i.*").where("n > 0")
    return each.groupBy("concept", "file_kind").agg(
        F.sum("n").alias("lines"), F.count("*").alias("inputs"), F.count_if(F.col("least") > 0).alias("conflicting"),
        (F.sum("most") / F.sum("n")).alias("best_accuracy"), (F.sum("again") / F.sum("n")).alias("seen"))


def concept_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many inputs are labelled both ways, and how many lines repeat inputs of the other file
    kind, to judge what a classifier's accuracy is worth."""
    return audit_labels(concepts.parse_lines(_lines(spark, data_dir)))


def _vocab_sizes(spark, data_dir) -> dict[int, int]:
    vocab = concepts.fit_vocabulary(concepts.parse_lines(_lines(spark, data_dir)))
    return {r["concept"]: r["n"] for r in
            vocab.groupBy("concept").agg(F.count(F.lit(1)).alias("n")).collect()}


def _initial_scores(spark, data_dir, seed: int = 1) -> DataFrame:
    """Scores of the untrained classifier of each concept on its encoded lines."""
    sizes = _vocab_sizes(spark, data_dir)
    nets = {
        str(c): Network.initial(seed, n, CLASSIFIER_WIDTHS, CLASSIFIER_ACTIVATIONS,
                                CLASSIFIER_RANGE)
        for c, n in sizes.items()
    }
    enc = encoded_lines(spark, data_dir).withColumn("_key", F.col("concept").cast("string"))
    scored = predict_keyed(enc, "_key", nets, "indicators", "pred")
    return scored.withColumn("score", F.col("pred")[0]).drop("_key", "pred")


def zero_one_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared label differences after thresholding the untrained classifier's scores."""
    scored = _initial_scores(spark, data_dir)
    return metrics.zero_one_loss(scored, ["concept", "file_kind"], "label", "score")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines labelled right by the untrained classifier, per concept and file kind."""
    scored = _initial_scores(spark, data_dir)
    return metrics.accuracy(scored, ["concept", "file_kind"], "label", "score")


def counted_inputs(rows: DataFrame) -> DataFrame:
    """Each different training row once, with the number of ``times`` it occurs.

    Lines have six features of two to four levels, so a concept has at most 432 inputs, however many
    lines there are. Training on these gives the same sums as training on all lines.
    """
    return rows.groupBy("group", "role", "fit", "x", "y").agg(F.count("*").alias("times"))


def classification_trial(spark: SparkSession, data_dir: str, seed: int = 1,
                         epochs: int = 500) -> DataFrame:
    """Train a 17-4-1 ReLU/sigmoid classifier per concept and report train and test errors.

    All concepts train in the same scans (one candidate per concept). Each trained
    network is saved in the registry with tag ``concept_<c>``.
    """
    enc = encoded_lines(spark, data_dir)
    sizes = _vocab_sizes(spark, data_dir)
    prepared = enc.select(
        F.col("concept").cast("string").alias("group"),
        F.col("file_kind").alias("role"),
        (F.col("file_kind") == "train").alias("fit"),
        F.col("indicators").alias("x"),
        F.array(F.col("label")).alias("y"),
    )
    # Concepts whose training lines miss a level have shorter vocabularies; the
    # trainer needs one input width per call, so concepts train grouped by width.
    results = []
    for n_inputs in sorted(set(sizes.values())):
        group = sorted(c for c, n in sizes.items() if n == n_inputs)
        cands = [
            Candidate(f"classifier-c{c}-s{seed}", str(c), seed, CLASSIFIER_WIDTHS,
                      CLASSIFIER_ACTIVATIONS, 0.5, 0.0, 0.9, epochs, 0.0, CLASSIFIER_RANGE,
                      meta={"concept": c})
            for c in group
        ]
        cfg = TrainConfig(n_inputs, 1, ("train", "test"), standardize=False,
                          mean_gradient=True, divergence_limit=float("inf"))
        own = prepared.filter(F.col("group").isin(*[str(c) for c in group]))
        results.extend(train(counted_inputs(own), cands, cfg))
    save_models(
        spark,
        table_path(spark, data_dir, "registry"),
        [(r.candidate.model_id, seed, f"concept_{r.candidate.meta['concept']}", r.network(),
          CLASSIFIER_RANGE) for r in results],
    )
    rows = []
    for r in results:
        for split in ("train", "test"):
            n, mse, _mee, acc = r.last(split)
            rows.append((int(r.candidate.meta["concept"]), split, int(n), float(mse), float(acc)))
    return spark.createDataFrame(
        rows, "concept int, split string, n bigint, mse double, accuracy double"
    )


#: Candidates of a classifier search, in order of preference.
HIDDEN_WIDTHS, ETAS, DECAYS, MOMENTUMS = (4, 8), (0.1, 0.3, 0.5), (0.0, 0.0001, 0.001), (0.5, 0.7, 0.9)


def _train_by_inputs(rows: DataFrame, candidates: list[Candidate], sizes: dict[int, int]) -> list:
    """Train candidates of several concepts. Concepts whose lines miss a level have fewer inputs,
    and one call of the trainer takes one number of inputs."""
    results = []
    for n_inputs in sorted({sizes[c.meta["concept"]] for c in candidates}):
        own = [c for c in candidates if sizes[c.meta["concept"]] == n_inputs]
        cfg = TrainConfig(n_inputs, 1, ("train", "validation", "test"), standardize=False, keep_curves=False)
        results += train(counted_inputs(rows.filter(F.col("group").isin(*{c.group for c in own}))), own, cfg)
    return results


def search_classifiers(encoded: DataFrame, seed: int = 1, epochs: int = 500) -> tuple[list, list]:
    """For each concept, the network that labels held-out training lines best, trained again on all
    of its training lines.

    ``encoded`` has ``line_id``, ``concept``, ``file_kind``, ``indicators`` and ``label``. The first
    three quarters of a concept's training lines train, the rest validate. The highest validation
    accuracy wins, ties go to the earlier candidate. Returns the best fit of each concept and hidden
    width, and the refits; a concept without training or validation lines has none.
    """
    lines = feat.holdout_split(encoded.filter("file_kind = 'train'"), 0.75, 0.25, ["concept"], "line_id")
    role = F.when(F.col("split") == feat.TRAIN, F.lit("train")).otherwise(F.lit("validation"))
    group, y = F.col("concept").cast("string").alias("group"), F.array("label").alias("y")
    rows = lines.select(group, role.alias("role"), (role == "train").alias("fit"), F.col("indicators").alias("x"), y)
    found = lines.groupBy("concept").agg(
        F.max(F.size("indicators")).alias("n"), F.countDistinct(role).alias("roles")).filter("roles = 2").collect()
    sizes = {r["concept"]: r["n"] for r in found}
    grid = list(itertools.product(HIDDEN_WIDTHS, ETAS, DECAYS, MOMENTUMS))
    results = _train_by_inputs(rows, [
        Candidate(f"search-c{c}-{i}", str(c), seed, (hidden, 1), CLASSIFIER_ACTIVATIONS, eta, decay, momentum, epochs,
                  0.0, CLASSIFIER_RANGE, meta={"concept": c, "comb": i})
        for c in sorted(sizes) for i, (hidden, eta, decay, momentum) in enumerate(grid)
    ], sizes)
    best: dict = {}
    for r in sorted(results, key=lambda r: (-r.last("validation")[3], r.candidate.meta["comb"])):
        best.setdefault((r.candidate.meta["concept"], r.candidate.widths[0]), r)
    winners: dict = {}
    for (concept, _), r in best.items():
        winners.setdefault(concept, r)
    refit = encoded.select(group, F.col("file_kind").alias("role"), (F.col("file_kind") == "train").alias("fit"),
                           F.col("indicators").alias("x"), y)
    refits = _train_by_inputs(refit, [
        replace(r.candidate, model_id=f"refit-c{concept}",
                meta={**r.candidate.meta, "validation_accuracy": r.last("validation")[3]})
        for concept, r in sorted(winners.items())
    ], sizes)
    return list(best.values()), refits


def classifier_search(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """For each concept, search network size, learning rate, decay and momentum for the highest
    validation accuracy, then refit the winner and test it.

    The best fit of each hidden width is appended to the search log, with the share of wrong labels
    as its error.
    """
    best, refits = search_classifiers(encoded_lines(spark, data_dir), seed)
    logged = [
        (f"jobs/concept{c.meta['concept']}/seed{seed}/classifier", c.widths[0], "classifier", c.meta["comb"], c.eta,
         c.decay, c.momentum, 1 - r.last("validation")[3], 1 - r.last("train")[3], seed, list(c.widths), list(c.activations))
        for r in best for c in [r.candidate]
    ]
    log = spark.createDataFrame(
        logged, "log_file string, line_no int, stage string, comb int, eta double, decay double, momentum double, "
                "validation_error double, training_error double, seed long, widths array<int>, activations array<string>")
    append_new(spark, log, table_path(spark, data_dir, "search_winners"), ["log_file", "line_no"], ["stage"])
    rows = []
    for r in refits:
        c, (n_test, _, _, right) = r.candidate, r.last("test")
        rows.append((c.meta["concept"], c.widths[0], c.eta, c.decay, c.momentum, c.meta["validation_accuracy"],
                     right if n_test else None))
    return spark.createDataFrame(rows, "concept int, hidden_width int, eta double, decay double, momentum double, "
                                       "validation_accuracy double, test_accuracy double")


def current_classifiers(models: DataFrame, layers: DataFrame) -> dict[int, tuple[Network, list]]:
    """Each concept's latest stored classifier, with the (feature, level) of its inputs.

    Only these classifiers' rows are collected: one small network for each concept.
    """
    latest = models.groupBy("concept").agg(
        F.max_by(F.struct("model_id", "input_features", "input_levels", "widths", "activations"),
                 F.struct("saved_at", "model_id")).alias("m")
    ).select("concept", "m.*")
    stored = latest.collect()
    ids = [r["model_id"] for r in stored]
    weights: dict = {i: [] for i in ids}
    for row in layers.filter(F.col("model_id").isin(ids)).dropDuplicates(["model_id", "layer"]).collect():
        weights[row["model_id"]].append(row)
    found = {}
    for r in stored:
        inputs = list(zip(r["input_features"], r["input_levels"]))
        found[r["concept"]] = (
            Network(len(inputs), tuple(r["widths"]), tuple(r["activations"]),
                    layers_from_rows(weights[r["model_id"]]), model_id=r["model_id"]),
            inputs,
        )
    return found


def score_with_classifiers(parsed: DataFrame, classifiers: dict, threshold: float = 0.5) -> DataFrame:
    """Score parsed lines with their concept's classifier; ``predicted`` is 1 from ``threshold``.

    An input is 1 where the line has its level, else 0, also for levels without an input.
    Lines of a concept without a classifier have null ``model_id``, ``score`` and ``predicted``.
    """
    x, model = F.lit(None).cast("array<double>"), F.lit(None).cast("long")
    for concept, (network, inputs) in sorted(classifiers.items()):
        own = F.array(*[(F.col(concepts.FEATURE_COLUMNS[f - 1]) == level).cast("double")
                        for f, level in inputs])
        x = F.when(F.col("concept") == concept, own).otherwise(x)
        model = F.when(F.col("concept") == concept, F.lit(network.model_id)).otherwise(model)
    lines = parsed.select("line_id", "concept", "file_kind", model.alias("model_id"), "target", x.alias("x"))
    if classifiers:
        scored = predict_keyed(lines, "concept", {c: n for c, (n, _) in classifiers.items()}, "x", "out")
    else:
        scored = lines.withColumn("out", F.lit(None).cast("array<double>"))
    score = F.get("out", F.lit(0))
    return scored.select("line_id", "concept", "file_kind", "model_id", score.alias("score"),
                         (score >= threshold).cast("int").alias("predicted"), "target")


def score_concept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every parsed line with its concept's current stored classifier."""
    classifiers = current_classifiers(read_table(spark, data_dir, "concept_models"),
                                      read_table(spark, data_dir, "concept_model_layers"))
    return score_with_classifiers(concepts.parse_lines(_lines(spark, data_dir)), classifiers)
