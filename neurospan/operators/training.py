"""Data-parallel full-batch training of many networks at once.

Every training call trains a set of *candidates* (seed x architecture x learning
rate x decay x momentum x row group) on one prepared table with columns

    group string   which candidates use the row (a dataset, a concept, a refit set)
    role  string   which metric the row reports to (for example train / validation)
    fit   boolean  whether the row is in the gradient (and in the scaler fit)
    x, y  array<double>
    times long             optional: how many equal rows this one stands for

If a group's rows fit in one task and there are candidates for every core, the candidates are dealt out to tasks, each task gets the rows
of its candidates, and there it trains them to the end (``operators.fitting``). So one Spark job
trains all of them, whatever the number of epochs, and a lost task is simply run again.

For larger groups, and for groups of some size if most cores would be idle, each epoch is a Spark job of its own over the persisted rows, for all
candidates at once: each task sums up its rows' parts of the gradients, a shuffle adds these up
if there are many tasks, and the driver makes the step. An epoch over so many rows takes far
longer than starting a job. Both ways give the same results up to summation order.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from neurospan.context import checkpoint_dir
from neurospan.functions import activations as acts
from neurospan.functions.weights import n_params
from neurospan.operators.arrow import list_column_to_matrix
from neurospan.operators.features import bounded_broadcast, fit_scaler, valid_vector
from neurospan.operators.fitting import (
    Candidate, FitResult, History, TrainConfig, TrainingRows, fit_network, stop_reason,
)
from neurospan.operators.network import Scaler

CHUNK_VALUES = 1 << 17          # values per partial-sum chunk (1 MiB)
DIRECT_REDUCE_PARTITIONS = 64    # above this many scan tasks, sum partials with a shuffle
REDUCE_TASKS = 8                 # tasks that sum partials when the number of scan tasks is unknown
TENSOR_BUDGET = 1 << 16          # elements per candidates x rows x units intermediate, few enough for the cache
WORK_PER_TASK = 2e7              # multiply-adds per task and epoch when sizing the scan
ROWS_PER_TASK = 1 << 18          # rows per task for large tables
SPREADS = ("candidates", "epochs")
TASK_ROWS = 1 << 20              # rows of a group that one task can train on alone
SHARED_ROWS = 1 << 16            # rows of a group from which idle cores are worth a job for each epoch

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.IntegerType(), False),
        T.StructField("chunk", T.IntegerType(), False),
        T.StructField("data", T.BinaryType(), False),
    ]
)


# ------------------------------------------------------------------ NumPy kernel


def _forward(ws, names, x):
    """Stacked forward pass. ``ws[l]`` is ``(C, units, inputs + 1)``; ``x`` is ``(rows, n)``."""
    h = x[None, :, :]
    zs, hs = [], [h]
    for w, name in zip(ws, names):
        z = np.matmul(h, np.swapaxes(w[:, :, 1:], 1, 2)) + w[:, None, :, 0]
        h = acts.numpy_pair(name).value(z)
        zs.append(z)
        hs.append(h)
    return zs, hs


def _gradient(ws, names, zs, hs, y):
    """Summed descent direction of half the squared error, per candidate and layer."""
    n_layers = len(ws)
    delta = (y[None, :, :] - hs[-1]) * acts.numpy_pair(names[-1]).derivative_at(zs[-1], hs[-1])
    grads = [None] * n_layers
    for layer in range(n_layers - 1, -1, -1):
        h_in = hs[layer]
        gw = np.matmul(np.swapaxes(delta, 1, 2), h_in)
        gb = delta.sum(axis=1)
        if gw.shape[0] != delta.shape[0]:
            gw = np.broadcast_to(gw, (delta.shape[0],) + gw.shape[1:])
        grads[layer] = np.concatenate([gb[:, :, None], gw], axis=2)
        if layer > 0:
            back = np.matmul(delta, ws[layer][:, :, 1:])
            delta = back * acts.numpy_pair(names[layer - 1]).derivative_at(zs[layer - 1],
                                                                           hs[layer])
    return grads


PACKED = "group string, x binary, y binary, role binary, fit binary"


def packed_rows(data: DataFrame, cfg: TrainConfig) -> DataFrame:
    """The complete rows of each group in blocks of a few thousand, which tasks read without
    converting them again in each epoch."""
    role_index = {role: i for i, role in enumerate(cfg.roles)}

    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = pc.dictionary_encode(batch["group"])
            codes = groups.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            roles = np.array([role_index.get(v, -1) for v in batch["role"].to_pylist()], dtype=np.int64)
            fit = batch["fit"].to_numpy(zero_copy_only=False).astype(bool)
            x, valid_x = list_column_to_matrix(batch["x"], cfg.n_inputs)
            y, valid_y = list_column_to_matrix(batch["y"], cfg.n_outputs)
            blocks = []
            for code, group in enumerate(groups.dictionary.to_pylist()):
                own = (codes == code) & valid_x & valid_y
                if own.any():
                    blocks.append((group, *(v[own].tobytes() for v in (x, y, roles, fit))))
            if blocks:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*blocks), [pa.string()] + [pa.binary()] * 4)],
                    names=["group", "x", "y", "role", "fit"])

    return data.select("group", "role", "fit", "x", "y").mapInArrow(pack, PACKED)


def _epoch_kernel(payload):
    buckets = payload["buckets"]
    scalers = payload["scalers"]
    n_roles = len(payload["roles"]) + 1  # last slot: all fit rows
    n_x, n_y = payload["n_x"], payload["n_y"]
    threshold = payload["threshold"]
    custom = payload["custom"]
    by_group = defaultdict(list)
    for b_id, b in buckets.items():
        by_group[b["group"]].append(b_id)

    def kernel(batches):
        for name, pair in custom.items():
            acts._CUSTOM.setdefault(name, pair)
        acc = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for g, *packed in zip(*(batch[c].to_pylist() for c in ("group", "x", "y", "role", "fit"))):
                if g not in by_group:
                    continue
                x, y, r, f = map(np.frombuffer, packed, (np.float64, np.float64, np.int64, bool))
                x, y = x.reshape(-1, n_x), y.reshape(-1, n_y)
                sc = scalers.get(g)
                if sc is not None:
                    xm, xs, ym, ys = sc
                    x = (x - xm) / xs
                    y_scaled = (y - ym) / ys
                else:
                    y_scaled = y
                for b_id in by_group[g]:
                    b = buckets[b_id]
                    w_now, w_look, names = b["w"], b["w_look"], b["acts"]
                    c = w_now[0].shape[0]
                    widest = max(w.shape[1] for w in w_now)
                    step = max(8, int(TENSOR_BUDGET // max(1, c * widest)))
                    st = acc.get(b_id)
                    if st is None:
                        st = {
                            "counts": np.zeros(n_roles),
                            "stats": np.zeros((c, n_roles, 3)),
                            "grads": [np.zeros_like(w) for w in w_now] if b["grad"] else [],
                        }
                        acc[b_id] = st
                    for lo in range(0, x.shape[0], step):
                        xc, yc, ysc = x[lo:lo + step], y[lo:lo + step], y_scaled[lo:lo + step]
                        rc, fc = r[lo:lo + step], f[lo:lo + step]
                        zs, hs = _forward(w_now, names, xc)
                        pred = hs[-1]
                        if sc is not None:
                            pred = pred * ys + ym
                        err = yc[None] - pred
                        sq = np.einsum("cbk,cbk->cb", err, err)
                        eu = np.sqrt(sq)
                        if n_y == 1:
                            label = (pred[:, :, 0] >= threshold).astype(np.float64)
                            good = (label == yc[None, :, 0]).astype(np.float64)
                        else:
                            good = np.zeros_like(sq)
                        for ri in range(n_roles):
                            m = fc if ri == n_roles - 1 else (rc == ri)
                            if not m.any():
                                continue
                            st["counts"][ri] += m.sum()
                            st["stats"][:, ri, 0] += sq[:, m].sum(axis=1)
                            st["stats"][:, ri, 1] += eu[:, m].sum(axis=1)
                            st["stats"][:, ri, 2] += good[:, m].sum(axis=1)
                        if b["grad"] and fc.any():
                            if w_look is None:
                                if fc.all():
                                    gz, gh = zs, hs
                                else:
                                    gz = [z[:, fc] for z in zs]
                                    gh = [hs[0][:, fc]] + [h[:, fc] for h in hs[1:]]
                            else:
                                gz, gh = _forward(w_look, names, xc[fc])
                            grads = _gradient(w_look if w_look is not None else w_now,
                                              names, gz, gh, ysc[fc])
                            for layer, gl in enumerate(grads):
                                st["grads"][layer] += gl
        out_b, out_c, out_d = [], [], []
        for b_id, st in acc.items():
            flat = np.concatenate(
                [st["counts"], st["stats"].reshape(-1)] + [g.reshape(-1) for g in st["grads"]]
            )
            for ci, lo in enumerate(range(0, flat.size, CHUNK_VALUES)):
                out_b.append(b_id)
                out_c.append(ci)
                out_d.append(flat[lo:lo + CHUNK_VALUES].tobytes())
        if out_b:
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_b, pa.int32()), pa.array(out_c, pa.int32()),
                 pa.array(out_d, pa.binary())],
                names=["bucket", "chunk", "data"],
            )

    return kernel


def _sum_partials_kernel(batches):
    sums = {}
    for batch in batches:
        bs = batch.column("bucket").to_pylist()
        cs = batch.column("chunk").to_pylist()
        ds = batch.column("data").to_pylist()
        for b, c, d in zip(bs, cs, ds):
            v = np.frombuffer(d, dtype=np.float64)
            key = (b, c)
            if key in sums:
                sums[key] = sums[key] + v
            else:
                sums[key] = v.copy()
    if sums:
        keys = list(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
             pa.array([sums[k].tobytes() for k in keys], pa.binary())],
            names=["bucket", "chunk", "data"],
        )


# ------------------------------------------------------------------ driver loop


class _Bucket:
    def __init__(self, b_id, group, widths, names, members: list[Candidate], inits):
        self.id = b_id
        self.group = group
        self.widths = widths
        self.names = names
        self.members = members
        self.w = [np.stack([init[layer] for init in inits]) for layer in range(len(widths))]
        self.v = [np.zeros_like(w) for w in self.w]
        self.inits = inits
        self.eta = np.array([m.eta for m in members], dtype=np.float64)
        self.decay = np.array([m.decay for m in members], dtype=np.float64)
        self.mom = np.array([m.momentum for m in members], dtype=np.float64)
        self.history = [[] for _ in members]

    def look_ahead(self):
        if all(not v.any() for v in self.v) or not self.mom.any():
            return None
        m = self.mom[:, None, None]
        return [w + m * v for w, v in zip(self.w, self.v)]

    def keep(self, mask):
        self.members = [m for m, k in zip(self.members, mask) if k]
        self.inits = [i for i, k in zip(self.inits, mask) if k]
        self.history = [h for h, k in zip(self.history, mask) if k]
        self.w = [w[mask] for w in self.w]
        self.v = [v[mask] for v in self.v]
        self.eta, self.decay, self.mom = self.eta[mask], self.decay[mask], self.mom[mask]


def _scan_partitions(rows: int, work: float, parallelism: int) -> int:
    by_work = math.ceil(work / WORK_PER_TASK)
    by_rows = math.ceil(rows / ROWS_PER_TASK)
    cap_small = max(1, rows // 32)
    return max(1, min(max(by_work, by_rows), max(by_rows, parallelism * 4), cap_small))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint, and keep in memory."""
    checkpoint_dir(df.sparkSession)
    out = df.checkpoint(eager=True)
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def train(
    prepared: DataFrame,
    candidates: Sequence[Candidate],
    cfg: TrainConfig,
    scalers: dict[str, Scaler] | None = None,
    spread: str | None = None,
) -> list[FitResult]:
    """Train all candidates on ``prepared``; returns one result per candidate, in order.

    ``spread`` says whether each of ``"candidates"`` is trained in one task, or each of the
    ``"epochs"`` is a job that shares out the rows. By default, the number of rows of a group
    decides. Results are the same up to summation order. Rows with ``times`` are few, so their
    candidates are trained in tasks; they can't be standardized.
    """
    if spread not in (None, *SPREADS):
        raise ValueError(f"spread must be one of {SPREADS}")
    columns = ["group", "role", "fit", "x", "y"]
    if "times" in prepared.columns:
        if cfg.standardize or spread == "epochs":
            raise ValueError("rows with times are trained in tasks and without a scaler")
        columns, spread = [*columns, "times"], "candidates"
    if not candidates:
        return []
    # counts, scaler and training all read the prepared rows: keep them
    # (memory, then local disk) so the work that prepares them runs once
    data = prepared.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _train_prepared(data, candidates, cfg, scalers, spread)
    finally:
        data.unpersist()


def _train_prepared(data, candidates, cfg, scalers, spread):
    """Counts, scaler and training over persisted rows."""
    counts, fit_groups = defaultdict(int), set()
    for r in data.groupBy("group", "fit").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["group"]] += r["n"]
        if r["fit"]:
            fit_groups.add(r["group"])
    for c in candidates:
        if c.group not in fit_groups:
            raise ValueError(f"candidate {c.model_id}: group {c.group!r} has no fit rows")
    if not cfg.standardize:
        scalers = {}
    elif scalers is None:
        scalers = _fitted_scalers(data, cfg)
    cores = data.sparkSession.sparkContext.defaultParallelism
    ways = defaultdict(list)
    for i, c in enumerate(candidates):
        ways[spread or chosen_spread(counts[c.group], len(candidates), cores)].append(i)
    results = {}
    for way, chosen in ways.items():
        fit = _train_in_tasks if way == "candidates" else _train_by_epochs
        results.update(zip(chosen, fit(data, [candidates[i] for i in chosen], cfg, scalers, counts)))
    return [results[i] for i in range(len(candidates))]


def chosen_spread(rows: int, n_candidates: int, cores: int) -> str:
    """How candidates are trained on a group of ``rows``: few of them leave cores idle unless the
    rows are shared out."""
    return "candidates" if rows <= (TASK_ROWS if n_candidates >= cores else min(TASK_ROWS, SHARED_ROWS)) else "epochs"


def _fitted_scalers(data: DataFrame, cfg: TrainConfig) -> dict[str, Scaler]:
    """A scaler for each group, from the rows it trains on."""
    fitted = fit_scaler(_trainable(data, cfg), ["group"], cfg.n_inputs, cfg.n_outputs, "x", "y")
    return {r["group"]: Scaler.from_row(r) for r in fitted.collect()}


def _train_by_epochs(data, candidates, cfg, scalers, counts) -> list[FitResult]:
    """One Spark job for each epoch."""
    rows = sum(counts.values())
    work = rows * sum(3 * n_params(cfg.n_inputs, c.widths) for c in candidates)
    parts = _scan_partitions(rows, work, data.sparkSession.sparkContext.defaultParallelism)
    cached = materialize(packed_rows(data.repartition(parts), cfg))
    try:
        reducers = parts // 16 if parts > DIRECT_REDUCE_PARTITIONS else 0
        return _train_loop(_distributed_scan(cached, reducers), candidates, cfg, scalers)
    finally:
        cached.unpersist()


def _trainable(data: DataFrame, cfg: TrainConfig) -> DataFrame:
    """Fit rows the kernel trains on: complete, finite feature and target vectors."""
    return data.filter(F.col("fit") & valid_vector(F.col("x"), cfg.n_inputs)
                       & valid_vector(F.col("y"), cfg.n_outputs))


def _sum_rows(rows, sums):
    for b, c, d in rows:
        v = np.frombuffer(d, dtype=np.float64)
        key = (b, c)
        sums[key] = sums[key] + v if key in sums else v.copy()
    return sums


def _distributed_scan(cached: DataFrame, reducers: int):
    """One Spark job per epoch: every task sums its rows' partials, ``reducers`` tasks add these up
    if there are any, and the driver adds what is left."""

    def scan(payload):
        partials = cached.mapInArrow(_epoch_kernel(payload), PARTIAL_SCHEMA)
        if reducers:
            partials = partials.repartition(reducers, "bucket", "chunk").mapInArrow(
                _sum_partials_kernel, PARTIAL_SCHEMA
            )
        return _sum_rows(((r["bucket"], r["chunk"], r["data"]) for r in partials.collect()), {})

    return scan


RESULT_SCHEMA = "idx int, result binary"


def _dealt_candidates(candidates: Sequence[Candidate], cfg: TrainConfig, counts: dict[str, int],
                      parallelism: int) -> list[list[int]]:
    """Indexes of the candidates of each task: runs of a group's candidates, so that few tasks need
    the same rows. A long task that starts last is waited for, so a group's widest networks come first,
    and the four rounds of tasks, one task for every core in each, get less and less work."""
    order = sorted(range(len(candidates)), key=lambda i: (candidates[i].group, candidates[i].widths), reverse=True)
    work = np.cumsum([
        (counts[candidates[i].group] + 100) * n_params(cfg.n_inputs, candidates[i].widths)
        * (candidates[i].max_epochs + 1.0) for i in order
    ])
    shares = np.repeat([0.4, 0.3, 0.2, 0.1], parallelism) / parallelism
    cuts = np.searchsorted(work, work[-1] * np.cumsum(shares)[:-1], side="right")
    return [[order[i] for i in run] for run in np.split(np.arange(len(order)), cuts) if len(run)]


def _train_in_tasks(data: DataFrame, candidates: list[Candidate], cfg: TrainConfig,
                    scalers: dict[str, Scaler], counts: dict[str, int]) -> list[FitResult]:
    """One Spark job, in which each task trains its own candidates on all of their rows."""
    spark = data.sparkSession
    dealt = _dealt_candidates(candidates, cfg, counts, spark.sparkContext.defaultParallelism)
    places = {(candidates[i].group, task) for task, run in enumerate(dealt) for i in run}
    needed = spark.createDataFrame(sorted(places), "group string, task int")
    custom = acts.custom_pairs({n for c in candidates for n in c.activations})
    role_index = {role: i for i, role in enumerate(cfg.roles)}
    pool = spark.sparkContext.broadcast(candidates)

    def kernel(batches):
        for name, pair in custom.items():
            acts._CUSTOM.setdefault(name, pair)
        held, mine = defaultdict(list), []
        for batch in batches:
            if not batch.num_rows:
                continue
            mine = dealt[batch["task"][0].as_py()]
            x, valid_x = list_column_to_matrix(batch["x"], cfg.n_inputs)
            y, valid_y = list_column_to_matrix(batch["y"], cfg.n_outputs)
            roles = np.array([role_index.get(r, -1) for r in batch["role"].to_pylist()])
            fit = batch["fit"].to_numpy(zero_copy_only=False).astype(bool)
            times = [batch["times"].to_numpy()] if "times" in batch.schema.names else []
            groups = batch["group"].to_numpy(zero_copy_only=False)
            for group in set(groups):
                own = (groups == group) & valid_x & valid_y
                held[group].append([v[own] for v in (x, y, roles, fit, *times)])
        prepared = {}
        for i in mine:
            candidate = pool.value[i]
            group = candidate.group
            if group not in prepared:
                parts = [np.concatenate(p) for p in zip(*held.pop(group))]
                prepared = {group: TrainingRows(*parts[:4], scalers.get(group), cfg, *parts[4:])}
            result = pickle.dumps(fit_network(candidate, prepared[group]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int32()), pa.array([result], pa.binary())], names=["idx", "result"])

    try:
        rows = data.join(bounded_broadcast(needed), "group").repartitionById(len(dealt), "task")
        out = rows.mapInArrow(kernel, RESULT_SCHEMA).collect()
    finally:
        pool.unpersist()
    by_index = {r["idx"]: pickle.loads(r["result"]) for r in out}
    return [by_index[i] for i in range(len(candidates))]


def _train_loop(scan, candidates, cfg, scalers):
    roles = {r: i for i, r in enumerate(cfg.roles)}
    role_names = list(cfg.roles) + ["fit"]
    n_roles = len(role_names)
    keyed = defaultdict(list)
    for c in candidates:
        keyed[(c.group, tuple(c.widths), tuple(c.activations))].append(c)
    buckets = {}
    for b_id, ((group, widths, names), members) in enumerate(keyed.items()):
        inits = [
            m.initial(cfg.n_inputs) for m in members
        ]
        buckets[b_id] = _Bucket(b_id, group, widths, names, members, inits)
    sc_payload = {
        g: (s.x_mean, Scaler.safe(s.x_std), s.y_mean, Scaler.safe(s.y_std))
        for g, s in scalers.items()
    }
    custom = acts.custom_pairs({n for c in candidates for n in c.activations})
    results: dict[str, FitResult] = {}
    epoch = 0
    while buckets:
        looks = {}
        payload_buckets = {}
        for b_id, b in buckets.items():
            max_e = max(m.max_epochs for m in b.members)
            need_grad = epoch < max_e
            look = b.look_ahead() if need_grad else None
            looks[b_id] = look
            payload_buckets[b_id] = {
                "group": b.group, "acts": b.names, "w": b.w, "w_look": look, "grad": need_grad,
            }
        payload = {
            "buckets": payload_buckets, "scalers": sc_payload, "roles": roles,
            "n_x": cfg.n_inputs, "n_y": cfg.n_outputs, "threshold": cfg.threshold,
            "custom": custom,
        }
        sums = scan(payload)
        for b_id in list(buckets):
            b = buckets[b_id]
            c = len(b.members)
            chunks = sorted(k[1] for k in sums if k[0] == b_id)
            flat = np.concatenate([sums[(b_id, ci)] for ci in chunks]) if chunks else None
            grad_size = sum(w.size for w in b.w) if payload_buckets[b_id]["grad"] else 0
            expected = n_roles + c * n_roles * 3 + grad_size
            if flat is None:
                flat = np.zeros(expected)
            if flat.size != expected:
                raise RuntimeError("partial sums have an unexpected size")
            n_by_role = flat[:n_roles]
            stats = flat[n_roles:n_roles + c * n_roles * 3].reshape(c, n_roles, 3)
            grads, off = [], n_roles + c * n_roles * 3
            if grad_size:
                for w in b.w:
                    grads.append(flat[off:off + w.size].reshape(w.shape))
                    off += w.size
            keep = np.ones(c, dtype=bool)
            statuses = [None] * c
            for k, m in enumerate(b.members):
                rec = {}
                for ri, rname in enumerate(role_names):
                    n = n_by_role[ri]
                    if n > 0:
                        rec[rname] = (n, stats[k, ri, 0] / n, stats[k, ri, 1] / n,
                                      stats[k, ri, 2] / n)
                    else:
                        rec[rname] = (0.0, float("nan"), float("nan"), float("nan"))
                b.history[k].append(rec)
                previous = b.history[k][-2]["fit"][1] if epoch else None
                statuses[k] = stop_reason(epoch, previous, rec["fit"][1], m, cfg)
                if statuses[k] is not None:
                    keep[k] = False
                    results[m.model_id] = FitResult(
                        m, b.inits[k], [w[k].copy() for w in b.w], scalers.get(m.group),
                        epoch, statuses[k],
                        History(cfg.roles, np.array([
                            list(r.values()) for r in b.history[k][0 if cfg.keep_curves else -1:]])),
                        [v[k].copy() for v in b.v],
                    )
            if keep.any() and grads:
                n_fit = n_by_role[-1]
                scale = 1.0 / n_fit if cfg.mean_gradient else 1.0
                eta = b.eta[:, None, None]
                dec = b.decay[:, None, None]
                mom = b.mom[:, None, None]
                look = looks[b_id]
                for layer in range(len(b.w)):
                    w_look = look[layer] if look is not None else b.w[layer]
                    step = eta * grads[layer] * scale
                    decay_term = dec * b.w[layer]
                    b.w[layer] = w_look + step - decay_term
                    b.v[layer] = mom * b.v[layer] + step
            if not keep.all():
                if keep.any():
                    b.keep(keep)
                else:
                    del buckets[b_id]
        epoch += 1
    return [results[c.model_id] for c in candidates]


# ------------------------------------------------------------------ result tables


def curves_frame(spark, results: Sequence[FitResult], roles: Sequence[str]) -> DataFrame:
    """Long table ``model_id, epoch, split, n, mse, mee, accuracy`` of all histories."""
    rows = []
    for res in results:
        for e, rec in enumerate(map(res.history.__getitem__, range(len(res.history)))):
            for role in roles:
                n, mse, mee, accu = rec[role]
                rows.append((res.candidate.model_id, e, role, int(n), _f(mse), _f(mee), _f(accu)))
    schema = T.StructType(
        [
            T.StructField("model_id", T.StringType()),
            T.StructField("epoch", T.IntegerType()),
            T.StructField("split", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("mse", T.DoubleType()),
            T.StructField("mee", T.DoubleType()),
            T.StructField("accuracy", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _f(v):
    return None if v is None else float(v)


def weights_frame(spark, model_id: str, layers: Sequence[np.ndarray], extra=None) -> DataFrame:
    """Long table ``layer, unit, input, weight`` (plus constant columns) of one network."""
    rows = []
    for layer, w in enumerate(layers):
        for u in range(w.shape[0]):
            for i in range(w.shape[1]):
                rows.append((layer, u, i, float(w[u, i])))
    schema = "layer int, unit int, input int, weight double"
    df = spark.createDataFrame(rows, schema)
    for k, v in (extra or {}).items():
        df = df.withColumn(k, F.lit(v))
    return df


# ------------------------------------------------------------------ single passes


def summed_gradients(prepared: DataFrame, candidates: Sequence[Candidate], cfg: TrainConfig,
                     scalers: dict[str, Scaler] | None = None):
    """One scan: per candidate, the number of fit rows and the summed gradient at its
    initial weights (standardized units, not divided by the row count).

    The prepared rows are kept (memory, then disk) while the scaler and the gradient
    scan read them, so the work that prepares them runs once.
    """
    data = prepared.select("group", "role", "fit", "x", "y").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        return _summed_gradients_of(data, candidates, cfg, scalers)
    finally:
        data.unpersist()


def _summed_gradients_of(data, candidates, cfg, scalers):
    if cfg.standardize and scalers is None:
        scalers = _fitted_scalers(data, cfg)
    scalers = scalers if cfg.standardize else {}
    roles = {r: i for i, r in enumerate(cfg.roles)}
    n_roles = len(roles) + 1
    payload_buckets, inits = {}, {}
    for b_id, c in enumerate(candidates):
        init = c.initial(cfg.n_inputs)
        inits[b_id] = init
        payload_buckets[b_id] = {"group": c.group, "acts": tuple(c.activations),
                                 "w": [w[None] for w in init], "w_look": None, "grad": True}
    payload = {
        "buckets": payload_buckets,
        "scalers": {g: (s.x_mean, Scaler.safe(s.x_std), s.y_mean, Scaler.safe(s.y_std))
                    for g, s in scalers.items()},
        "roles": roles, "n_x": cfg.n_inputs, "n_y": cfg.n_outputs,
        "threshold": cfg.threshold,
        "custom": acts.custom_pairs({n for c in candidates for n in c.activations}),
    }
    sums = _distributed_scan(packed_rows(data, cfg), REDUCE_TASKS)(payload)
    out = []
    for b_id, c in enumerate(candidates):
        chunks = sorted(k[1] for k in sums if k[0] == b_id)
        flat = np.concatenate([sums[(b_id, ci)] for ci in chunks])
        off = n_roles + n_roles * 3
        grads = []
        for w in inits[b_id]:
            grads.append(flat[off:off + w.size].reshape(w.shape))
            off += w.size
        out.append((flat[n_roles - 1], inits[b_id], grads, scalers.get(c.group)))
    return out


ROW_GRADIENT_SCHEMA = T.StructType(
    [
        T.StructField("datanumber", T.LongType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("input", T.IntegerType()),
        T.StructField("gradient", T.DoubleType()),
    ]
)


def row_gradient_table(standardized: DataFrame, layers: Sequence[np.ndarray],
                       names: Sequence[str], n_x: int, n_y: int) -> DataFrame:
    """Per-example gradients ``(datanumber, layer, unit, input, gradient)``.

    ``standardized`` has ``datanumber`` and already standardized ``x`` and ``y``.
    Each row's gradient of weight (l, u, i) is ``delta_l[u] * a_i`` with ``a_0 = 1``.
    """
    ws = [np.asarray(w, dtype=np.float64)[None] for w in layers]
    names = tuple(names)

    def kernel(batches):
        for batch in batches:
            x, vx = list_column_to_matrix(batch.column("x"), n_x)
            y, vy = list_column_to_matrix(batch.column("y"), n_y)
            ok = np.flatnonzero(vx & vy)
            if len(ok) == 0:
                continue
            ids = batch.column("datanumber").to_numpy(zero_copy_only=False)[ok]
            zs, hs = _forward(ws, names, x[ok])
            delta = (y[ok][None] - hs[-1]) * acts.numpy_pair(names[-1]).derivative(zs[-1])
            per_layer = [None] * len(ws)
            for layer in range(len(ws) - 1, -1, -1):
                a = hs[layer][0] if hs[layer].shape[0] == 1 else hs[layer][0]
                a1 = np.concatenate([np.ones((a.shape[0], 1)), a], axis=1)
                per_layer[layer] = delta[0][:, :, None] * a1[:, None, :]
                if layer > 0:
                    delta = np.matmul(delta, ws[layer][:, :, 1:]) * acts.numpy_pair(
                        names[layer - 1]).derivative(zs[layer - 1])
            cols = {"datanumber": [], "layer": [], "unit": [], "input": [], "gradient": []}
            for layer, g in enumerate(per_layer):
                b, u, i = g.shape
                cols["datanumber"].append(np.repeat(ids, u * i))
                cols["layer"].append(np.full(b * u * i, layer, dtype=np.int32))
                cols["unit"].append(np.tile(np.repeat(np.arange(u, dtype=np.int32), i), b))
                cols["input"].append(np.tile(np.arange(i, dtype=np.int32), b * u))
                cols["gradient"].append(g.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(cols["datanumber"]).astype(np.int64)),
                 pa.array(np.concatenate(cols["layer"])), pa.array(np.concatenate(cols["unit"])),
                 pa.array(np.concatenate(cols["input"])),
                 pa.array(np.concatenate(cols["gradient"]))],
                names=["datanumber", "layer", "unit", "input", "gradient"],
            )

    return standardized.select("datanumber", "x", "y").mapInArrow(kernel, ROW_GRADIENT_SCHEMA)
