"""DeepFM click model (Guo et al., IJCAI 2017) trained data-parallel on Spark.

The network is a factorization machine over sparse-field embeddings plus a
perceptron over the concatenated embeddings and dense inputs; each hidden
block is Linear, BatchNorm, ReLU and Dropout. Forward and backward passes are
written in NumPy and run inside ``mapInArrow`` tasks: every epoch each
partition takes Adam steps over its own rows starting from the broadcast
weights, and the partitions' weights are then averaged by row count (local
SGD). The average is built on the executors, block by block, so that one copy of
the weights reaches the driver however many partitions there are; training rows
never leave the executors.
"""

from __future__ import annotations

import io
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BN_EPS = 1e-5
BN_MOMENTUM = 0.1


class Spec:
    """Sparse fields with vocabulary sizes (unknown code included), dense count and layers."""

    def __init__(self, fields: list[tuple[str, int]], n_dense: int, dim: int = 8,
                 hidden: tuple[int, ...] = (256, 128, 64), dropout: float = 0.3):
        self.fields, self.n_dense, self.dim = list(fields), n_dense, dim
        self.hidden, self.dropout = tuple(hidden), dropout
        self.offsets = np.cumsum([0] + [v for _, v in self.fields])[:-1].tolist()
        self.total = int(sum(v for _, v in self.fields))

    def as_dict(self) -> dict:
        return {"fields": self.fields, "n_dense": self.n_dense, "dim": self.dim, "hidden": list(self.hidden),
                "dropout": self.dropout}


def init_params(spec: Spec, seed: int = 42) -> dict[str, np.ndarray]:
    """Embeddings N(0, 0.01); linear layers Xavier-uniform; BatchNorm at identity."""
    rng = np.random.default_rng(seed)
    p = {"emb": rng.normal(0.0, 0.01, (spec.total, spec.dim)), "lin": np.zeros(spec.total),
         "wd": np.zeros(spec.n_dense), "b": np.zeros(1)}
    width = len(spec.fields) * spec.dim + spec.n_dense
    for i, h in enumerate(spec.hidden):
        lim = math.sqrt(6.0 / (width + h))
        p[f"W{i}"] = rng.uniform(-lim, lim, (width, h))
        p[f"c{i}"] = np.zeros(h)
        p[f"g{i}"] = np.ones(h)
        p[f"be{i}"] = np.zeros(h)
        p[f"rm{i}"] = np.zeros(h)
        p[f"rv{i}"] = np.ones(h)
        width = h
    lim = math.sqrt(6.0 / (width + 1))
    p["Wo"] = rng.uniform(-lim, lim, (width, 1))
    p["bo"] = np.zeros(1)
    return p


def single(params: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The weights in single precision, which takes half the time."""
    return {name: value.astype(np.float32) for name, value in params.items()}


def _running(name: str) -> bool:
    return name.startswith("rm") or name.startswith("rv")


def _kept(shape: tuple[int, int], dropout: float, rng) -> np.ndarray:
    """Which units dropout leaves."""
    return rng.random(shape, np.float32) >= dropout


def forward(p, spec: Spec, idx, dense, train: bool, rng=None, fm_only: bool = False):
    n, ones = len(idx), np.ones(len(idx), p["emb"].dtype)
    e = p["emb"].take(idx, axis=0)
    lin = p["b"][0] + p["lin"][idx].sum(1) + dense @ p["wd"]
    s = np.einsum("nfd->nd", e)
    fm = 0.5 * (np.einsum("nd,nd->n", s, s) - np.einsum("nfd,nfd->n", e, e))
    cache = {"e": e, "s": s, "idx": idx, "layers": []}
    h = np.concatenate([e.reshape(n, -1), dense], axis=1)
    grown = 1.0 / (1.0 - spec.dropout)
    for i in range(len(spec.hidden)):
        if not train:
            # Fixed statistics are a part of the weights.
            scale = p[f"g{i}"] / np.sqrt(p[f"rv{i}"] + BN_EPS)
            h = h @ (p[f"W{i}"] * scale)
            h += (p[f"c{i}"] - p[f"rm{i}"]) * scale + p[f"be{i}"]
            np.maximum(h, 0, out=h)
            continue
        z = h @ p[f"W{i}"]
        # The mean of the products is the product of the mean, which has fewer numbers to add up.
        mu = (ones @ h / n) @ p[f"W{i}"]
        z -= mu
        var = np.einsum("ij,ij->j", z, z) / n
        p[f"rm{i}"] = (1 - BN_MOMENTUM) * p[f"rm{i}"] + BN_MOMENTUM * (mu + p[f"c{i}"])
        p[f"rv{i}"] = (1 - BN_MOMENTUM) * p[f"rv{i}"] + BN_MOMENTUM * var * (n / max(n - 1, 1))
        inv = 1.0 / np.sqrt(var + BN_EPS)
        # What dropout leaves is scaled up; that is done to the few numbers of a unit, not to every row.
        out = z * (p[f"g{i}"] * inv * grown)
        out += p[f"be{i}"] * grown
        passed = out > 0
        if spec.dropout > 0:
            passed &= _kept(out.shape, spec.dropout, rng)
        passed = passed.astype(out.dtype)
        out *= passed
        cache["layers"].append((h, z, inv, passed))
        h = out
    deep = (h @ p["Wo"])[:, 0] + p["bo"][0]
    cache["h_last"] = h
    logit = lin + (0.0 if fm_only else fm) + deep
    return logit, cache, lin, fm, deep


def backward(p, spec: Spec, cache, dlogit, dense):
    g, n, nf = {}, len(dlogit), len(spec.fields)
    ones, grown = np.ones(n, dlogit.dtype), 1.0 / (1.0 - spec.dropout)
    g["b"] = g["bo"] = dlogit.sum(keepdims=True)
    g["lin"] = np.bincount(cache["idx"].ravel(), np.repeat(dlogit, nf), spec.total)
    g["wd"] = dense.T @ dlogit
    de = dlogit[:, None, None] * (cache["s"][:, None, :] - cache["e"])
    g["Wo"] = cache["h_last"].T @ dlogit[:, None]
    dh = dlogit[:, None] @ p["Wo"].T
    for i in reversed(range(len(spec.hidden))):
        h_prev, z, inv, passed = cache["layers"][i]
        dh *= passed
        along, total = np.einsum("ij,ij->j", dh, z), ones @ dh
        g[f"g{i}"] = along * inv * grown
        g[f"be{i}"] = total * grown
        # z is overwritten: no later step needs it.
        z *= along * inv * inv / n
        dh -= z
        dh -= total / n
        dh *= p[f"g{i}"] * inv * grown
        g[f"W{i}"] = h_prev.T @ dh
        # Taking off the batch mean undoes any shift.
        g[f"c{i}"] = np.zeros_like(p[f"c{i}"])
        dh = dh @ p[f"W{i}"].T
    de += dh[:, : nf * spec.dim].reshape(n, nf, spec.dim)
    cells = cache["idx"][:, :, None] * spec.dim + np.arange(spec.dim)
    g["emb"] = np.bincount(cells.ravel(), de.ravel(), spec.total * spec.dim)
    return g


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -60, 60)))


#: Weights that a step updates at once. More, with their moments, don't fit into a core's cache.
STEP_NUMBERS = 16_384


def adam_steps(p, spec: Spec, idx, dense, y, lr: float, batch: int, rng):
    """Mini-batch Adam over one shard, in the precision of the weights; returns the sum of
    its rows' losses."""
    b1, b2, eps = 0.9, 0.999, 1e-8
    # All weights lie in one array, so that a step updates them in a few pieces.
    names = [k for k in p if not _running(k)]
    flat = np.concatenate([p[k].ravel() for k in names])
    parts = np.split(flat, np.cumsum([p[k].size for k in names])[:-1])
    p.update({k: part.reshape(p[k].shape) for k, part in zip(names, parts)})
    gradient, m, v = (np.zeros_like(flat) for _ in range(3))
    pieces = [[a[start:start + STEP_NUMBERS] for a in (flat, gradient, m, v)] for start in range(0, len(flat), STEP_NUMBERS)]
    change = np.empty_like(flat[:STEP_NUMBERS])
    order = rng.permutation(len(y))
    total = 0.0
    # Batch statistics need two rows, so a last single one goes with those before it.
    starts = [start for start in range(0, len(y), batch) if start == 0 or start < len(y) - 1]
    for t, (start, end) in enumerate(zip(starts, [*starts[1:], len(y)]), 1):
        sel = order[start:end]
        logit, cache, *_ = forward(p, spec, idx[sel], dense[sel], True, rng)
        prob = sigmoid(logit)
        q = np.clip(prob, 1e-7, 1 - 1e-7)
        total += float(-(y[sel] * np.log(q) + (1 - y[sel]) * np.log(1 - q)).sum())
        g = backward(p, spec, cache, (prob - y[sel]) / len(sel), dense[sel])
        np.concatenate([g[k].ravel() for k in names], out=gradient, casting="same_kind")
        # m and v are kept without their factors 1 - b1 and 1 - b2, which the rate and eps take in.
        spread = math.sqrt((1 - b2) / (1 - b2 ** t))
        rate = lr * (1 - b1) / (1 - b1 ** t) / spread
        for weights, slope, first, second in pieces:
            first *= b1
            first += slope
            slope *= slope
            second *= b2
            second += slope
            step = np.sqrt(second, out=change[:len(second)])
            step += eps / spread
            np.divide(first, step, out=step)
            step *= rate
            weights -= step
    return total


def pack(p: dict) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **p)
    return buf.getvalue()


def unpack(b: bytes) -> dict:
    with np.load(io.BytesIO(b)) as z:
        return {k: z[k].copy() for k in z.files}


def _arrays(batch, n_fields, n_dense):
    idx = np.stack([batch.column(f"i{j}").to_numpy(zero_copy_only=False) for j in range(n_fields)], axis=1)
    dense = np.stack([batch.column(f"d{j}").to_numpy(zero_copy_only=False) for j in range(n_dense)], axis=1) \
        if n_dense else np.zeros((batch.num_rows, 0))
    return idx.astype(np.int64), dense.astype(np.float64)


#: Numbers in a block of weights.
BLOCK_NUMBERS = 16_384
TRAIN_OUT = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("block", T.IntegerType()), T.StructField("rows", T.LongType()),
                          T.StructField("loss_sum", T.DoubleType()), T.StructField("weights", T.BinaryType())])


def _block(run: int, number: int, rows: int, loss_sum: float, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([run], pa.int32()), pa.array([number], pa.int32()), pa.array([rows], pa.int64()), pa.array([loss_sum]), pa.array([weights.tobytes()])],
        names=TRAIN_OUT.names)


def _add_blocks(batches):
    """Sum up the rows of every run's block, which follow each other."""
    key, rows, loss_sum, weights = None, 0, 0.0, None
    for batch in batches:
        for r in batch.to_pylist():
            part = np.frombuffer(r["weights"])
            if (r["run"], r["block"]) == key:
                rows, loss_sum, weights = rows + r["rows"], loss_sum + r["loss_sum"], weights + part
                continue
            if key is not None:
                yield _block(*key, rows, loss_sum, weights)
            key, rows, loss_sum, weights = (r["run"], r["block"]), r["rows"], r["loss_sum"], part
    if key is not None:
        yield _block(*key, rows, loss_sum, weights)


def _train_shard(run: int, weights: Broadcast, spec: Spec, names: list[str], lr: float, batch: int, seed: int, shards: int):
    def train(batches):
        from pyspark import TaskContext
        p = unpack(weights.value)
        # Shard numbers repeat for every run, so a run doesn't depend on those beside it.
        rng = np.random.default_rng(seed * 100_003 + TaskContext.get().partitionId() % shards)
        idx_parts, dense_parts, y_parts = [], [], []
        for b in batches:
            i, d = _arrays(b, len(spec.fields), spec.n_dense)
            idx_parts.append(i)
            dense_parts.append(d)
            y_parts.append(b.column("label").to_numpy(zero_copy_only=False).astype(np.float64))
        if not y_parts:
            return
        # Weights are averaged in double precision.
        p = single(p)
        idx, dense, y = np.concatenate(idx_parts), np.concatenate(dense_parts, dtype=np.float32), np.concatenate(y_parts, dtype=np.float32)
        loss = adam_steps(p, spec, idx, dense, y, lr, batch, rng)
        flat = np.concatenate([p[name].ravel() for name in names], dtype=np.float64) * len(y)
        for number, start in enumerate(range(0, len(flat), BLOCK_NUMBERS)):
            yield _block(run, number, len(y), loss, flat[start:start + BLOCK_NUMBERS])

    return train


def train_epochs(rows: DataFrame, runs: list[tuple[Spec, dict, float]], batch: int, seed: int) -> list[tuple[dict, float]]:
    """One data-parallel epoch of several models, each with its weights and rate, in one
    Spark job: a task trains one model on one shard. Returns per model the row-weighted
    averaged weights and the row-weighted loss."""
    sc, shards = rows.sparkSession.sparkContext, rows.rdd.getNumPartitions()
    sent = [sc.broadcast(pack(params)) for _, params, _ in runs]
    trained = reduce(DataFrame.union, [
        rows.mapInArrow(_train_shard(run, weights, spec, list(params), lr, batch, seed, shards), TRAIN_OUT)
        for run, (weights, (spec, params, lr)) in enumerate(zip(sent, runs))])
    if shards > 1:
        trained = trained.repartition("run", "block").sortWithinPartitions("run", "block").mapInArrow(_add_blocks, TRAIN_OUT)
    blocks = sorted(trained.collect(), key=lambda r: (r["run"], r["block"]))
    for weights in sent:
        weights.unpersist()
    out = []
    for run, (_, params, _) in enumerate(runs):
        own = [r for r in blocks if r["run"] == run]
        total = own[0]["rows"]
        flat = np.concatenate([np.frombuffer(r["weights"]) for r in own]) / total
        ends = np.cumsum([value.size for value in params.values()])
        out.append(({name: part.reshape(params[name].shape) for name, part in zip(params, np.split(flat, ends[:-1]))},
                    own[0]["loss_sum"] / total))
    return out


def train_epoch(rows: DataFrame, spec: Spec, params: dict, lr: float, batch: int, seed: int) -> tuple[dict, float]:
    """``train_epochs`` for one model."""
    return train_epochs(rows, [(spec, params, lr)], batch, seed)[0]


#: Rows scored at once. The layers of more rows don't fit into a core's cache.
ROWS_AT_ONCE = 512
SCORE_OUT = T.StructType([T.StructField("impression_id", T.LongType()), T.StructField("click", T.IntegerType()),
                          T.StructField("score", T.DoubleType()), T.StructField("score_no_fm", T.DoubleType())])


def score_rows(rows: DataFrame, spec: Spec, params: dict) -> DataFrame:
    """Eval-mode scores of every row (impression_id, click, score, score without
    the pairwise term), in the precision of the weights; they are broadcast once, rows
    stream through Arrow."""
    bc = rows.sparkSession.sparkContext.broadcast(pack(params))
    nf, nd = len(spec.fields), spec.n_dense

    def run(batches):
        p = unpack(bc.value)
        for b in batches:
            i, d = _arrays(b, nf, nd)
            d = d.astype(p["emb"].dtype)
            logit, no_fm = np.empty(len(i)), np.empty(len(i))
            for start in range(0, len(i), ROWS_AT_ONCE):
                part = slice(start, start + ROWS_AT_ONCE)
                logit[part], _, lin, _, deep = forward(p, spec, i[part], d[part], False)
                no_fm[part] = lin + deep
            yield pa.RecordBatch.from_arrays(
                [b.column("impression_id"), b.column("click"), pa.array(sigmoid(logit)),
                 pa.array(sigmoid(no_fm))], names=["impression_id", "click", "score", "score_no_fm"])

    return rows.mapInArrow(run, SCORE_OUT)


def weight_tables(spark, spec: Spec, params: dict) -> tuple[DataFrame, DataFrame]:
    """Weights as tables: embeddings(field, idx, w, v) and layers(name, row, values)."""
    emb_rows = []
    for (name, size), off in zip(spec.fields, spec.offsets):
        for j in range(size):
            emb_rows.append((name, j, float(params["lin"][off + j]), [float(x) for x in params["emb"][off + j]]))
    emb = spark.createDataFrame(emb_rows, "field string, idx int, w double, v array<double>")
    layer_rows = []
    for k, v in params.items():
        if k in ("emb", "lin"):
            continue
        arr = np.atleast_2d(v) if v.ndim <= 2 else v
        for r, row in enumerate(arr):
            layer_rows.append((k, r, [float(x) for x in np.atleast_1d(row)]))
    layers = spark.createDataFrame(layer_rows, "name string, row int, values array<double>")
    return emb, layers


def load_weights(embeddings: DataFrame, layers: DataFrame, spec: Spec) -> dict[str, np.ndarray]:
    """The weights that ``weight_tables`` made tables of."""
    shapes = {name: value.shape for name, value in init_params(spec).items()}
    params = {name: np.zeros(shape) for name, shape in shapes.items()}
    offsets = {name: offset for (name, _), offset in zip(spec.fields, spec.offsets)}
    for r in embeddings.collect():
        params["lin"][offsets[r["field"]] + r["idx"]] = r["w"]
        params["emb"][offsets[r["field"]] + r["idx"]] = r["v"]
    for r in layers.collect():
        if len(shapes[r["name"]]) == 2:
            params[r["name"]][r["row"]] = r["values"]
        else:
            params[r["name"]][:] = r["values"]
    return params
