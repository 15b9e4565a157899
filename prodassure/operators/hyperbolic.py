"""Hyperbolic (Arps) decline fit per unit: q(t) = qi / (1 + b*di*t)^(1/b).

The rate is linear in the model, so for given (di, b) the best ``qi`` is
``sum(q*f) / sum(f*f)`` with ``f = (1 + b*di*t)^(-1/b)`` and the squared
error is ``sum(q^2) - sum(q*f)^2 / sum(f*f)``. The search over (log di, b) is
coarse-to-fine: a grid over the whole box, then rounds of a 5 x 5 grid
around the best point with halving steps. As in the exponential fit, each
round is one distributed aggregation over all fit points of all units: each
task sums its points for all candidates of their units, so that a unit with many
points is spread over all tasks and no row exists per point and candidate. Units of
bounded size run the same search vectorised in NumPy inside one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Optional

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodassure.operators.decline import BATCH_PRODUCTS, python_tasks, spread_points
from prodassure.operators.sizing import fits_broadcast
from prodassure.operators.unit_batches import per_unit_rows, whole_unit_frames
from prodassure.params import MIN_FIT_POINTS
from prodassure.sources.workspace import new_run_folder, write_and_read

# Search box: di from 1e-4 to 1 per month (log10 scale), exponent b from 0.05 to 1.
LOG_DI_MIN, LOG_DI_MAX = -4.0, 0.0
B_MIN, B_MAX = 0.05, 1.0
COARSE_LOG_DI, COARSE_B = 9, 6
REFINE_ROUNDS = 8


def _cands_grid(l0: Column, b0: Column, dl: Column, db: Column, n_l: int, n_b: int) -> Column:
    li = F.sequence(F.lit(0), F.lit(n_l - 1))
    bi = F.sequence(F.lit(0), F.lit(n_b - 1))
    return F.flatten(
        F.transform(
            li,
            lambda i: F.transform(
                bi,
                lambda j: F.struct(
                    F.least(F.greatest(l0 + i.cast("double") * dl, F.lit(LOG_DI_MIN)), F.lit(LOG_DI_MAX)).alias("l"),
                    F.least(F.greatest(b0 + j.cast("double") * db, F.lit(B_MIN)), F.lit(B_MAX)).alias("b"),
                ),
            ),
        )
    )


def _batch_sums(frames: Iterator[pd.DataFrame], candidates: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
    """A task's sums of q*f and f*f for every candidate of its points' units: one row per unit and candidate."""
    sums: dict[int, np.ndarray] = {}
    for frame in frames:
        for uid, unit in frame.groupby("uid"):
            found = _rate_sums(unit["t"].to_numpy(float), unit["q"].to_numpy(float), candidates[uid])
            sums[uid] = sums.get(uid, 0.0) + found
    for uid, (qf, ff) in sums.items():
        l, b = candidates[uid].T
        yield pd.DataFrame({"uid": uid, "i": np.arange(len(l)), "l": l, "b": b, "qf": qf, "ff": ff})


def _candidate_sums(points: DataFrame, state: DataFrame) -> DataFrame:
    """The sums for all candidates of a ``state`` small enough to travel with the tasks; points are never multiplied."""
    candidates = {row["uid"]: np.array(row["cands"], float) for row in state.select("uid", "cands").collect()}
    parts = points.select("uid", "t", "q").mapInPandas(
        lambda frames: _batch_sums(frames, candidates), "uid long, i int, l double, b double, qf double, ff double")
    return parts.groupBy("uid", "i", "l", "b").agg(F.sum("qf").alias("qf"), F.sum("ff").alias("ff"))


def _exploded_sums(points: DataFrame, state: DataFrame) -> DataFrame:
    """The same sums by a join, for more large units than a task can know of."""
    ex = points.join(state.select("uid", "cands"), "uid").select("uid", "t", "q", F.posexplode("cands").alias("i", "c"))
    di = F.pow(F.lit(10.0), F.col("c.l"))
    f = F.pow(F.lit(1.0) + F.col("c.b") * di * F.col("t"), -F.lit(1.0) / F.col("c.b"))
    ex = ex.select("uid", "i", "c.l", "c.b", "q", f.alias("f"))
    return ex.groupBy("uid", "i", "l", "b").agg(
        F.sum(F.col("q") * F.col("f")).alias("qf"), F.sum(F.col("f") * F.col("f")).alias("ff")
    )


def _best(points: DataFrame, state: DataFrame, small: bool) -> DataFrame:
    """Best candidate per unit: (uid, l, b) minimising the squared error."""
    sums = _candidate_sums(points, state) if small else _exploded_sums(points, state)
    score = -(F.col("qf") * F.col("qf")) / F.col("ff")
    best = sums.groupBy("uid").agg(F.min_by(F.struct("l", "b"), score).alias("c"))
    return best.select("uid", "c.l", "c.b")


# Per-unit fits run in Python workers that need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Units with at most this many points are fitted inside one task.
LOCAL_FIT_MAX_POINTS = 1_000_000

_MODEL_SCHEMA = "unit_key string, n_obs long, qi double, di double, b double, sse double, fit_status string"
_FIELDS = ("unit_key", "n_obs", "qi", "di", "b", "sse", "fit_status")


def _grid_points(l0: float, b0: float, dl: float, db: float, n_l: int, n_b: int) -> np.ndarray:
    ls = np.clip(l0 + dl * np.arange(n_l), LOG_DI_MIN, LOG_DI_MAX)
    bs = np.clip(b0 + db * np.arange(n_b), B_MIN, B_MAX)
    return np.array([(x, y) for x in ls for y in bs])


def _rate_sums(t: np.ndarray, q: np.ndarray, cands: np.ndarray) -> np.ndarray:
    """Sums of q*f and of f*f over one unit's points for every candidate (log di, b)."""
    b = cands[:, 1]
    slope, power = b * 10.0 ** cands[:, 0], -1.0 / b
    sums = np.zeros((2, len(cands)))
    step = max(1, BATCH_PRODUCTS // len(cands))
    for start in range(0, len(t), step):
        f = np.exp(np.log(1.0 + np.outer(slope, t[start : start + step])) * power[:, None])
        sums += f @ q[start : start + step], np.einsum("ij,ij->i", f, f)
    return sums


def _best_local(t: np.ndarray, q: np.ndarray, cands: np.ndarray) -> tuple[float, float]:
    qf, ff = _rate_sums(t, q, cands)
    i = int(np.argmin(-(qf * qf) / ff))
    return float(cands[i, 0]), float(cands[i, 1])


def _fit_unit_local(key, t: np.ndarray, q: np.ndarray, min_points: int, rounds: int) -> tuple:
    n = len(t)
    if n < min_points:
        return (key, n, None, None, None, None, "insufficient_data")
    dl = (LOG_DI_MAX - LOG_DI_MIN) / (COARSE_LOG_DI - 1)
    db = (B_MAX - B_MIN) / (COARSE_B - 1)
    l, b = _best_local(t, q, _grid_points(LOG_DI_MIN, B_MIN, dl, db, COARSE_LOG_DI, COARSE_B))
    for _ in range(rounds):
        dl, db = dl / 2, db / 2
        l, b = _best_local(t, q, _grid_points(l - 2 * dl, b - 2 * db, dl, db, 5, 5))
    di = 10.0**l
    f = (1.0 + b * di * t) ** (-1.0 / b)
    qi = float((q * f).sum() / (f * f).sum())
    sse = float(((q - qi * f) ** 2).sum())
    return (key, n, qi, di, b, sse, "ok")


def _fit_partition(batches, min_points: int, rounds: int):
    """Fit the units of one partition whose rows arrive sorted by unit, batch by batch."""
    def fit(key, t, q):
        return _fit_unit_local(key, t, q, min_points, rounds)

    return per_unit_rows(whole_unit_frames(batches), fit, list(_FIELDS))


def fit_hyperbolic(
    points: DataFrame,
    units: DataFrame,
    min_points: int = MIN_FIT_POINTS,
    rounds: int = REFINE_ROUNDS,
    folder: Optional[str] = None,
    local_max_points: int = LOCAL_FIT_MAX_POINTS,
) -> DataFrame:
    """Hyperbolic decline per unit: ``unit_key, n_obs, qi, di, b, sse, fit_status``.

    Units with at most ``local_max_points`` points are searched inside one
    task (points hash-partitioned and sorted by unit); larger units take the
    distributed rounds of ``fit_hyperbolic_distributed``.
    """
    spark = points.sparkSession
    folder = folder or new_run_folder(spark, "hyperbolic-fit")
    counts = write_and_read(points.groupBy("unit_key").agg(F.count(F.lit(1)).alias("_n")), f"{folder}/counts")
    stats = counts.agg(F.max("_n").alias("largest"), F.sum("_n").alias("points")).first()
    largest = stats["largest"] or 0
    routed = points.join(F.broadcast(counts) if fits_broadcast(counts) else counts, "unit_key")
    n_tasks = python_tasks(spark, stats["points"] or 0, rows_per_task=50_000)
    local = (
        routed.where(F.col("_n") <= F.lit(local_max_points))
        .select("unit_key", "t", "q")
        .repartition(n_tasks, "unit_key")
        .sortWithinPartitions("unit_key")
        .mapInPandas(lambda it: _fit_partition(it, min_points, rounds), schema=_MODEL_SCHEMA)
    )
    if largest > local_max_points:
        big = routed.where(F.col("_n") > F.lit(local_max_points)).select("unit_key", "t", "q")
        large_units = counts.where(F.col("_n") > F.lit(local_max_points)).select("unit_key")
        local = local.unionByName(
            fit_hyperbolic_distributed(big, large_units, min_points, rounds, f"{folder}/distributed")
            .where(F.col("qi").isNotNull())
        )
    out = units.select("unit_key").join(counts, "unit_key", "left").join(local.drop("n_obs"), "unit_key", "left")
    return out.select(
        "unit_key",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_obs"),
        "qi",
        "di",
        "b",
        "sse",
        F.coalesce(F.col("fit_status"), F.lit("insufficient_data")).alias("fit_status"),
    )


def fit_hyperbolic_distributed(
    points: DataFrame,
    units: DataFrame,
    min_points: int = MIN_FIT_POINTS,
    rounds: int = REFINE_ROUNDS,
    folder: Optional[str] = None,
) -> DataFrame:
    """Hyperbolic decline per unit, every search round a distributed aggregation."""
    spark = points.sparkSession
    folder = folder or new_run_folder(spark, "hyperbolic-fit")
    counts = points.groupBy("unit_key").agg(F.count(F.lit(1)).alias("n_obs"))
    ids = counts.where(F.col("n_obs") >= min_points).withColumn("uid", F.monotonically_increasing_id())
    ids = write_and_read(ids, f"{folder}/ids")
    small = fits_broadcast(ids)
    pts = points.join(F.broadcast(ids) if small else ids, "unit_key").select("uid", "t", "q")
    pts = write_and_read(spread_points(pts), f"{folder}/points")

    dl = (LOG_DI_MAX - LOG_DI_MIN) / (COARSE_LOG_DI - 1)
    db = (B_MAX - B_MIN) / (COARSE_B - 1)
    state = ids.select(
        "uid",
        _cands_grid(F.lit(LOG_DI_MIN), F.lit(B_MIN), F.lit(dl), F.lit(db), COARSE_LOG_DI, COARSE_B).alias("cands"),
    )
    best = write_and_read(_best(pts, state, small), f"{folder}/round-0")
    step_l, step_b = dl, db
    for r in range(rounds):
        step_l, step_b = step_l / 2, step_b / 2
        state = best.select(
            "uid",
            _cands_grid(F.col("l") - 2 * step_l, F.col("b") - 2 * step_b, F.lit(step_l), F.lit(step_b), 5, 5).alias("cands"),
        )
        best = write_and_read(_best(pts, state, small), f"{folder}/round-{r + 1}")

    di = F.pow(F.lit(10.0), F.col("l"))
    f = F.pow(F.lit(1.0) + F.col("b") * di * F.col("t"), -F.lit(1.0) / F.col("b"))
    rate = pts.join(F.broadcast(best) if small else best, "uid").groupBy("uid", "l", "b").agg(
        (F.sum(F.col("q") * f) / F.sum(f * f)).alias("qi")
    )
    rate = write_and_read(rate, f"{folder}/rate")
    sse = pts.join(F.broadcast(rate) if small else rate, "uid").groupBy("uid", "l", "b", "qi").agg(
        F.sum(F.pow(F.col("q") - F.col("qi") * f, 2)).alias("sse")
    )
    model = sse.join(ids.select("uid", "unit_key"), "uid").select(
        "unit_key", "qi", F.pow(F.lit(10.0), F.col("l")).alias("di"), "b", "sse"
    )
    out = units.select("unit_key").join(counts, "unit_key", "left").join(model, "unit_key", "left")
    return out.select(
        "unit_key",
        F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs"),
        "qi",
        "di",
        "b",
        "sse",
        F.when(F.col("qi").isNull(), F.lit("insufficient_data")).otherwise(F.lit("ok")).alias("fit_status"),
    )
