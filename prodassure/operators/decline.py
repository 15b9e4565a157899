"""Exponential decline curves, ``q(t) = qi * exp(-di * t)``, fitted for every unit at once.

Fit points are a unit's returns with ``total_boe > 0`` at their original
``t_month``, so shut-ins leave gaps in the axis.

The least-squares fit (``fit_exponential``) is linear in ``qi``: for a given
decline ``d`` the best rate is ``sum(q*e) / sum(e*e)`` with ``e = exp(-d*t)``
(variable projection). What remains is a search in one dimension for the
decline, driven by the sign of

    g(d) = sum(q*e) * sum(t*e*e) - sum(t*q*e) * sum(e*e),

which is positive exactly where the squared error still falls as ``d`` grows.
The search starts at the log-linear warm start and walks downhill: one round
evaluates ``g`` at small steps on both sides to bracket the first sign
change, later rounds evaluate a grid inside the bracket, and the root is
interpolated in the final bracket. Every round is one distributed
aggregation over all fit points of all units: each batch of points is summed
for its units' candidates at once, so that no row exists per point and
candidate, and only (unit, candidate) sums are shuffled. A unit with a huge number of points is
therefore spread over every task instead of landing in one. The per-unit
search state is a small table, checkpointed every round.
"""

from __future__ import annotations

import sys
from collections.abc import Generator, Iterator
from typing import Optional

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodassure.operators.sizing import broadcast_if_small, fits_broadcast
from prodassure.operators.timeaxis import INDEXED_RETURNS_SQL
from prodassure.operators.unit_batches import unit_starts, whole_unit_tables
from prodassure.params import (
    DECLINE_LOWER_BOUND,
    DECLINE_UPPER_BOUND,
    FALLBACK_DI,
    FALLBACK_QI,
    LOG_EPSILON,
    LOGLINEAR_DECLINE_FLOOR,
    MIN_FIT_POINTS,
    WARM_START_DECLINE_FLOOR,
)
from prodassure.sources.workspace import new_run_folder, write_and_read

# The walk from the start d0: upwards each step is 2 % longer than the last
# position, downwards 1/64 of d0, so that it stops at the first minimum. With
# d0 >= 0.005 the upper bound 1 is reached within 268 steps, and 0 after 64.
UP_RATIO = 1.02
UP_STEPS = 268
DOWN_STEPS = 64
# Refinement rounds: interior grid points per round; guards sit this fraction
# of the Newton step either side of the Newton point; a bracket narrower than
# CONVERGED_WIDTH (relative) is final.
GRID_POINTS = 31
GUARD_FRACTION = 1e-3
CONVERGED_WIDTH = 1e-12
MAX_ROUNDS = 64

MODEL_COLUMNS = ("unit_key", "n_obs", "qi", "di", "sse", "fit_status")


def fit_points(indexed: DataFrame, time: str = "t_month") -> DataFrame:
    """(unit_key, t, q): returns with positive output at their place on the axis ``time``."""
    return indexed.where(F.col("total_boe") > 0).select(
        "unit_key", F.col(time).cast("double").alias("t"), F.col("total_boe").alias("q")
    )


def unit_list(indexed: DataFrame) -> DataFrame:
    return indexed.groupBy("unit_key").agg(F.count(F.lit(1)).alias("rows"))


def point_counts(indexed: DataFrame) -> DataFrame:
    """The number of fit points of every unit, 0 where it has none."""
    return indexed.groupBy("unit_key").agg(F.count_if(F.col("total_boe") > 0).alias("points"))


def fit_sample_sizes(indexed: DataFrame, min_points: int = MIN_FIT_POINTS) -> DataFrame:
    """Usable fit points per unit, their first and last position, and whether a fit is possible."""
    point = F.col("total_boe") > 0
    return (
        indexed.groupBy("unit_key")
        .agg(
            F.count(F.when(point, F.lit(1))).alias("n_obs"),
            F.min(F.when(point, F.col("t_month"))).alias("first_t"),
            F.max(F.when(point, F.col("t_month"))).alias("last_t"),
        )
        .withColumn("sufficient", F.col("n_obs") >= F.lit(min_points))
    )


def initial_estimates(points: DataFrame, min_points: int = MIN_FIT_POINTS) -> DataFrame:
    """Warm start per unit with enough points: peak rate and log-slope decline (no upper cap)."""
    est = points.groupBy("unit_key").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.max("q").alias("qi_0"),
        F.regr_slope(F.log(F.col("q") + F.lit(LOG_EPSILON)), F.col("t")).alias("slope"),
        F.min("t").alias("t_min"),
    )
    return est.where(F.col("n_obs") >= F.lit(min_points)).withColumn(
        "di_0", F.greatest(-F.col("slope"), F.lit(WARM_START_DECLINE_FLOOR))
    )


# Products of points and candidate declines that a task holds at once.
BATCH_PRODUCTS = 200_000
_SUMS = ("a", "b", "c", "dd", "bb", "cc")


def _batch_sums(frames: Iterator[pd.DataFrame], candidates: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
    """A task's sums for every candidate of its points' units: one row per unit and candidate, however many points."""
    total: dict[int, np.ndarray] = {}
    for frame in frames:
        for uid, unit in frame.groupby("uid"):
            d, sums = candidates[uid], total.get(uid, 0.0)
            step = max(1, BATCH_PRODUCTS // max(1, len(d)))
            for start in range(0, len(unit), step):
                s, q = (unit[name].to_numpy(float)[start : start + step] for name in ("s", "q"))
                e = np.exp(-np.outer(d, s))
                by_rate, by_square = e @ np.stack([q, s * q, s * s * q], 1), (e * e) @ np.stack([s, np.ones_like(s), s * s], 1)
                sums = sums + np.stack(
                    [by_rate[:, 0], by_square[:, 0], by_rate[:, 1], by_square[:, 1], by_square[:, 2], by_rate[:, 2]], 1)
            total[uid] = sums
    for uid, sums in total.items():
        yield pd.DataFrame(sums, columns=list(_SUMS)).assign(uid=uid, i=np.arange(len(sums)), d=candidates[uid])


def spread_points(points: DataFrame) -> DataFrame:
    """The points of large units (``uid``, position, ``q``) dealt evenly over the tasks.

    They come sorted by unit, so that a large unit's points lie in few
    partitions, and every search round would run on these alone.
    """
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.repartition(max(n, points.sparkSession.sparkContext.defaultParallelism), *points.columns)


def _candidate_sums(points: DataFrame, state: DataFrame) -> DataFrame:
    """The sums for all candidates of a ``state`` small enough to travel with the tasks; points are never multiplied."""
    candidates = {row["uid"]: np.array(row["cands"], float) for row in state.select("uid", "cands").collect()}
    asked = points.join(F.broadcast(state.select("uid")), "uid", "left_semi").select("uid", "s", "q")
    schema = ", ".join(f"{name} double" for name in _SUMS) + ", uid long, i int, d double"
    parts = asked.mapInPandas(lambda frames: _batch_sums(frames, candidates), schema)
    return parts.groupBy("uid", "i", "d").agg(*[F.sum(name).alias(name) for name in _SUMS])


def _exploded_sums(points: DataFrame, state: DataFrame) -> DataFrame:
    """The same sums by a join, for more large units than a task can know of."""
    ex = points.join(state.select("uid", "cands"), "uid").select("uid", "s", "q", F.posexplode("cands").alias("i", "d"))
    # Each exponential is computed once per (point, candidate) before summing.
    ex = ex.withColumn("e", F.exp(-F.col("d") * F.col("s"))).withColumn("se", F.col("s") * F.col("e"))
    e, se = F.col("e"), F.col("se")
    return ex.groupBy("uid", "i", "d").agg(
        F.sum(F.col("q") * e).alias("a"),
        F.sum(se * e).alias("b"),
        F.sum(F.col("q") * se).alias("c"),
        F.sum(e * e).alias("dd"),
        F.sum(F.col("s") * se * e).alias("bb"),
        F.sum(F.col("s") * F.col("q") * se).alias("cc"),
    )


def _evaluate(points: DataFrame, state: DataFrame, small: bool) -> DataFrame:
    """g and its derivative at every candidate decline of every unit in ``state``.

    ``points``: (uid, s, q) with s the position shifted to start at 0.
    ``state``: one row per unit with ``uid``, ``cands`` and any further
    columns, which are carried through. Returns those rows with ``ev``, an
    array of (i, d, g, gp) in candidate order. ``small``: the state was
    counted and may be broadcast.
    """
    sums = _candidate_sums(points, state) if small else _exploded_sums(points, state)
    # a = sum q e, b = sum s e^2, c = sum s q e, dd = sum e^2, bb = sum s^2 e^2, cc = sum s^2 q e
    a, b, c, dd, bb, cc = (F.col(n) for n in ("a", "b", "c", "dd", "bb", "cc"))
    g = a * b - c * dd
    gp = c * b - F.lit(2.0) * a * bb + cc * dd
    ev = sums.groupBy("uid").agg(
        F.sort_array(F.collect_list(F.struct(F.col("i"), F.col("d"), g.alias("g"), gp.alias("gp")))).alias("ev")
    )
    rest = state.drop("cands")
    return ev.join(F.broadcast(rest) if small else rest, "uid")


def _at(arr: Column, idx: Column) -> Column:
    """Zero-based element of an array column; null when out of range."""
    return F.when(idx >= 0, F.try_element_at(arr, (idx + F.lit(1)).cast("int")))


def _steps(count: int, up: bool) -> Column:
    """Positions of the walk from d0; see ``_walk`` for the same steps in NumPy."""
    seq = F.sequence(F.lit(1), F.lit(count))
    if up:
        return F.transform(seq, lambda k: F.least(F.col("d0") * F.pow(F.lit(UP_RATIO), k), F.lit(DECLINE_UPPER_BOUND)))
    return F.transform(
        seq, lambda k: F.greatest(F.col("d0") * (F.lit(1.0) - k / F.lit(float(count))), F.lit(DECLINE_LOWER_BOUND))
    )


def _bracket(points: DataFrame, est: DataFrame, small: bool, folder: str) -> DataFrame:
    """First round: direction of descent at the start and the first bracketing step.

    The start d0 alone gives the direction. Candidates are then d0 and the
    walk's steps up to the bound on that side, so the first sign change of g
    closes the bracket.
    """
    state = est.select("uid", F.least(F.col("di_0"), F.lit(DECLINE_UPPER_BOUND)).alias("d0"))
    start = _evaluate(points, state.withColumn("cands", F.array("d0")), small)
    start = write_and_read(start.select("uid", "d0", F.col("ev")[0]["g"].alias("g0")), f"{folder}/direction")
    g0, arr = F.col("g0"), F.col("ev")
    going_up, going_down = g0 > 0, g0 < 0
    steps = F.when(going_up, _steps(UP_STEPS, True)).otherwise(_steps(DOWN_STEPS, False))
    ev = _evaluate(points, start.withColumn("cands", F.concat(F.array("d0"), steps)), small)

    hit = F.try_element_at(
        F.filter(arr, lambda x: (x["i"] >= 1) & F.when(going_up, x["g"] <= 0).otherwise(x["g"] >= 0)), F.lit(1))
    prev = _at(arr, hit["i"] - 1)
    done_value = (
        F.when(going_up & hit.isNull(), F.lit(DECLINE_UPPER_BOUND))
        .when(going_down & hit.isNull(), F.lit(DECLINE_LOWER_BOUND))
        .when(~going_up & ~going_down, F.col("d0"))
    )
    lo = F.when(going_up, prev).otherwise(hit)
    hi = F.when(going_up, hit).otherwise(prev)
    return ev.select(
        "uid",
        F.when(going_up, F.lit(1)).otherwise(F.lit(-1)).alias("dir"),
        done_value.isNotNull().alias("done"),
        done_value.alias("d_done"),
        lo["d"].alias("lo"), hi["d"].alias("hi"),
        lo["g"].alias("g_lo"), hi["g"].alias("g_hi"),
        lo["gp"].alias("gp_lo"), hi["gp"].alias("gp_hi"),
    )


def _open(state: DataFrame) -> Column:
    width = F.col("hi") - F.col("lo")
    return ~F.col("done") & (width > F.lit(CONVERGED_WIDTH) * F.col("hi"))


def _refine(points: DataFrame, state: DataFrame, small: bool) -> DataFrame:
    """One round inside each open bracket: a grid plus a guarded Newton step.

    Candidates: ``GRID_POINTS`` evenly spaced interior points, the Newton step
    on g from the bracket end with the smaller |g| (when it stays inside),
    and two guards just either side of it. The new bracket is the cell of the
    first sign change in the downhill direction, so it shrinks by the grid
    factor at least and, once Newton converges, to the guards' width.
    Converged units are carried over unchanged.
    """
    lo, hi = F.col("lo"), F.col("hi")
    near_lo = F.abs(F.col("g_lo")) <= F.abs(F.col("g_hi"))
    near = F.when(near_lo, lo).otherwise(hi)
    g_near = F.when(near_lo, F.col("g_lo")).otherwise(F.col("g_hi"))
    gp_near = F.when(near_lo, F.col("gp_lo")).otherwise(F.col("gp_hi"))
    newton = F.when(gp_near != 0, near - g_near / gp_near)
    guard = F.greatest(F.abs(newton - near) * F.lit(GUARD_FRACTION), F.abs(newton) * F.lit(1e-15))
    grid = F.transform(
        F.sequence(F.lit(1), F.lit(GRID_POINTS)),
        lambda i: lo + (hi - lo) * i.cast("double") / F.lit(float(GRID_POINTS + 1)),
    )
    raw = F.concat(grid, F.array(newton - guard, newton, newton + guard))
    inside = F.array_sort(F.array_distinct(F.filter(raw, lambda x: x.isNotNull() & (x > lo) & (x < hi))))

    is_open = _open(state)
    closed = state.where(~is_open)
    work = state.where(is_open).withColumn("cands", inside)
    ev = _evaluate(points, work, small)

    arr = F.col("ev")
    up = F.col("dir") == 1
    # Downhill upwards: the first candidate with g <= 0 closes the bracket from above.
    up_hit = F.try_element_at(F.filter(arr, lambda x: x["g"] <= 0), F.lit(1))
    up_prev = _at(arr, up_hit["i"] - 1)
    last = F.try_element_at(arr, F.lit(-1))
    # Downhill downwards: the largest candidate with g >= 0 closes the bracket from below.
    down_hit = F.try_element_at(F.filter(arr, lambda x: x["g"] >= 0), F.lit(-1))
    down_next = _at(arr, down_hit["i"] + 1)
    first = F.try_element_at(arr, F.lit(1))

    def side(field: str, is_lo: bool) -> Column:
        own = (lo if is_lo else hi) if field == "d" else F.col(f"{field}_lo" if is_lo else f"{field}_hi")
        if is_lo:
            return F.when(
                up, F.when(up_hit.isNotNull(), F.coalesce(up_prev[field], own)).otherwise(last[field])
            ).otherwise(F.when(down_hit.isNotNull(), down_hit[field]).otherwise(own))
        return F.when(up, F.when(up_hit.isNotNull(), up_hit[field]).otherwise(own)).otherwise(
            F.when(down_hit.isNotNull(), F.coalesce(down_next[field], own)).otherwise(first[field])
        )

    stepped = ev.select(
        "uid", "dir", "done", "d_done",
        side("d", True).alias("lo"), side("d", False).alias("hi"),
        side("g", True).alias("g_lo"), side("g", False).alias("g_hi"),
        side("gp", True).alias("gp_lo"), side("gp", False).alias("gp_hi"),
    )
    return stepped.unionByName(closed)


def _decline_estimate(state: DataFrame) -> DataFrame:
    """Root of g in the final bracket by linear interpolation, kept inside the bracket."""
    lo, hi, g_lo, g_hi = F.col("lo"), F.col("hi"), F.col("g_lo"), F.col("g_hi")
    denom = g_lo - g_hi
    interp = F.when(denom != 0, lo + (hi - lo) * (g_lo / denom)).otherwise((lo + hi) / 2)
    d = F.when(F.col("done"), F.col("d_done")).otherwise(F.least(F.greatest(interp, lo), hi))
    return state.select("uid", d.alias("di"))


def fit_exponential_distributed(
    points: DataFrame,
    units: Optional[DataFrame] = None,
    min_points: int = MIN_FIT_POINTS,
    max_rounds: int = MAX_ROUNDS,
    with_covariance: bool = True,
    folder: Optional[str] = None,
) -> DataFrame:
    """Least-squares exponential decline per unit, every round a distributed aggregation.

    ``points``: (unit_key, t, q) with q > 0. ``units``: every unit to report
    (a DataFrame with ``unit_key``); defaults to the units of ``points``.
    Returns ``unit_key, n_obs, qi, di, sse, fit_status`` and, with
    ``with_covariance``, ``var_qi, cov_qi_di, var_di``. Units with fewer than
    ``min_points`` points get ``fit_status='insufficient_data'`` and nulls;
    ``'at_bound'`` marks a decline of exactly 1.

    Rounds stop once every bracket is narrower than 1e-12 relative (each
    round's state is a small written table, so checking it is cheap).
    """
    spark = points.sparkSession
    folder = folder or new_run_folder(spark, "decline-fit")
    # Points that all share one time have no slope, and no curve either.
    est = initial_estimates(points, min_points).where("slope is not null").withColumn("uid", F.monotonically_increasing_id())
    est = write_and_read(est, f"{folder}/start")
    # One row per unit in every round: count once, decide the broadcast once.
    small = fits_broadcast(est.select("uid", F.array(F.lit(0.0), F.lit(0.0)).alias("cands")))
    ids = est.select("unit_key", "uid", "t_min")
    ids = F.broadcast(ids) if small else ids
    # Positions shifted to start at 0, so a long leading gap cannot underflow exp.
    shifted = points.join(ids, "unit_key").select(
        "uid", (F.col("t") - F.col("t_min")).alias("s"), "q"
    )
    shifted = write_and_read(spread_points(shifted), f"{folder}/points")

    state = write_and_read(_bracket(shifted, est, small, folder), f"{folder}/round-0")
    for r in range(max_rounds):
        if state.where(_open(state)).limit(1).count() == 0:
            break
        state = write_and_read(_refine(shifted, state, small), f"{folder}/round-{r + 1}")
    decl = _decline_estimate(state)
    decl = F.broadcast(decl) if small else decl

    e1 = F.exp(-F.col("di") * F.col("s"))
    rate = shifted.join(decl, "uid").groupBy("uid").agg(
        F.sum(F.col("q") * e1).alias("sqe"), F.sum(e1 * e1).alias("see")
    )
    decl = decl.join(rate, "uid").select("uid", "di", (F.col("sqe") / F.col("see")).alias("qs"))
    decl = write_and_read(decl, f"{folder}/decline")
    decl = F.broadcast(decl) if small else decl

    fitted_rate = F.col("qs") * F.exp(-F.col("di") * F.col("s"))
    aggs = [F.sum(F.pow(F.col("q") - fitted_rate, 2)).alias("sse")]
    if with_covariance:
        # Covariance terms on the unshifted axis: e = exp(-di * t), t = s + t_min.
        t = F.col("s") + F.col("t_min")
        e = F.exp(-F.col("di") * t)
        aggs += [F.sum(e * e).alias("_a"), F.sum(t * e * e).alias("_ste"), F.sum(t * t * e * e).alias("_stte")]
    ids_t = est.select("uid", "t_min")
    ids_t = F.broadcast(ids_t) if small else ids_t
    fin = shifted.join(decl, "uid").join(ids_t, "uid").groupBy("uid", "di", "qs", "t_min").agg(*aggs)
    fin = fin.join(est.select("uid", "unit_key"), "uid")
    qi = F.col("qs") * F.exp(F.col("di") * F.col("t_min"))
    status = F.when(F.col("di") >= F.lit(DECLINE_UPPER_BOUND), F.lit("at_bound")).otherwise(F.lit("ok"))
    cols = ["unit_key", qi.alias("qi"), "di", "sse", status.alias("fit_status")]
    if with_covariance:
        cols += ["_a", "_ste", "_stte"]
    fin = fin.select(*cols)
    extra = []
    if with_covariance:
        a = F.col("_a")
        b = -F.col("qi") * F.col("_ste")
        c = F.col("qi") * F.col("qi") * F.col("_stte")
        det = a * c - b * b
        n_obs = F.col("_n")
        k = F.col("sse") / (n_obs - F.lit(2)) / det
        extra = [
            F.when(det != 0, k * c).alias("var_qi"),
            F.when(det != 0, -k * b).alias("cov_qi_di"),
            F.when(det != 0, k * a).alias("var_di"),
        ]

    if units is None:
        units = points.select("unit_key").distinct()
    counts = points.groupBy("unit_key").agg(F.count(F.lit(1)).alias("_n"))
    out = units.select("unit_key").join(counts, "unit_key", "left").join(fin, "unit_key", "left")
    return out.select(
        "unit_key",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_obs"),
        "qi",
        "di",
        "sse",
        F.coalesce(F.col("fit_status"), F.lit("insufficient_data")).alias("fit_status"),
        *extra,
    )


# The grouped-map fit below runs in Python workers, which need not have this
# package installed: its functions travel with the task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Units with at most this many fit points are fitted inside one task (NumPy);
# larger units take the distributed rounds above.
LOCAL_FIT_MAX_POINTS = 1_000_000

_MODEL_SCHEMA = (
    "unit_key string, n_obs long, qi double, di double, sse double, fit_status string, "
    "var_qi double, cov_qi_di double, var_di double"
)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each unit's values; units follow each other and have ``lengths`` values, at least one."""
    return np.add.reduceat(values, np.cumsum(lengths) - lengths)


def _plain_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The same, rounded as ``sum`` rounds one unit's values alone; for the few sums outside the search."""
    ends = np.cumsum(lengths).tolist()
    return np.array([np.add.reduce(values[start:end]) for start, end in zip([0, *ends], ends)])


def _g(s: np.ndarray, q: np.ndarray, lengths: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """g and its derivative for every unit at its own decline in ``d`` (see the module docstring)."""
    e = np.exp(-np.repeat(d, lengths) * s)
    se, qe = s * e, q * e
    a, b, c, dd, bb, cc = (_sums(x, lengths) for x in (qe, se * e, s * qe, e * e, se * se, se * s * q))
    return a * b - c * dd, c * b - 2.0 * a * bb + cc * dd


def _walk(d0: float, up: bool) -> Iterator[float]:
    """Positions of the walk from d0 to the bound on one side."""
    for k in range(1, (UP_STEPS if up else DOWN_STEPS) + 1):
        yield min(d0 * UP_RATIO**k, DECLINE_UPPER_BOUND) if up else max(d0 * (1 - k / DOWN_STEPS), DECLINE_LOWER_BOUND)


def _descend(d0: float) -> Generator[float, tuple[float, float], float]:
    """Decline reached by walking downhill from d0 to the first minimum, then safeguarded Newton on g.

    Yields each decline at which it needs g and its derivative, and is sent both.
    """
    g0, gp0 = yield d0
    if g0 == 0:
        return d0
    up = g0 > 0
    prev = (d0, g0, gp0)
    for d in _walk(d0, up):
        g, gp = yield d
        if (up and g <= 0) or (not up and g >= 0):
            lo, hi = (prev, (d, g, gp)) if up else ((d, g, gp), prev)
            break
        prev = (d, g, gp)
    else:
        return DECLINE_UPPER_BOUND if up else DECLINE_LOWER_BOUND
    # g(lo) and g(hi) have opposite signs (or one is 0). Newton from the end with
    # the smaller |g|, bisection when the step leaves the bracket.
    for _ in range(200):
        (dl, gl, gpl), (dh, gh, gph) = lo, hi
        if gl == 0:
            return dl
        if gh == 0:
            return dh
        if dh - dl <= CONVERGED_WIDTH * dh:
            break
        d_near, g_near, gp_near = lo if abs(gl) <= abs(gh) else hi
        x = d_near - g_near / gp_near if gp_near != 0 else None
        if x is None or not (dl < x < dh):
            x = dl + (dh - dl) / 2.0
            if not (dl < x < dh):
                break
        gx, gpx = yield x
        if (gx > 0) == (gl > 0) and gx != 0:
            lo = (x, gx, gpx)
        else:
            hi = (x, gx, gpx)
        if abs(x - d_near) <= 1e-15 * x:
            break
    (dl, gl, _), (dh, gh, _) = lo, hi
    if gl == gh:
        return (dl + dh) / 2.0
    return min(max(dl + (dh - dl) * (gl / (gl - gh)), dl), dh)


def _declines(s: np.ndarray, q: np.ndarray, lengths: np.ndarray, d0: np.ndarray) -> np.ndarray:
    """The decline of every unit: all searches run side by side, one evaluation of g serving each of them."""
    found = np.empty(len(d0))
    searches = [(unit, _descend(d)) for unit, d in enumerate(d0.tolist())]
    asked = [next(search) for _, search in searches]
    while searches:
        g, gp = _g(s, q, lengths, np.array(asked))
        open_searches, asked, is_open = [], [], np.ones(len(searches), bool)
        for k, (pair, at) in enumerate(zip(searches, zip(g.tolist(), gp.tolist()))):
            try:
                asked.append(pair[1].send(at))
                open_searches.append(pair)
            except StopIteration as end:
                found[pair[0]], is_open[k] = end.value, False
        if len(open_searches) < len(searches):
            rows = np.repeat(is_open, lengths)
            s, q, lengths = s[rows], q[rows], lengths[is_open]
        searches = open_searches
    return found


_MODEL_FIELDS = ("unit_key", "n_obs", "qi", "di", "sse", "fit_status", "var_qi", "cov_qi_di", "var_di")


def _fit_rows(rows: pa.Table, min_points: int) -> pa.RecordBatch:
    """Model rows of every unit in ``rows``, which are grouped by unit."""
    starts = unit_starts(rows["unit_key"])
    t, q = rows["t"].to_numpy(), rows["q"].to_numpy()
    n = np.diff(np.r_[starts, len(t)])
    t_min = np.minimum.reduceat(t, starts)
    enough = (n >= min_points) & (t_min < np.maximum.reduceat(t, starts))
    status = np.full(len(n), "insufficient_data", object)
    found = np.full((6, len(n)), np.nan)
    if enough.any():
        status[enough], found[:, enough] = _fit_values(t, q, n, t_min, enough)
    qi, di, sse, *variances = (pa.array(values, from_pandas=True) for values in found)
    keys = rows["unit_key"].take(pa.array(starts)).combine_chunks().cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(n, pa.int64()), qi, di, sse, pa.array(status, pa.string()), *variances], list(_MODEL_FIELDS))


def _fit_values(
    t: np.ndarray, q: np.ndarray, n: np.ndarray, t_min: np.ndarray, enough: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Status, and qi, di, sse and the covariance, of the units marked in ``enough``; unit i has the next ``n[i]`` points."""
    rows = np.repeat(enough, n)
    t, q, n, t_min = t[rows], q[rows], n[enough], t_min[enough]
    y = np.log(q + LOG_EPSILON)
    tc = t - np.repeat(_plain_sums(t, n) / n, n)
    slope = _plain_sums(tc * (y - np.repeat(_plain_sums(y, n) / n, n)), n) / _plain_sums(tc * tc, n)
    s = t - np.repeat(t_min, n)
    di = _declines(s, q, n, np.clip(-slope, WARM_START_DECLINE_FLOOR, DECLINE_UPPER_BOUND))
    e_s = np.exp(-np.repeat(di, n) * s)
    qs = _plain_sums(q * e_s, n) / _plain_sums(e_s * e_s, n)
    sse = _plain_sums((q - np.repeat(qs, n) * e_s) ** 2, n)
    qi = qs * np.exp(di * t_min)
    e = np.exp(-np.repeat(di, n) * t)
    a, b, c = _plain_sums(e * e, n), -qi * _plain_sums(t * e * e, n), qi * qi * _plain_sums(t * t * e * e, n)
    det = a * c - b * b
    with np.errstate(divide="ignore", invalid="ignore"):
        k = np.where(det == 0, np.nan, sse / (n - 2) / det)
    return np.where(di >= DECLINE_UPPER_BOUND, "at_bound", "ok"), np.stack([qi, di, sse, k * c, -k * b, k * a])


def _fit_sorted_batches(batches: Iterator[pa.RecordBatch], min_points: int) -> Iterator[pa.RecordBatch]:
    """Fit the units of one partition whose rows arrive sorted by unit, batch by batch."""
    for rows in whole_unit_tables(batches):
        yield _fit_rows(rows, min_points)


def _fit_sorted_partition(frames: Iterator[pd.DataFrame], min_points: int) -> Iterator[pd.DataFrame]:
    """The same for pandas frames."""
    batches = (pa.RecordBatch.from_pandas(frame, preserve_index=False) for frame in frames)
    for model in _fit_sorted_batches(batches, min_points):
        yield model.to_pandas()


def _fit_units(pdf: pd.DataFrame, min_points: int) -> pd.DataFrame:
    """Model rows of every unit in ``pdf``, whose rows are grouped by unit (sorted by key)."""
    return pd.concat(list(_fit_sorted_partition(iter([pdf]), min_points)), ignore_index=True)


def python_tasks(spark, rows: int, rows_per_task: int = 200_000) -> int:
    """Tasks for a per-unit Python stage: all cores, more for large inputs, at most the shuffle setting."""
    cores = spark.sparkContext.defaultParallelism
    cap = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(1, min(cap, max(cores, -(-rows // rows_per_task))))


def fit_exponential(
    points: DataFrame,
    units: Optional[DataFrame] = None,
    min_points: int = MIN_FIT_POINTS,
    with_covariance: bool = True,
    folder: Optional[str] = None,
    local_max_points: int = LOCAL_FIT_MAX_POINTS,
    counts: Optional[DataFrame] = None,
) -> DataFrame:
    """Least-squares exponential decline per unit, all units in parallel.

    ``points``: (unit_key, t, q) with q > 0. Returns one row per unit of
    ``units`` (default: the units of ``points``) with ``unit_key, n_obs, qi,
    di, sse, fit_status`` and, with ``with_covariance``, ``var_qi, cov_qi_di,
    var_di``. Units with fewer than ``min_points`` points, or with all of them
    at one time, get ``fit_status='insufficient_data'`` and nulls; ``'at_bound'`` marks di = 1.

    Units are routed by size: a unit with at most ``local_max_points`` points
    is fitted whole inside one task (the points are hash-partitioned and
    sorted by unit, and each partition's Arrow batches are fitted unit by
    unit), which needs one pass; a larger unit would not fit one task, so such units are
    fitted by ``fit_exponential_distributed``, whose rounds spread every
    unit's points over all tasks. The result is lazy: write it where it is
    reused.

    ``counts`` (``unit_key, points``) may give the number of points of every
    unit to report, where the caller has counted them.
    """
    spark = points.sparkSession
    folder = folder or new_run_folder(spark, "decline-fit")
    if counts is None:
        counts = points.groupBy("unit_key").agg(F.count(F.lit(1)).alias("points"))
    counts = write_and_read(counts, f"{folder}/counts")
    total = counts.agg(F.sum("points")).first()[0] or 0
    # At most one for every local_max_points points.
    large = [row["unit_key"] for row in counts.where(F.col("points") > local_max_points).dropna().collect()]

    # An explicit partition count (adaptive execution would otherwise coalesce this small
    # shuffle into a single Python worker), sized by the points up to the shuffle setting.
    n_tasks = python_tasks(spark, total)
    local_points = (
        (points.where(~F.col("unit_key").isin(large)) if large else points.where("unit_key is not null"))
        .select("unit_key", "t", "q")
        .repartition(n_tasks, "unit_key")
        .sortWithinPartitions("unit_key")
    )
    fit = local_points.mapInArrow(lambda it: _fit_sorted_batches(it, min_points), schema=_MODEL_SCHEMA)
    if large:
        big = points.where(F.col("unit_key").isin(large)).select("unit_key", "t", "q")
        # Read several times below: written, so that each time reads these points alone.
        big = write_and_read(big, f"{folder}/large")
        fit = fit.unionByName(fit_exponential_distributed(big, min_points=min_points, folder=f"{folder}/distributed"))
    if units is None:
        units = counts
    return units.select("unit_key").join(fit, "unit_key", "left").select(
        "unit_key",
        F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs"),
        "qi",
        "di",
        "sse",
        F.coalesce(F.col("fit_status"), F.lit("insufficient_data")).alias("fit_status"),
        *(["var_qi", "cov_qi_di", "var_di"] if with_covariance else []),
    )


def fitted(model: DataFrame) -> DataFrame:
    """Units whose nonlinear fit succeeded (status 'ok' or 'at_bound')."""
    return model.where(F.col("fit_status").isin("ok", "at_bound"))


def fit_loglinear(points: DataFrame, units: DataFrame, min_points: int = MIN_FIT_POINTS) -> DataFrame:
    """Browser-style fit: regression of ln(q + 1) on t, with a fixed curve for thin units.

    ``di = max(0.001, -slope)`` and ``qi = exp(mean(y) + di * mean(t))`` use the
    clamped decline; the added 1 is not subtracted back.
    """
    y = F.log(F.col("q") + F.lit(1.0))
    agg = points.groupBy("unit_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_slope(y, F.col("t")).alias("_slope"),
        F.avg(y).alias("_ybar"),
        F.avg("t").alias("_tbar"),
    )
    out = units.select("unit_key").join(agg, "unit_key", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    enough = n >= F.lit(min_points)
    di = F.greatest(F.lit(LOGLINEAR_DECLINE_FLOOR), -F.col("_slope"))
    qi = F.exp(F.col("_ybar") + di * F.col("_tbar"))
    return out.select(
        "unit_key",
        n.alias("n_obs"),
        F.when(enough, qi).otherwise(F.lit(FALLBACK_QI)).alias("qi"),
        F.when(enough, di).otherwise(F.lit(FALLBACK_DI)).alias("di"),
        F.when(enough, F.lit("ok")).otherwise(F.lit("fallback")).alias("fit_status"),
    )


def curve(qi: Column, di: Column, t: Column) -> Column:
    return qi * F.exp(-di * t)


def expected_production(indexed: DataFrame, model: DataFrame) -> DataFrame:
    """Every historical return scored with its unit's curve (null without a fit)."""
    m = broadcast_if_small(model.select("unit_key", "qi", "di"))
    return indexed.join(m, "unit_key", "left").select(
        "unit_key", "t_month", "report_month",
        curve(F.col("qi"), F.col("di"), F.col("t_month").cast("double")).alias("expected_boe"),
    )


def history_lengths(indexed: DataFrame) -> DataFrame:
    return indexed.groupBy("unit_key").agg((F.max("t_month") + 1).alias("history"))


def decline_forecast(model: DataFrame, history: DataFrame, horizon: int) -> DataFrame:
    """Forecast for ``horizon`` months after each fitted unit's history."""
    m = fitted(model).join(history, "unit_key")
    if horizon <= 0:
        return m.select("unit_key", F.lit(None).cast("long").alias("t_month"),
                        F.lit(None).cast("double").alias("forecast_boe")).where(F.lit(False))
    steps = F.sequence(F.col("history"), F.col("history") + F.lit(horizon - 1))
    return m.select("unit_key", "qi", "di", F.explode(steps).alias("t_month")).select(
        "unit_key",
        F.col("t_month").cast("long").alias("t_month"),
        curve(F.col("qi"), F.col("di"), F.col("t_month").cast("double")).alias("forecast_boe"),
    )


def forecast_band(forecast: DataFrame, model: DataFrame, z: float = 1.96) -> DataFrame:
    """Delta-method band around the forecast from the fit's parameter covariance."""
    m = model.select("unit_key", "qi", "di", "var_qi", "cov_qi_di", "var_di")
    t = F.col("t_month").cast("double")
    e = F.exp(-F.col("di") * t)
    g1 = e
    g2 = -F.col("qi") * t * e
    var = g1 * g1 * F.col("var_qi") + F.lit(2.0) * g1 * g2 * F.col("cov_qi_di") + g2 * g2 * F.col("var_di")
    se = F.sqrt(var)
    return forecast.join(m, "unit_key").select(
        "unit_key", "t_month", "forecast_boe",
        se.alias("se_boe"),
        (F.col("forecast_boe") - F.lit(z) * se).alias("lower_boe"),
        (F.col("forecast_boe") + F.lit(z) * se).alias("upper_boe"),
    )


# --- DuckDB reference SQL ----------------------------------------------------------
_POINTS = f"""WITH ix AS ({INDEXED_RETURNS_SQL}),
points AS (SELECT unit_key, CAST(t_month AS DOUBLE) AS t, total_boe AS q FROM ix WHERE total_boe > 0)"""

FIT_SAMPLE_SIZES_SQL = f"""{_POINTS}
SELECT u.unit_key, coalesce(p.n, 0) AS n_obs, p.first_t, p.last_t, coalesce(p.n, 0) >= 3 AS sufficient
FROM (SELECT DISTINCT unit_key FROM ix) u
LEFT JOIN (SELECT unit_key, count(*) AS n, CAST(min(t) AS BIGINT) AS first_t, CAST(max(t) AS BIGINT) AS last_t
           FROM points GROUP BY unit_key) p USING (unit_key)
"""

DECLINE_INITIAL_ESTIMATE_SQL = f"""{_POINTS}
SELECT unit_key, count(*) AS n_obs, max(q) AS qi_0, regr_slope(ln(q + 1e-10), t) AS slope,
       greatest(-regr_slope(ln(q + 1e-10), t), 0.005) AS di_0
FROM points GROUP BY unit_key HAVING count(*) >= 3
"""

DECLINE_FIT_LOGLINEAR_SQL = f"""{_POINTS},
agg AS (SELECT unit_key, count(*) AS n, regr_slope(ln(q + 1), t) AS slope, avg(ln(q + 1)) AS ybar,
               avg(t) AS tbar FROM points GROUP BY unit_key)
SELECT u.unit_key, coalesce(a.n, 0) AS n_obs,
       CASE WHEN coalesce(a.n, 0) >= 3 THEN exp(a.ybar + greatest(0.001, -a.slope) * a.tbar) ELSE 100000.0 END AS qi,
       CASE WHEN coalesce(a.n, 0) >= 3 THEN greatest(0.001, -a.slope) ELSE 0.03 END AS di,
       CASE WHEN coalesce(a.n, 0) >= 3 THEN 'ok' ELSE 'fallback' END AS fit_status
FROM (SELECT DISTINCT unit_key FROM ix) u LEFT JOIN agg a USING (unit_key)
"""

FIT_SAMPLE_SQL = f"""SELECT unit_key, t_month, total_boe FROM ({INDEXED_RETURNS_SQL}) ix WHERE total_boe > 0"""
