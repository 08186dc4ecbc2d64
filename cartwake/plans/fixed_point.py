"""Solve ``x = constant + M x`` on a graph, for PageRank and absorption probabilities.

Plain fixed-point iteration can need hundreds of joins. This solver uses restarted GMRES: a few
joins apply successive powers of M to the residual, and the linear combination that minimizes the
residual is chosen. The matrix and vectors stay distributed; only a few inner products are collected.

Values still propagate only a few hops per cycle, which is too slow for the long chains created by
crawlers traversing the catalog. Whenever convergence slows, all chains are halved by shortcutting.
"""

import itertools
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cartwake.plans.lineage import materialize, materialize_to_parquet
from cartwake.plans.neighbours import neighbour_join

_STEPS_PER_CYCLE = 8
_POWER_COLUMNS = [f"power_{step}" for step in range(_STEPS_PER_CYCLE + 1)]


class NotConvergedError(RuntimeError):
    """The solver did not converge to the requested tolerance; the system may have no solution."""


def solve_fixed_point(
    constants: DataFrame,
    links: DataFrame,
    tolerance: float = 1e-11,
    max_cycles: int = 200,
) -> DataFrame:
    """Solve for each node's ``value``: its ``constant`` plus its neighbours' weighted values.

    ``constants`` has ``node`` and ``constant``, and ``links`` has ``node``, ``neighbour`` and
    ``weight``. The final residual norm is at most ``tolerance`` times the norm of the constants.
    """
    state = constants.selectExpr(
        "node", "0D AS value", "CAST(constant AS DOUBLE) AS residual"
    )
    links = links.select("node", "neighbour", "weight")
    best_norm = _residual_norm(state)
    target_norm, cycles = best_norm * tolerance, 0
    while best_norm > target_norm:
        if cycles >= max_cycles:
            raise NotConvergedError(
                f"The residual is still {best_norm:g} after {cycles} cycles"
            )
        if cycles:
            state, links = _shortcut_chains(state, links)

        # Self-loops preserve each node's earlier powers across joins.
        self_loops = state.selectExpr(
            "node", "node AS neighbour", "0D AS weight", "1D AS own"
        )
        with neighbour_join(
            self_loops.union(links.selectExpr("*", "0D")), _init_powers(state)
        ) as join_neighbours:
            is_converging_fast = True
            while is_converging_fast and best_norm > target_norm:
                state, norm = _run_cycle(state, join_neighbours, best_norm)
                is_converging_fast = norm < best_norm / 10
                best_norm, cycles = min(best_norm, norm), cycles + 1
    return state.select("node", "value")


def _run_cycle(
    state: DataFrame,
    join_neighbours: Callable[[DataFrame], DataFrame],
    best_norm: float,
) -> tuple[DataFrame, float]:
    """Run one GMRES restart cycle and return the updated state and its residual norm."""
    shift_exprs = [
        f"sum(own * {newer}) AS {older}"
        for older, newer in itertools.pairwise(_POWER_COLUMNS)
    ]
    agg_exprs = [
        "sum(own * value) AS value",
        *shift_exprs,
        f"sum(weight * {_POWER_COLUMNS[-1]}) AS {_POWER_COLUMNS[-1]}",
    ]
    agg_exprs = [expr(aggregate) for aggregate in agg_exprs]
    powers = _init_powers(state)
    for _ in range(_STEPS_PER_CYCLE):
        powers = join_neighbours(powers).groupBy("node").agg(*agg_exprs)
    powers = materialize(powers)

    gmres_state = _apply_coefficients(powers, _fit_coefficients(powers))
    if (norm := _residual_norm(gmres_state)) < best_norm * 0.9:
        return gmres_state, norm
    # Restarted GMRES can stagnate, so fall back to plain iteration, which converges reliably.
    fallback_state = _apply_coefficients(powers, [1.0] * _STEPS_PER_CYCLE)
    return fallback_state, _residual_norm(fallback_state)


def _shortcut_chains(state: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an equivalent system with each neighbour of out-degree 1 replaced by its equation."""
    next_hop = F.max("neighbour").alias("onward"), F.max("weight").alias("factor")
    chain_nodes = (
        links.groupBy("node")
        .agg(count("*").alias("links"), *next_hop)
        .filter("links = 1")
    )
    chain_nodes = chain_nodes.join(state, "node").withColumnRenamed("node", "neighbour")
    shortcut_links = materialize_to_parquet(
        links.join(chain_nodes, "neighbour", "left").selectExpr(
            "node",
            "coalesce(onward, neighbour) AS neighbour",
            "weight * coalesce(factor, 1) AS weight",
            "weight * residual AS gained",
        )
    )
    residual_deltas = shortcut_links.groupBy("node").agg(
        F.sum("gained").alias("gained")
    )
    state = state.join(residual_deltas, "node", "left").selectExpr(
        "node", "value", "residual + zeroifnull(gained) AS residual"
    )
    return materialize_to_parquet(state), shortcut_links.drop("gained")


def _init_powers(state: DataFrame) -> DataFrame:
    return state.selectExpr(
        "node", "value", *(f"residual AS {power}" for power in _POWER_COLUMNS)
    )


def _residual_norm(state: DataFrame) -> float:
    return state.selectExpr("sqrt(sum(residual * residual))").first()[0] or 0.0


def _fit_coefficients(powers: DataFrame) -> list[float]:
    """Fit the coefficients that minimize the residual, using least squares.

    Adding a power to the values reduces the residual by that power minus the next one.
    """
    deltas = [f"({a} - {b})" for a, b in itertools.pairwise(_POWER_COLUMNS)]
    exploded = powers.selectExpr(
        *_POWER_COLUMNS, f"posexplode(array({', '.join(deltas)})) AS (row, effect)"
    )
    inner_products = exploded.groupBy("row").agg(
        *(expr(f"sum(effect * {other})") for other in (*deltas, _POWER_COLUMNS[0]))
    )
    system = np.array(sorted(inner_products.collect()))[:, 1:]
    scale = np.sqrt(np.diag(system))
    scale[scale == 0] = 1.0
    normal_matrix = system[:, :-1] / np.outer(scale, scale)
    return (
        np.linalg.lstsq(normal_matrix, system[:, -1] / scale, rcond=1e-13)[0] / scale
    ).tolist()


def _apply_coefficients(powers: DataFrame, coefficients: Sequence[float]) -> DataFrame:
    terms = list(zip(coefficients, itertools.pairwise(_POWER_COLUMNS), strict=True))
    correction = " + ".join(f"{coef!r}D * {power}" for coef, (power, _) in terms)
    reduction = " + ".join(f"{coef!r}D * ({a} - {b})" for coef, (a, b) in terms)
    return powers.selectExpr(
        "node",
        f"value + {correction} AS value",
        f"{_POWER_COLUMNS[0]} - ({reduction}) AS residual",
    )
