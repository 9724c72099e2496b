"""Compute the probability that an absorbing Markov chain ends in success from each state.

The probabilities are the solution of a linear system. States are hash-partitioned into blocks, and each task solves
its block exactly with all other states held fixed. GMRES then resolves the coupling between blocks (Saad and
Schultz, 1986). Unlike power iteration, this is not slowed by cycles with a very low exit probability.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.errors import JobError
from shopsignal.functions.columns import double_array, coalesce_zero
from shopsignal.sources.workspace import Scratch

BLOCK_STATES = 500

_TOLERANCE = 1e-13
_RESIDUAL_REDUCTION_PER_CYCLE = 1e-13
_FIRST_BASIS_SIZE = 32


def compute_absorption_probabilities(
    transitions: DataFrame, states_per_block: int = BLOCK_STATES
) -> DataFrame:
    """Return each `state` with its number of `visits` and its probability of ending in success (`chance`).

    `transitions` has one row per `state` and `next_state`, with the observed transition count in `moves`. A null
    `next_state` marks absorption, and `successes` counts how many of those transitions succeeded. Absorption must be
    reachable from every state. Each task holds about `states_per_block` states, which does not affect the result.
    """
    with Scratch(transitions.sparkSession) as scratch:
        transitions = scratch.store(transitions)
        num_states = transitions.select("state").distinct().count()
        chain = _MarkovChain(
            transitions, max(1, math.ceil(num_states / states_per_block)), scratch
        )
        empty_values = transitions.select("state", F.lit(0.0).alias("value")).limit(0)
        probs = scratch.store(chain.solve_blocks(empty_values))
        basis_size, previous_norm = _FIRST_BASIS_SIZE, math.inf
        while True:
            residuals = chain.solve_blocks(probs).join(
                probs.select("state", F.col("value").alias("chance")), "state"
            )
            residuals = scratch.replace(
                probs,
                residuals.withColumn("residual", F.col("value") - F.col("chance")),
            )
            max_residual, norm = residuals.agg(
                coalesce_zero(F.max(F.abs("residual"))), _norm(F.col("residual"))
            ).first()
            if max_residual <= _TOLERANCE:
                probability = F.greatest(F.least("value", F.lit(1.0)), F.lit(0.0))
                return scratch.keep(residuals).select(
                    "state", "visits", probability.alias("chance")
                )
            if norm > previous_norm / 2:
                if basis_size >= num_states:
                    raise JobError("the chain cannot be solved in double precision")
                basis_size *= 2
            probs, previous_norm = chain.corrected(residuals, norm, basis_size), norm


@dataclass(frozen=True)
class _MarkovChain:
    steps: DataFrame
    blocks: int
    scratch: Scratch

    def solve_blocks(
        self, boundary: DataFrame, success_value: float = 1.0
    ) -> DataFrame:
        """Return each state's `visits` and `value`, with states outside its block fixed at their `boundary` value."""

        def solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
            totals = pdf.groupby("state")[["moves", "gain"]].sum()
            intra = pdf.dropna(subset="inner")
            counts = np.zeros((len(totals), len(totals)))
            counts[
                totals.index.get_indexer(intra["state"]),
                totals.index.get_indexer(intra["inner"]),
            ] = intra["moves"]
            rewards = totals["gain"].to_numpy()
            values = np.zeros(len(totals))

            # Exclude states that cannot reach a nonzero reward from the system, so their value is exactly 0.
            reaches_reward = frontier = rewards != 0
            while frontier.any():
                frontier = counts[:, frontier].any(axis=1) & ~reaches_reward
                reaches_reward = reaches_reward | frontier
            system = np.diag(totals["moves"].to_numpy()) - counts
            values[reaches_reward] = np.linalg.solve(
                system[np.ix_(reaches_reward, reaches_reward)], rewards[reaches_reward]
            )
            return pd.DataFrame(
                {
                    "state": totals.index,
                    "visits": totals["moves"].to_numpy(),
                    "value": values,
                }
            )

        block, next_block = (
            F.pmod(F.xxhash64(name), self.blocks) for name in ("state", "next_state")
        )
        next_in_block = F.when(block == next_block, F.col("next_state"))
        reward = F.col("successes") * success_value + coalesce_zero(
            F.when(next_in_block.isNull(), F.col("moves") * F.col("value"))
        )
        # Join skew is bounded: even a frequently visited state has at most one incoming row per other state.
        joined = self.steps.join(
            boundary.select(F.col("state").alias("next_state"), "value"),
            "next_state",
            "left",
        )
        block_transitions = joined.groupBy(
            block.alias("block"), "state", next_in_block.alias("inner")
        ).agg(F.sum("moves").alias("moves"), F.sum(reward).alias("gain"))
        state_type = self.steps.schema["state"].dataType.simpleString()
        return block_transitions.groupBy("block").applyInPandas(
            solve_block, f"state {state_type}, visits bigint, value double"
        )

    def corrected(
        self, residuals: DataFrame, norm: float, basis_size: int
    ) -> DataFrame:
        """Run one GMRES restart cycle. Each state's row holds its component of every Krylov basis vector."""
        initial_basis = F.array(F.col("residual") / norm).alias("basis")
        stored_df = residuals
        basis_df = residuals.select("state", "chance", initial_basis)
        hessenberg = np.zeros((basis_size + 1, basis_size))
        rhs = np.append(norm, np.zeros(basis_size))
        for size in range(1, basis_size + 1):
            last_vector = F.col("basis")[size - 1]
            solved_df = self.solve_blocks(
                basis_df.select("state", last_vector.alias("value")), success_value=0.0
            )
            product = (last_vector - F.col("value")).alias("product")
            stored_df = self.scratch.replace(
                stored_df,
                basis_df.join(solved_df, "state").select(*basis_df.columns, product),
            )

            dot_products = stored_df.agg(
                *(F.sum(F.col("product") * F.col("basis")[i]) for i in range(size))
            ).first()
            orthogonal = F.col("product") - _linear_combination(dot_products)
            orthogonal_norm = stored_df.agg(_norm(orthogonal)).first()[0]
            hessenberg[: size + 1, size - 1] = *dot_products, orthogonal_norm
            weights = np.linalg.lstsq(hessenberg[:, :size], rhs, rcond=None)[0]
            residual_norm = np.linalg.norm(hessenberg[:, :size] @ weights - rhs)
            if (
                residual_norm
                <= max(_TOLERANCE / 10, norm * _RESIDUAL_REDUCTION_PER_CYCLE)
                or orthogonal_norm <= _TOLERANCE
            ):
                break
            basis_df = stored_df.select(
                "state",
                "chance",
                F.array_append("basis", orthogonal / orthogonal_norm).alias("basis"),
            )
        updated_value = (F.col("chance") + _linear_combination(weights)).alias("value")
        return self.scratch.replace(stored_df, stored_df.select("state", updated_value))


def _norm(component: Column) -> Column:
    return F.sqrt(F.sum(component**2))


def _linear_combination(weights) -> Column:
    terms = F.zip_with(
        "basis", double_array(weights), lambda component, weight: component * weight
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
