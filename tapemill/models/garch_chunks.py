"""Executor-side computations on chunks of a symbol's squared returns, used to fit a GARCH(1,1) model.

Given the mean squared return ``s``, the conditional variance is ``h = s + alpha * g``, where ``g`` is the
sum of all previous ``r**2 - s`` discounted by ``beta``. That sum is linear in the data, so the contribution
of preceding chunks can be computed from a compact summary of each.
"""

import numpy as np
import pandas as pd

# Fixed-point scale: parameters are stored as integer thousandths.
UNIT = 1_000

# Upper bound on alpha + beta, which keeps the variance mean-reverting.
MAX_PERSISTENCE = 0.999

_EVERY_BETA = np.arange(UNIT) / UNIT
_STRIDE = 64


def discounted_sums(chunks: pd.Series) -> pd.Series:
    """Sum each chunk's squared returns, discounted to the end of the chunk, for every possible beta."""
    weights = _EVERY_BETA[:, None] ** np.arange(_STRIDE)[::-1]
    stride_discount = _EVERY_BETA**_STRIDE

    def summarise_chunk(squared_returns: np.ndarray) -> np.ndarray:
        strides = np.pad(squared_returns, (-len(squared_returns) % _STRIDE, 0)).reshape(
            -1, _STRIDE
        )
        total = np.zeros(UNIT)
        for stride_sum in strides @ weights.T:
            total = total * stride_discount + stride_sum
        return total

    return chunks.map(summarise_chunk)


def compute_losses(chunk: tuple, step: int, radius: int) -> pd.DataFrame:
    """Compute a chunk's partial loss at each feasible grid point within ``radius`` of its ``alpha`` and ``beta``.

    The loss is the sum of ``ln(h / s) + r**2 / h``; ``next_ratio`` is ``h / s`` after the chunk.
    """
    normalised_squares = chunk.squares / chunk.mean_square
    alphas, betas = (
        _grid_around(centre, step, radius) for centre in (chunk.alpha, chunk.beta)
    )
    results = []
    for beta, excess_variance in zip(
        betas,
        _compute_excess_variance(
            normalised_squares - 1, betas / UNIT, _opening(chunk, betas)
        ),
    ):
        feasible_alphas = alphas[alphas / UNIT + beta / UNIT <= MAX_PERSISTENCE]
        variance_ratio = 1 + (feasible_alphas / UNIT)[:, None] * excess_variance
        loss = (
            np.log(variance_ratio[:, :-1]) + normalised_squares / variance_ratio[:, :-1]
        ).sum(axis=1)
        results.append(
            (
                feasible_alphas,
                np.full_like(feasible_alphas, beta),
                loss,
                variance_ratio[:, -1].copy(),
            )
        )
    columns = dict(
        zip(("alpha", "beta", "loss", "next_ratio"), map(np.concatenate, zip(*results)))
    )
    return pd.DataFrame({"symbol": chunk.symbol, "chunk": chunk.chunk, **columns})


def _grid_around(centre: int, step: int, radius: int) -> np.ndarray:
    values = np.arange(centre - radius, centre + radius + 1, step)
    return values[(values >= 0) & (values < UNIT)]


def _opening(chunk: tuple, betas: np.ndarray) -> np.ndarray:
    """Compute the chunk's initial state ``g / s`` from the summaries of the preceding chunks."""
    decays, state = betas / UNIT, np.zeros(len(betas))
    for length, sums in zip(chunk.earlier_lengths, chunk.earlier_sums):
        discount = decays**length
        state = (
            state * discount
            + sums[betas] / chunk.mean_square
            - (1 - discount) / (1 - decays)
        )
    return state


def _compute_excess_variance(
    shocks: np.ndarray, decays: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Compute ``g / s`` before each shock and after the last, one row per decay, using a Hillis-Steele prefix scan."""
    sums = np.column_stack([initial_state, np.tile(shocks, (len(decays), 1))])
    offset = 1
    while offset <= len(shocks):
        sums[:, offset:] += (decays**offset)[:, None] * sums[:, :-offset]
        offset *= 2
    return sums
