"""A linear-chain conditional random field (CRF) with binary tags (Lafferty et al., 2001).

Sequences are concatenated and processed as one batch. The forward and backward passes are prefix
products of 2 x 2 matrices computed with a vectorized prefix scan, so long documents need neither a
per-token loop nor chunking.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Clip log odds to avoid overflow. Probabilities already saturate in floating point at this value.
_MAX_LOG_ODDS = 60.0


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters. A tag sequence scores `transitions[a, b]` for each adjacent tag pair, with
    an implicit start tag of 0, plus the `bias` and feature `weights` of each token tagged 1.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(
        self, emission_scores: np.ndarray, is_first: np.ndarray
    ) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its summed feature weights."""
        if len(emission_scores) == 0:
            return np.empty(0)
        return forward_backward(
            emission_scores + self.bias, is_first, self.transitions
        )[0][:, 1].sum(axis=0)


def forward_backward(
    log_odds: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals and the log partition function.

    Marginal [a, b, t] is the probability of tag a at token t - 1 and tag b at token t.
    """
    emissions = np.stack([np.ones(len(log_odds)), _clipped_exp(log_odds)])
    potentials = _clipped_exp(transitions)[:, :, None] * emissions
    # Identical rows make a sequence's first token independent of the preceding sequence.
    potentials[1] = np.where(is_first, potentials[0], potentials[1])

    alpha = np.roll(
        _normalised_prefix_products(np.array([1.0, 0.0]), potentials), 1, axis=1
    )
    alpha[:, is_first] = [[1.0], [0.0]]
    reversed_beta = _normalised_prefix_products(
        np.ones(2), potentials.transpose(1, 0, 2)[:, :, ::-1]
    )
    beta = np.concatenate([reversed_beta[:, :-1][:, ::-1], np.ones((2, 1))], axis=1)

    forward_scores = alpha[:, None] * potentials
    pair_scores = forward_scores * beta
    return (
        pair_scores / pair_scores.sum(axis=(0, 1)),
        np.log(forward_scores.sum(axis=(0, 1))).sum(),
    )


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    penalties: np.ndarray,
    iterations: int = 80,
) -> ChainCrf:
    """Fit a CRF by maximising the log-likelihood of `tags` with per-weight L2 `penalties`.

    Each weight adds `penalty * weight**2 / 2` to the loss. `features` has one row of feature ids
    per token, where id 0 means no feature.
    """
    prev_tags = np.where(is_first, 0, np.roll(tags, 1))
    transition_counts = np.bincount(2 * prev_tags + tags, minlength=4)
    all_penalties = np.concatenate(
        [penalties, [penalties.min()], np.full(4, penalties.max())]
    )
    token_indices = np.nonzero(features)[0]
    feature_ids = features[features > 0]

    def unpack(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-5], params[-5], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        crf = unpack(params)
        log_odds = (
            np.bincount(token_indices, crf.weights[feature_ids], len(tags)) + crf.bias
        )
        log_odds = log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        pair_marginals, log_partition = forward_backward(
            log_odds, is_first, crf.transitions
        )
        transition_score = (
            crf.transitions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS).ravel()
            @ transition_counts
        )
        loss = (
            log_partition
            - log_odds @ tags
            - transition_score
            + all_penalties @ params**2 / 2
        )
        residuals = pair_marginals[:, 1].sum(axis=0) - tags
        weight_grad = np.bincount(feature_ids, residuals[token_indices], len(penalties))
        transition_grad = pair_marginals.sum(axis=2).ravel() - transition_counts
        return (
            loss,
            np.concatenate([weight_grad, [residuals.sum()], transition_grad])
            + all_penalties * params,
        )

    return unpack(minimise(objective, np.zeros(len(all_penalties)), iterations))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=10)
    loss, grad = objective(params)
    for _ in range(iterations):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (grad, grad * np.linalg.norm(grad))
        )
        direction = direction * (step @ grad_diff) / max(grad_diff @ grad_diff, 1e-300)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * grad @ direction:
            direction = direction / 2
        if direction @ (trial[1] - grad) < 1e-10:
            break
        history.append((direction, trial[1] - grad))
        params, (loss, grad) = params + direction, trial
    return params


def _normalised_prefix_products(
    initial: np.ndarray, matrices: np.ndarray
) -> np.ndarray:
    """Multiply the row vector `initial` by matrices 0 to t for each column t, scaled to sum to 1."""
    count = matrices.shape[2]
    products = np.empty((2, count))
    if count > 1:
        left = matrices[:, :, : count - 1 : 2]
        right = matrices[:, :, 1::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, 1::2] = _normalised_prefix_products(
            initial, pair_products / pair_products.sum(axis=(0, 1))
        )
    prev_products = np.concatenate(
        [initial[:, None], products[:, 1 : count - 1 : 2]], axis=1
    )
    even_products = (
        prev_products[0] * matrices[0, :, ::2] + prev_products[1] * matrices[1, :, ::2]
    )
    products[:, ::2] = even_products / even_products.sum(axis=0)
    return products


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    return np.exp(values.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
