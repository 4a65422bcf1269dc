"""The second factor of :mod:`~.language_model`: a word's probability given its class and context.

This factor is also log-bilinear. Each word has an output vector, whose dot product with the
network's prediction is the word's *score* for the context. Summing over millions of words for every
context is infeasible, so predictions are quantised to a few *states*, and each class is normalised
once per state.

With the predictions fixed, the noise-contrastive objective decomposes into one term per word, which
needs only that word's counts by state. Any task can therefore fit any subset of the vocabulary.
"""

import numpy as np

from jobtide.llm.log_bilinear import LogBilinear
from jobtide.llm.tasks import binary_rows

_NUM_SAMPLED_CONTEXTS = 20_000
_KMEANS_ITERATIONS = 20

_PREDICTION_NORM = 1.5
_FIT_ITERATIONS = 30
_MOMENTUM = 0.7


class StateCodebook:
    """A k-means codebook of a network's predictions for contexts sampled from its class prior.

    Two contexts are close if they produce similar class scores, both for the next token and for the
    later tokens they still influence. ``predictions`` holds the direction of each state's centroid
    plus a constant for the word biases, reduced to the fewest dimensions that span them.
    """

    def __init__(self, network: LogBilinear, count: int, seed: int):
        terms, rng = network.prediction_terms(), np.random.default_rng(seed)
        padded = np.concatenate([terms, np.zeros_like(terms)])
        terms = np.dstack(
            [padded[offset : offset + len(terms)] for offset in range(len(terms))]
        )
        sampled_classes = rng.choice(
            len(network.prior), (len(terms), _NUM_SAMPLED_CONTEXTS), p=network.prior
        )
        points = sum(term[classes] for term, classes in zip(terms, sampled_classes))
        centroids = _fit_kmeans(points, count, rng)
        self._nearness = (terms @ centroids.T).astype(np.float32)
        self._nearness[0] -= (centroids**2).sum(axis=1) / 2
        directions = centroids - points.mean(axis=0)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-9)
        with_bias = np.column_stack([_PREDICTION_NORM * directions, np.ones(count)])
        self.predictions = np.linalg.qr(with_bias.T, mode="r").T

    def of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the nearest state for each context, given as a row of preceding classes."""
        scores = self._nearness[0].take(contexts[:, 0], 0)
        for term, classes in zip(self._nearness[1:], contexts.T[1:]):
            scores += term.take(classes, 0)
        return scores.argmax(axis=1)


def fit_vectors(
    observed: np.ndarray,
    expected: np.ndarray,
    predictions: np.ndarray,
    noise_samples: int,
) -> np.ndarray:
    """Fit each word's vector by noise-contrastive estimation with a standard normal prior.

    ``observed`` holds the word's count in each state, and ``expected`` its counts if it were
    independent of context. The noise counts are ``noise_samples`` times ``expected``, so no
    sampling is needed.
    """
    vectors, velocity = np.zeros((2, len(observed), predictions.shape[1]))
    total_counts = observed + noise_samples * expected
    step_size = 1 / (
        observed.sum(axis=1, keepdims=True) * (predictions**2).sum(axis=1).max() + 1
    )
    for _ in range(_FIT_ITERATIONS):
        data_probability = 1 / (1 + noise_samples * np.exp(-vectors @ predictions.T))
        gradient = (observed - total_counts * data_probability) @ predictions - vectors
        velocity = _MOMENTUM * velocity + step_size * gradient
        vectors += velocity
    return vectors


def leanings(
    observed: np.ndarray,
    state_shares: np.ndarray,
    predictions: np.ndarray,
    noise_samples: int,
) -> np.ndarray:
    """Return the dot product of each word vector with each state's prediction, as a log10 factor.

    ``state_shares`` is the distribution of each word's class over the states. Most words are rare
    and have identical counts and shares, so rows are deduplicated before fitting.
    """
    rows = np.ascontiguousarray(
        np.hstack([observed, state_shares * observed.sum(axis=1, keepdims=True)])
    )
    offsets = np.arange(len(rows) + 1) * rows.shape[1]
    encoded = binary_rows(rows.ravel(), offsets).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse_indices] = np.arange(len(rows))
    vectors = fit_vectors(
        *np.hsplit(rows[unique_indices], 2), predictions, noise_samples
    )
    return (vectors @ predictions.T / np.log(10)).astype(np.float32)[inverse_indices]


def _fit_kmeans(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding. Too few distinct points give duplicate centroids."""
    centroids = np.empty((count, points.shape[1]))
    min_sq_distances = np.full(len(points), 1e30)
    for centroid in centroids:
        centroid[:] = points[
            rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())
        ]
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centroid) ** 2).sum(axis=1) + 1e-30
        )
    for _ in range(_KMEANS_ITERATIONS):
        labels = (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
        for cluster_id in np.unique(labels):
            centroids[cluster_id] = points[labels == cluster_id].mean(axis=0)
    return centroids
