"""The log-bilinear network used by the training and scoring tasks of :mod:`~.language_model`."""

import math
from copy import copy

import numpy as np
import pyarrow as pa

# Marks the end of each text, and pads the context before the start of one.
END_CLASS = 0

# Small inputs use smaller batches, so that they still get enough gradient steps.
_BATCH_TOKENS = 2_048
_MIN_STEPS = 256

_TOKENS_PER_NOISE_DRAW = 32
_LOGITS_PER_BATCH = 1 << 17
_MAX_CACHED_CONTEXTS = 1 << 22


class LogBilinear:
    """``P(class | context)`` is proportional to ``prior * exp(prediction · output + bias)``.

    Output embeddings and biases are initialised to zero, so an untrained network returns the prior.
    """

    def __init__(
        self, class_mass: np.ndarray, context_size: int, dimensions: int, seed: int
    ):
        self.prior = class_mass / class_mass.sum()
        self._context = context_size
        self._dimensions = dimensions
        n_params = (2 * len(self.prior) + context_size * dimensions) * dimensions + len(
            self.prior
        )
        self.parameters = np.zeros(n_params, np.float32)
        self._squared_gradients = self._known_totals = None
        inputs, _, projection, _ = self._parts()
        rng = np.random.default_rng(seed)
        inputs[:] = rng.normal(scale=0.1, size=inputs.shape)
        projection[:] = rng.normal(scale=len(projection) ** -0.5, size=projection.shape)

    def with_parameters(self, parameters: np.ndarray) -> "LogBilinear":
        """Return a network of the same shape with its own copy of ``parameters``."""
        network = copy(self)
        network.parameters = parameters.astype(np.float32)
        network._squared_gradients = network._known_totals = None
        return network

    def learn(
        self,
        tokens: np.ndarray,
        noise_samples: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one shuffled AdaGrad pass, contrasting tokens with noise sampled from the prior."""
        if self._squared_gradients is None:
            self._squared_gradients = np.ones_like(self.parameters)
        contexts = self.contexts(tokens)
        n_groups = -(-len(tokens) // _TOKENS_PER_NOISE_DRAW)
        order = np.resize(
            rng.permutation(len(tokens)), (n_groups, _TOKENS_PER_NOISE_DRAW)
        )
        noise = rng.choice(len(self.prior), (n_groups, noise_samples), p=self.prior)
        groups_per_batch = min(
            n_groups // _MIN_STEPS + 1, _BATCH_TOKENS // _TOKENS_PER_NOISE_DRAW
        )
        for start in range(0, n_groups, groups_per_batch):
            rows = order[start : start + groups_per_batch].ravel()
            gradient = self.gradient(
                contexts.take(rows, 0),
                tokens[rows],
                noise[start : start + groups_per_batch],
            )
            self._squared_gradients += gradient * gradient
            self.parameters += (
                learning_rate * gradient / np.sqrt(self._squared_gradients)
            )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive objective.

        Each row of ``noise`` is shared by a group of consecutive targets. The prior is both a
        factor of the model and the noise distribution, so it cancels out of the odds.
        """
        inputs, outputs, projection, biases = self._parts()
        n_groups, n_samples = noise.shape
        context_vectors = inputs.take(contexts, 0).reshape(len(targets), -1)
        predictions = context_vectors @ projection
        grouped = predictions.reshape(n_groups, -1, self._dimensions)
        true_outputs = outputs.take(targets, 0)
        noise_outputs = outputs.take(noise, 0)

        def data_posterior(scores: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(n_samples))))

        true_scores = np.einsum("ij,ij->i", predictions, true_outputs) + biases[targets]
        noise_scores = grouped @ noise_outputs.mT + biases[noise][:, None, :]
        grad_true = (1 - data_posterior(true_scores))[:, None]
        grad_noise = -data_posterior(noise_scores)

        grad_predictions = grad_true * true_outputs + (
            grad_noise @ noise_outputs
        ).reshape(predictions.shape)
        class_ids = np.concatenate([targets, noise.ravel()])
        grad_noise_outputs = (grad_noise.mT @ grouped).reshape(-1, self._dimensions)
        gradients = (
            self._sum_by_class(contexts.ravel(), grad_predictions @ projection.T),
            self._sum_by_class(
                class_ids, np.concatenate([grad_true * predictions, grad_noise_outputs])
            ),
            (context_vectors.T @ grad_predictions).ravel(),
            np.bincount(
                class_ids, np.append(grad_true, grad_noise.sum(axis=1)), len(biases)
            ),
        )
        return np.concatenate(gradients, dtype=np.float32)

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token, normalised over all classes.

        The softmax is computed once per distinct context, with batched matrix products. If the
        number of possible contexts is small enough, their normalisers are cached across calls.
        """
        inputs, outputs, projection, biases = self._parts()
        contexts, context_ids = _distinct_rows(self.contexts(tokens), len(biases))
        predictions = np.ones((len(contexts), self._dimensions + 1), np.float32)
        predictions[:, :-1] = (
            inputs.take(contexts, 0).reshape(len(contexts), -1) @ projection
        )
        outputs = np.column_stack([outputs, biases + np.log(self.prior)]).astype(
            np.float32
        )

        log_normalisers, slots = self._slots_for_totals(contexts)
        cache_misses = np.flatnonzero(np.isnan(log_normalisers[slots]))
        batch_size = max(_LOGITS_PER_BATCH // len(outputs), 1)
        for start in range(0, len(cache_misses), batch_size):
            rows = cache_misses[start : start + batch_size]
            logits = outputs @ predictions[rows].T
            max_logits = logits.max(axis=0)
            np.exp(np.subtract(logits, max_logits, out=logits), out=logits)
            log_normalisers[slots[rows]] = np.log(logits.sum(axis=0)) + max_logits

        scores = -log_normalisers[slots].astype(float)[context_ids]
        batch_size = _LOGITS_PER_BATCH // self._dimensions
        for start in range(0, len(tokens), batch_size):
            rows = slice(start, start + batch_size)
            batch_predictions = predictions.take(context_ids[rows], 0)
            scores[rows] += np.einsum(
                "ij,ij->i", batch_predictions, outputs.take(tokens[rows], 0)
            )
        return scores

    def contexts(self, tokens: np.ndarray) -> np.ndarray:
        """Return the classes preceding each token, nearest first. Requires complete texts."""
        columns = [np.roll(tokens, 1)]
        while len(columns) < self._context:
            columns.append(
                np.where(columns[0] == END_CLASS, END_CLASS, np.roll(columns[-1], 1))
            )
        return np.column_stack(columns)

    def prediction_terms(self) -> np.ndarray:
        """Return each class's contribution to the prediction vector at each context position.

        The axes are whitened, so a unit step along any of them changes class scores equally.
        """
        inputs, outputs, projection, _ = (part.astype(float) for part in self._parts())
        centred = outputs - self.prior @ outputs
        eigenvalues, eigenvectors = np.linalg.eigh(centred.T * self.prior @ centred)
        context_matrices = projection.reshape(
            self._context, self._dimensions, self._dimensions
        )
        return inputs @ context_matrices @ (eigenvectors * np.sqrt(eigenvalues.clip(0)))

    def _slots_for_totals(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-normaliser cache (NaN where missing) and each context's index in it."""
        shape = (len(self.prior),) * self._context
        if math.prod(shape) > _MAX_CACHED_CONTEXTS:
            return np.full(len(contexts), np.nan, np.float32), np.arange(len(contexts))
        if self._known_totals is None:
            self._known_totals = np.full(math.prod(shape), np.nan, np.float32)
        return self._known_totals, np.ravel_multi_index(contexts.T, shape)

    def _parts(self) -> tuple[np.ndarray, ...]:
        """Return views of the input embeddings, output embeddings, context matrices and biases."""
        n_classes = len(self.prior)
        rows = self.parameters[:-n_classes].reshape(-1, self._dimensions)
        inputs = rows[:n_classes]
        outputs = rows[n_classes : 2 * n_classes]
        projection = rows[2 * n_classes :]
        return inputs, outputs, projection, self.parameters[-n_classes:]

    def _sum_by_class(self, class_ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        indices = np.arange(len(self.prior) * self._dimensions).reshape(
            -1, self._dimensions
        )
        return np.bincount(
            indices.take(class_ids, 0).ravel(), vectors.ravel(), indices.size
        )


def _distinct_rows(rows: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the inverse indices. All values must be below ``base``."""
    inverse = rows[:, 0]
    for column in rows.T[1:] if rows.shape[1] > 1 else rows.T:
        encoded = pa.array(inverse.astype(np.int64) * base + column).dictionary_encode()
        inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(inverse.max() + 1, np.int64)
    unique_indices[inverse] = np.arange(len(rows))
    return rows[unique_indices], inverse
