"""A log-bilinear trigram model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two previous symbols are mapped linearly to a predicted embedding. A symbol's
logit is the inner product of its embedding with that prediction, plus its bias.
"""

from functools import cached_property
from typing import Self

import numpy as np

EMBEDDING_DIM = 16
NOISE_SAMPLES = 16
LEARNING_RATE = 0.08

# Groups per minibatch and examples per group. Examples in a group share their noise samples.
_GROUPS, _GROUP_EXAMPLES = 32, 64
_CONTEXT_BATCH_SIZE = 256


class LogBilinear:
    """A log-bilinear model whose weights are views of a flat ``parameters`` vector, for easy averaging.

    ``noise`` is the unigram distribution of the symbols.
    """

    def __init__(self, noise: np.ndarray, parameters: np.ndarray):
        self.noise = noise
        self.parameters = parameters.astype(np.float32)
        self._embeddings, self._mixer, self._biases = self._views(self.parameters)

    def __reduce__(self):
        return LogBilinear, (self.noise, self.parameters)

    @classmethod
    def initial(cls, noise: np.ndarray, seed: int) -> Self:
        """Create an untrained model that approximates the unigram distribution."""
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.1, len(noise) * EMBEDDING_DIM)
        projection = np.tile(np.eye(EMBEDDING_DIM) / 2, (2, 1)).ravel()
        return cls(noise, np.concatenate([embeddings, projection, np.log(noise)]))

    def train(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one AdaGrad epoch, in random order, over rows of two context symbols and a target."""
        indices = rng.permutation(len(trigrams))
        indices = np.resize(
            indices, (-(-len(indices) // _GROUP_EXAMPLES), _GROUP_EXAMPLES)
        )
        noise_samples = rng.choice(
            len(self.noise), (len(indices), NOISE_SAMPLES), p=self.noise
        )
        for start in range(0, len(indices), _GROUPS):
            batch = slice(start, start + _GROUPS)
            gradient = self.gradient(
                trigrams.take(indices[batch], axis=0), noise_samples[batch]
            )
            self._squares[:] += gradient * gradient
            self.parameters -= LEARNING_RATE * gradient / np.sqrt(self._squares)

    def gradient(self, trigrams: np.ndarray, noise_samples: np.ndarray) -> np.ndarray:
        """Compute the NCE loss gradient, contrasting each group's targets with its noise samples."""
        contexts = trigrams[..., :2]
        targets = trigrams[..., 2]
        offsets = self._biases - self._log_expected_noise
        context_emb = self._embeddings.take(contexts, axis=0).reshape(
            *targets.shape, 2 * EMBEDDING_DIM
        )
        target_emb, noise_emb = (
            self._embeddings.take(ids, axis=0) for ids in (targets, noise_samples)
        )
        predicted_emb = context_emb @ self._mixer
        grad_target_logits = (
            _sigmoid(
                np.einsum("gew,gew->ge", predicted_emb, target_emb) + offsets[targets]
            )
            - 1
        )
        grad_noise_logits = _sigmoid(
            predicted_emb @ noise_emb.mT + offsets[noise_samples][:, None]
        )
        grad_predicted = (
            grad_target_logits[..., None] * target_emb + grad_noise_logits @ noise_emb
        )

        gradient = np.zeros_like(self.parameters)
        grad_embeddings, grad_projection, grad_biases = self._views(gradient)
        grad_projection += context_emb.reshape(
            -1, 2 * EMBEDDING_DIM
        ).T @ grad_predicted.reshape(-1, EMBEDDING_DIM)
        grad_biases += np.bincount(
            targets.ravel(), grad_target_logits.ravel(), len(grad_biases)
        )
        grad_biases += np.bincount(
            noise_samples.ravel(),
            grad_noise_logits.sum(axis=1).ravel(),
            len(grad_biases),
        )
        for ids, grad_rows in (
            (contexts, grad_predicted @ self._mixer.T),
            (targets, grad_target_logits[..., None] * predicted_emb),
            (noise_samples, grad_noise_logits.mT @ predicted_emb),
        ):
            np.add.at(
                grad_embeddings.ravel(),
                self._cells.take(ids, axis=0).ravel(),
                grad_rows.ravel(),
            )
        return gradient

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each trigram's target under the full softmax."""
        n_symbols = len(self.noise)
        context_ids = trigrams[:, 0].astype(np.int64) * n_symbols + trigrams[:, 1]
        uncached_ids = np.unique(context_ids[np.isnan(self._log_totals[context_ids])])
        for start in range(0, len(uncached_ids), _CONTEXT_BATCH_SIZE):
            batch = uncached_ids[start : start + _CONTEXT_BATCH_SIZE]
            logits = (
                self._predict(np.column_stack(np.divmod(batch, n_symbols)))
                @ self._embeddings.T
            )
            logits += self._biases
            max_logits = logits.max(axis=1)
            self._log_totals[batch] = max_logits + np.log(
                np.exp(logits - max_logits[:, None]).sum(axis=1)
            )
        chunks = np.array_split(trigrams, 1 + len(trigrams) // 4096)
        return (
            np.concatenate(list(map(self._logits, chunks)))
            - self._log_totals[context_ids]
        )

    def _logits(self, trigrams: np.ndarray) -> np.ndarray:
        predicted_emb = self._predict(trigrams[:, :2])
        targets = trigrams[:, 2]
        target_emb = self._embeddings.take(targets, axis=0)
        return np.einsum("ew,ew->e", predicted_emb, target_emb) + self._biases[targets]

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        return (
            self._embeddings.take(contexts, axis=0).reshape(-1, 2 * EMBEDDING_DIM)
            @ self._mixer
        )

    def _views(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, projection, biases = np.split(
            flat, [len(self.noise) * EMBEDDING_DIM, -len(self.noise)]
        )
        return (
            embeddings.reshape(-1, EMBEDDING_DIM),
            projection.reshape(-1, EMBEDDING_DIM),
            biases,
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        return np.arange(self._embeddings.size).reshape(-1, EMBEDDING_DIM)

    @cached_property
    def _squares(self) -> np.ndarray:
        return np.ones_like(self.parameters)

    @cached_property
    def _log_expected_noise(self) -> np.ndarray:
        return np.log(NOISE_SAMPLES * self.noise).astype(np.float32)

    @cached_property
    def _log_totals(self) -> np.ndarray:
        """Cache of each context's log normaliser, populated lazily during scoring."""
        return np.full(len(self.noise) ** 2, np.nan, np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
