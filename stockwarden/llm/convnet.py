"""A small byte-level convolutional neural network implemented in NumPy.

Each text is split into overlapping chunks, which are embedded, convolved and max-pooled per filter.
The activations are then mean- and max-pooled across chunks and fed to a logistic head. Mean pooling
captures the overall character of the text, while max pooling captures patterns that occur anywhere in it.
"""

from typing import NamedTuple

import numpy as np

_CHUNK_BYTES = 256
_OVERLAP_BYTES = 32
_EMBEDDING_DIM = 8
_KERNEL_SIZE = 5
_NUM_FILTERS = 48
# Token id used to pad texts shorter than one chunk.
_PADDING_ID = 256
# Number of chunks convolved at a time, chosen so the working set fits in the CPU cache.
_CHUNKS_PER_BLOCK = 16


class Weights(NamedTuple):
    """The parameters of the network, or a gradient with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray


_LEARNING_RATES = Weights(
    embedding=0.01, filters=0.003, filter_bias=0.003, head=0.1, head_bias=0.1
)
_HEAD_L2_PENALTY = 0.05
_NEWTON_STEPS = 15


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise random embeddings and filters with a zero head, so every text starts at probability 0.5."""
    fan_in = _KERNEL_SIZE * _EMBEDDING_DIM
    embedding = rng.normal(size=(_EMBEDDING_DIM, _PADDING_ID + 1))
    filters = rng.normal(0, fan_in**-0.5, (_NUM_FILTERS, fan_in))
    params = (
        embedding,
        filters,
        np.full(_NUM_FILTERS, -1.0),
        np.zeros(2 * _NUM_FILTERS),
        np.zeros(1),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def probability(weights: Weights, text: bytes) -> float:
    """Return the predicted probability for a whole text."""
    return _predict_from_pooled(weights, _extract_features(weights, text))


def compute_gradient(weights: Weights, text: bytes, label: float) -> Weights:
    """Compute the cross-entropy gradient for one text. It flows only through the windows selected by max pooling."""
    chunks = _chunk_text(text)
    windows = _embed_windows(weights, chunks)
    feature_maps = _convolve(weights, windows)
    max_positions = feature_maps.argmax(axis=2)
    chunk_idx = np.arange(len(chunks))
    activations = _apply_bias_relu(weights, feature_maps.max(axis=2))
    pooled = _mean_max_pool(activations)
    error = _predict_from_pooled(weights, pooled) - label

    grad_mean, grad_max = np.split(error * weights.head, 2)
    is_max_chunk = chunk_idx == activations.argmax(axis=1)[:, None]
    grad_chunk_max = (
        grad_mean[:, None] / len(chunks) + grad_max[:, None] * is_max_chunk
    ) * (activations > 0)
    grad_filters = np.einsum(
        "fc,tfc->ft", grad_chunk_max, windows[:, chunk_idx, max_positions]
    )
    token_ids = chunks[
        chunk_idx[:, None], max_positions[:, :, None] + np.arange(_KERNEL_SIZE)
    ].ravel()
    grad_windows = np.einsum(
        "fc,fke->efck",
        grad_chunk_max,
        weights.filters.reshape(_NUM_FILTERS, _KERNEL_SIZE, _EMBEDDING_DIM),
    )
    grad_embedding = np.stack(
        [
            np.bincount(token_ids, channel.ravel(), _PADDING_ID + 1)
            for channel in grad_windows
        ]
    )
    return Weights(
        grad_embedding,
        grad_filters,
        grad_chunk_max.sum(axis=1),
        error * pooled,
        np.array([error]),
    )


def train(
    texts: list[bytes], labels: list[float], steps: int, seed: int, batch_size: int = 16
) -> Weights:
    """Train the network with Adam and linear learning rate decay. Return the initial weights if there are no texts.

    Batches use class-balanced sampling so that rare kinds of low-quality text are seen often enough.
    The head is then refitted on the original class distribution to calibrate the probabilities.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if not texts:
        return weights
    is_positive = np.array(labels) >= 0.5
    sample_weights = 1 / np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step, batch_indices in enumerate(
        rng.choice(
            len(texts), (steps, batch_size), p=sample_weights / sample_weights.sum()
        ),
        1,
    ):
        gradients = [
            compute_gradient(weights, texts[idx], labels[idx]) for idx in batch_indices
        ]
        lr_scale = (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, lr, (first_moment, second_moment), param_grads in zip(
            weights, _LEARNING_RATES, moments, zip(*gradients)
        ):
            grad = np.mean(param_grads, axis=0)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= lr * lr_scale * first_moment / (np.sqrt(second_moment) + 1e-8)
    return _refit_head(weights, texts, labels)


def _refit_head(weights: Weights, texts: list[bytes], labels: list[float]) -> Weights:
    """Refit the logistic head with the filters frozen, using Newton's method with a small L2 penalty."""
    features = np.array([_extract_features(weights, text) for text in texts], float)
    feature_means = features.mean(axis=0)
    design_matrix = np.column_stack([features - feature_means, np.ones(len(texts))])
    head = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ head)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + _HEAD_L2_PENALTY * np.eye(len(head))
        head -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + _HEAD_L2_PENALTY * head
        )
    return weights._replace(
        head=head[:-1], head_bias=head[-1:] - head[:-1] @ feature_means
    )


def _extract_features(weights: Weights, text: bytes) -> np.ndarray:
    chunks = _chunk_text(text)
    blocks = (
        chunks[start : start + _CHUNKS_PER_BLOCK]
        for start in range(0, len(chunks), _CHUNKS_PER_BLOCK)
    )
    chunk_maxima = np.hstack(
        [
            _convolve(weights, _embed_windows(weights, block)).max(axis=2)
            for block in blocks
        ]
    )
    return _mean_max_pool(_apply_bias_relu(weights, chunk_maxima))


def _chunk_text(text: bytes) -> np.ndarray:
    """Split text into overlapping chunks of token ids. The last chunk is aligned to the end to keep it full length."""
    token_ids = np.full(max(len(text), _CHUNK_BYTES), _PADDING_ID, np.uint16)
    token_ids[: len(text)] = np.frombuffer(text, np.uint8)
    last_start = len(token_ids) - _CHUNK_BYTES
    starts = [*range(0, last_start, _CHUNK_BYTES - _OVERLAP_BYTES), last_start]
    return np.stack([token_ids[start : start + _CHUNK_BYTES] for start in starts])


def _embed_windows(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the embedded sliding windows, with shape (kernel size * embedding dim, chunks, positions)."""
    embedded = weights.embedding.take(chunks, axis=1)
    num_positions = _CHUNK_BYTES - _KERNEL_SIZE + 1
    return np.concatenate(
        [embedded[:, :, shift : shift + num_positions] for shift in range(_KERNEL_SIZE)]
    )


def _convolve(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Apply the filters with one matrix product per chunk, small enough that BLAS stays single-threaded."""
    return (weights.filters @ windows.swapaxes(0, 1)).swapaxes(0, 1)


def _apply_bias_relu(weights: Weights, chunk_maxima: np.ndarray) -> np.ndarray:
    return np.maximum(chunk_maxima + weights.filter_bias[:, None], 0)


def _mean_max_pool(activations: np.ndarray) -> np.ndarray:
    return np.concatenate([activations.mean(axis=1), activations.max(axis=1)])


def _predict_from_pooled(weights: Weights, pooled: np.ndarray) -> float:
    return float(_sigmoid(weights.head @ pooled + weights.head_bias[0]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
