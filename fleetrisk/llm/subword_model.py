"""Text classifier using mean-pooled embeddings of hashed subwords (Joulin et al., "Bag of Tricks", 2016)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
DIMENSIONS = 16
# Confidence stops growing with length once a text has this many characters' worth of subwords.
SATURATION_LENGTH = 256

# Bucket 0 marks positions with no subword. Its embedding stays zero and it is excluded from counts.
_PADDING_BUCKET = 0
_CHUNK_LENGTH = 4096
_BATCH_EXAMPLES, _BATCH_PLACES = 32, 32
_MAX_PULLS = 8
_SNIPPET_LENGTHS = (4, 8, 16, 32, 64, SATURATION_LENGTH)
_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class SubwordModel:
    """An embedding table indexed by hash bucket and a linear layer over ``labels``.

    Mean pooling discards text length, so logits are scaled by ``sharpness`` and by the subword count as a fraction of
    saturation, raised to ``length_power``. Predictions with a probability below ``threshold`` should be rejected.
    """

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.5
    threshold: float = 0.5

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely label for the full text and its probability. Ties go to the first label."""
        total, count = np.zeros(DIMENSIONS), 0
        for buckets in _iter_subword_chunks(_characters(text)):
            valid_buckets = buckets[buckets != _PADDING_BUCKET]
            total += np.ones(len(valid_buckets), np.float32) @ self.embeddings.take(
                valid_buckets, axis=0
            )
            count += len(valid_buckets)
        probs = self.probabilities(
            (total / max(count, 1) @ self.weights)[None], np.array([count])
        )[0]
        return self.labels[probs.argmax()], float(probs.max())

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute calibrated probabilities from each text's logits and subword count."""
        length_scale = (
            np.minimum(counts / (SATURATION_LENGTH * MAX_SUBWORD_LENGTH), 1)
            ** self.length_power
        )
        return _softmax(logits * self.sharpness * length_scale[:, None])


class _Examples:
    """Full texts concatenated into one buffer, with subwords hashed on demand."""

    def __init__(self, texts: Sequence[str]):
        encoded = [_characters(text) for text in texts]
        self.lengths = np.array([len(code_points) for code_points in encoded])
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._characters = np.concatenate(
            [*encoded, _characters(" " * MAX_SUBWORD_LENGTH)]
        )

    def subwords(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the subword buckets at ``positions`` for each text in ``rows``, wrapping at the end of the text."""
        starts = self._starts[rows, None] + positions % self.lengths[rows, None]
        windows = self._characters[
            starts.reshape(-1, 1) + np.arange(MAX_SUBWORD_LENGTH)
        ]
        return _hash_subwords(windows.ravel())[:, ::MAX_SUBWORD_LENGTH].T.reshape(
            len(rows), -1
        )


def has_letter(text: str) -> bool:
    """Return whether the text contains a letter in any script."""
    return any(map(str.isalpha, text))


def train(
    texts: Sequence[str],
    label_ids: np.ndarray,
    labels: Sequence[str],
    steps: int,
    seed: int,
) -> SubwordModel:
    """Fit with SGD on the cross-entropy loss, decaying the learning rate linearly to zero.

    Each step samples random positions from a mini-batch of texts, drawing all labels with equal probability. Updates
    are capped for subwords that dominate a batch; otherwise repetitive texts would make training diverge.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(labels))).astype(
        np.float32
    )
    if len(labels) < 2:
        return SubwordModel(tuple(labels), embeddings, weights)

    examples = _Examples(texts)
    sample_weights = 1 / np.bincount(label_ids)[label_ids]
    batches = rng.choice(
        len(label_ids),
        (steps, _BATCH_EXAMPLES),
        p=sample_weights / sample_weights.sum(),
    )
    for learning_rate, rows in zip(
        np.linspace(1, 0, steps, endpoint=False, dtype=np.float32), batches
    ):
        positions = rng.integers(
            examples.lengths[rows, None], size=(_BATCH_EXAMPLES, _BATCH_PLACES)
        )
        buckets = examples.subwords(rows, positions)
        hidden, counts = _mean_embeddings(embeddings, buckets)
        errors = _softmax(hidden @ weights)
        errors[np.arange(_BATCH_EXAMPLES), label_ids[rows]] -= 1

        updates = (
            -learning_rate
            * _BATCH_PLACES
            * (errors @ weights.T)
            / np.maximum(counts, _BATCH_PLACES)[:, None]
        )
        damping = np.minimum(
            _MAX_PULLS / np.bincount(buckets.ravel())[buckets], 1, dtype=np.float32
        )
        flat_indices = buckets[:, :, None] * DIMENSIONS + np.arange(DIMENSIONS)
        np.add.at(
            embeddings.reshape(-1),
            flat_indices.ravel(),
            (damping[:, :, None] * updates[:, None]).ravel(),
        )
        embeddings[_PADDING_BUCKET] = 0
        gradient = hidden.T @ errors / _BATCH_EXAMPLES
        weights -= learning_rate * gradient / max(np.linalg.norm(gradient), 1)
    return SubwordModel(tuple(labels), embeddings, weights)


def calibrate(
    model: SubwordModel,
    texts: Sequence[str],
    label_ids: np.ndarray,
    min_precision: float,
    seed: int,
) -> SubwordModel:
    """Fit the logit scale and the rejection threshold on held-out texts.

    Full documents are nearly always classified correctly and reveal little about uncertainty, so random snippets are
    used. The scale minimises their cross-entropy; the threshold is the lowest value >= 0.5 that meets ``min_precision``.
    """
    if not len(label_ids) or len(model.labels) < 2:
        return model
    examples = _Examples(texts)
    starts = np.random.default_rng(seed).integers(examples.lengths)[:, None]
    batches = np.array_split(
        np.arange(len(label_ids)), len(label_ids) // _BATCH_EXAMPLES + 1
    )
    snippets = (
        examples.subwords(rows, starts[rows] + np.arange(size))
        for size in _SNIPPET_LENGTHS
        for rows in batches
    )
    hidden, counts = map(
        np.concatenate,
        zip(*[_mean_embeddings(model.embeddings, buckets) for buckets in snippets]),
    )
    logits = hidden.astype(np.float64) @ model.weights
    label_ids = np.tile(label_ids, len(_SNIPPET_LENGTHS))
    # Smooth the labels, as in Platt scaling, so that a few easy examples cannot make the model overconfident.
    smoothing = 1 / (len(label_ids) + 2)
    targets = np.eye(len(model.labels))[label_ids] * (1 - smoothing) + smoothing / len(
        model.labels
    )

    def loss(candidate: SubwordModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-300)
        ).sum()

    grid = product(np.geomspace(0.05, 20, 27), (0.0, 0.25, 0.5, 0.75, 1.0))
    model = min(
        (
            replace(model, sharpness=float(scale), length_power=power)
            for scale, power in grid
        ),
        key=loss,
    )

    probs = model.probabilities(logits, counts)
    by_confidence = np.argsort(-probs.max(axis=1), kind="stable")
    meets_precision = np.cumsum(
        (probs.argmax(axis=1) == label_ids)[by_confidence]
    ) >= min_precision * np.arange(1, len(label_ids) + 1)
    return replace(
        model,
        threshold=max(
            0.5,
            float(probs.max(axis=1)[by_confidence][meets_precision].min(initial=1.0)),
        ),
    )


def _characters(text: str) -> np.ndarray:
    """Return the code points of the lowercased, space-padded text, with ASCII non-letters replaced by spaces."""
    normalized = f" {text.lower()} ".encode().translate(_LETTERS_ONLY).decode()
    return np.frombuffer(normalized.encode("utf-32-le"), "<u4")


def _iter_subword_chunks(code_points: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(code_points), _CHUNK_LENGTH):
        yield _hash_subwords(
            code_points[start : start + _CHUNK_LENGTH + MAX_SUBWORD_LENGTH]
        )[:, :_CHUNK_LENGTH]


def _hash_subwords(code_points: np.ndarray) -> np.ndarray:
    """Hash subwords to buckets by length (rows) and position (columns). Spaces are only allowed at a subword's ends."""
    buckets = np.zeros((MAX_SUBWORD_LENGTH, len(code_points)), np.int32)
    is_letter = code_points != 0x20
    hashes = np.ones(len(code_points), np.uint32)
    valid = is_letter
    for offset in range(min(MAX_SUBWORD_LENGTH, len(code_points))):
        num_positions = len(code_points) - offset
        hashes = (
            (hashes ^ hashes >> 15)[:num_positions] + code_points[offset:]
        ) * _MULTIPLIER
        if offset == 1:
            valid = is_letter[:-1] | is_letter[1:]
        elif offset > 1:
            valid = valid[:-1] & is_letter[offset - 1 : -1]
        buckets[offset, :num_positions] = (hashes >> (32 - BUCKET_BITS)) * valid
    return buckets


def _mean_embeddings(
    embeddings: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = (buckets != _PADDING_BUCKET).sum(axis=1).astype(np.float32)
    totals = np.ones(buckets.shape[1], np.float32) @ embeddings.take(buckets, axis=0)
    return totals / np.maximum(counts, 1)[:, None], counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
