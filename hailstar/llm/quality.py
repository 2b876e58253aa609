"""Text quality classification with a small byte-level convolutional network in NumPy.

The full text is split into overlapping chunks. Each filter is convolved over a chunk's bytes and
max-pooled. The mean and maximum of the pooled activations across chunks feed one logistic unit,
so both document-wide patterns and single occurrences can affect the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hailstar.llm import tasks
from hailstar.llm.sampling import Example, sample_labelled_examples

CHUNK_BYTES, CHUNK_OVERLAP = 256, 16
FILTERS, FILTER_WIDTH = 16, 4

_PADDING = 256
_CHUNKS_PER_BATCH = 32
_BATCH_TEXTS = 16
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.02


def iter_chunk_batches(text: bytes) -> Iterator[np.ndarray]:
    """Yield matrices with one chunk per column, aligning the last chunk to the end of the text."""
    byte_values = np.frombuffer(text, np.uint8)
    if len(byte_values) < FILTER_WIDTH:
        byte_values = np.append(
            byte_values, [_PADDING] * (FILTER_WIDTH - len(byte_values))
        )
    chunk_size = min(CHUNK_BYTES, len(byte_values))
    last_start = len(byte_values) - chunk_size
    starts = np.append(
        np.arange(0, last_start, CHUNK_BYTES - CHUNK_OVERLAP), last_start
    )
    for i in range(0, len(starts), _CHUNKS_PER_BATCH):
        positions = np.arange(chunk_size)[:, None] + starts[i : i + _CHUNKS_PER_BATCH]
        yield byte_values[positions].astype(np.intp)


class ByteConvNet(NamedTuple):
    """Model parameters: ``filters[offset, byte, filter]``, mean/max output weights and the bias."""

    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, chunk and filter.

        With one-hot encoded bytes, the convolution reduces to a sum of lookups.
        """
        num_positions = len(chunks) - FILTER_WIDTH + 1
        responses = self.filters[0].take(chunks[:num_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            responses += self.filters[offset].take(
                chunks[offset : offset + num_positions], axis=0
            )
        return responses

    def _combine(self, pooled: np.ndarray) -> tuple[np.ndarray, float]:
        features = np.stack([pooled.mean(axis=0), pooled.max(axis=0)])
        logit = float((features * self.output).sum() + self.bias[0])
        return features, (1 + np.tanh(logit / 2)) / 2

    def score(self, text: bytes) -> float:
        pooled = [
            self._responses(chunks).max(axis=0, initial=0)
            for chunks in iter_chunk_batches(text)
        ]
        return float(self._combine(np.concatenate(pooled))[1])

    def gradient(self, text: bytes, label: int) -> ByteConvNet:
        """Compute the log loss gradient, which flows only to the bytes selected by max pooling."""
        pooled, argmax_bytes = [], []
        for chunks in iter_chunk_batches(text):
            responses = self._responses(chunks)
            pooled.append(responses.max(axis=0, initial=0))
            positions = (
                responses.argmax(axis=0) + np.arange(FILTER_WIDTH)[:, None, None]
            )
            argmax_bytes.append(chunks[positions, np.arange(chunks.shape[1])[:, None]])
        pooled = np.concatenate(pooled)
        argmax_bytes = np.concatenate(argmax_bytes, axis=1)
        features, probability = self._combine(pooled)
        error = probability - label

        filter_ids = np.arange(pooled.shape[1])
        grad_pooled = np.tile(self.output[0] / len(pooled), (len(pooled), 1))
        grad_pooled[pooled.argmax(axis=0), filter_ids] += self.output[1]
        grad_filters = np.zeros_like(self.filters)
        offsets = np.arange(FILTER_WIDTH)[:, None, None]
        np.add.at(
            grad_filters,
            (offsets, argmax_bytes, filter_ids),
            error * grad_pooled * (pooled > 0),
        )
        return ByteConvNet(grad_filters, error * features, np.array([error]))


def _init_filters(examples: Sequence[Example], rng: np.random.Generator) -> np.ndarray:
    """Initialize random filters biased towards the bytes typical of either label.

    Only bytes selected by max pooling receive gradients, so rare but predictive bytes need this
    bias to be learned.
    """
    doc_freqs = np.ones((2, _PADDING + 1))
    label_counts = np.full((2, 1), 2)
    for text, label in examples:
        doc_freqs[int(label), list(set(text))] += 1
        label_counts[int(label)] += 1
    negative_rates, positive_rates = doc_freqs / label_counts
    means = np.outer(positive_rates - negative_rates, np.linspace(-0.3, 0.3, FILTERS))
    return rng.normal(means, 0.02, (FILTER_WIDTH, *means.shape)).astype(np.float32)


def train(examples: Sequence[Example], steps: int = 800, seed: int = 0) -> ByteConvNet:
    """Minimize log loss using Adam with weight decay. With no examples, every score is 0.5."""
    rng = np.random.default_rng(seed)
    model = ByteConvNet(
        _init_filters(examples, rng), np.zeros((2, FILTERS)), np.zeros(1)
    )
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1 if examples else 0):
        batch_grads = [
            model.gradient(*examples[i])
            for i in rng.choice(len(examples), _BATCH_TEXTS)
        ]
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, exp_avg, exp_avg_sq, grads in zip(
            model, exp_avgs, exp_avg_sqs, zip(*batch_grads)
        ):
            grad = np.mean(grads, axis=0)
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4)
            )
            param -= learning_rate * (update + _WEIGHT_DECAY * param)
    return model


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4000, max_bytes: int = 16 << 20
) -> ByteConvNet:
    """Train on a sample of at most ``max_rows`` full texts and ``max_bytes`` bytes.

    ``labels`` has columns ``(doc_id, label)``, with 1 for high quality and 0 for low quality.
    """
    return train(sample_labelled_examples(docs, labels, max_rows, max_bytes))


def score_quality(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based on its full text.

    Null text is scored as empty text, which is a single chunk of padding. All rows are preserved,
    including duplicates and rows with a null id. No shuffle is required.
    """
    return docs.withColumn("score", tasks.apply_text_udf(model.score, "double"))
