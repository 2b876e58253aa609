from __future__ import annotations

import math

import numpy as np
import pytest

from hailstar.llm import quality
from tests.compare import records
from tests.llm.corpus import documents, labels, random_text


def random_net() -> quality.ByteConvNet:
    rng = np.random.default_rng(1)
    return quality.ByteConvNet(
        *(rng.normal(0, 0.2, param.shape) for param in quality.train([]))
    )


@pytest.mark.parametrize("size", [4, 255, 256, 257, 496, 497, 20_000])
def test_chunks_cover_every_convolution_window(size):
    def byte_windows(data: bytes) -> set[bytes]:
        width = quality.FILTER_WIDTH
        return {data[start : start + width] for start in range(len(data) - width + 1)}

    text = np.random.default_rng(size).bytes(size)
    chunks = [
        bytes(chunk)
        for batch in quality.iter_chunk_batches(text)
        for chunk in batch.T.tolist()
    ]
    assert set().union(*map(byte_windows, chunks)) == byte_windows(text)


def test_gradient_matches_finite_differences():
    net = random_net()
    text = random_text(1, 1500).encode()
    for param, gradient in zip(net, net.gradient(text, 1)):
        for index in np.argsort(-abs(gradient), axis=None)[:5]:
            base_loss = -math.log(net.score(text))
            param.flat[index] += 1e-7
            numerical_gradient = (-math.log(net.score(text)) - base_loss) / 1e-7
            assert numerical_gradient == pytest.approx(gradient.flat[index], rel=1e-3)


def test_detects_trailing_noise_in_held_out_texts(spark):
    # The noise is synthetic test data.
    rows = [
        (n, random_text(n, 20 + n % 200) + " $$$ ### $$$" * (n % 3 == 0))
        for n in range(300)
    ]
    train_labels = labels(spark, [(n, int(n % 3 > 0)) for n in range(200)])
    net = quality.fit(documents(spark, rows), train_labels)
    held_out = quality.score_quality(documents(spark, rows[200:]), net)
    assert all((row.score >= 0.7) == (row.doc_id % 3 > 0) for row in held_out.collect())
    long_text = random_text(0, 50_000)
    assert (
        net.score(f"{long_text} $$$ ###".encode()) < 0.5 < net.score(long_text.encode())
    )


def test_edge_case_scores_depend_only_on_text(odd_docs):
    net = random_net()
    scored = records(quality.score_quality(odd_docs, net).select("text", "score"))
    assert len(scored) == 12
    assert all(
        0 <= score == net.score((text or "").encode()) <= 1 for text, score in scored
    )


def test_handles_empty_input(spark, no_docs):
    net = quality.fit(no_docs, labels(spark, []))
    assert (
        net.score(b"anything") == 0.5 and quality.score_quality(no_docs, net).isEmpty()
    )
