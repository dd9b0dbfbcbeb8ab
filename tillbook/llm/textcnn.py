"""A convolutional text classifier in NumPy (based on Kim, EMNLP 2014).

A word's embedding is the sum of two hashed vectors, one for the word and one for its stem. Filters
of several widths are convolved over the whole text, followed by global max pooling and a logistic
output layer. A single informative phrase can therefore drive the score regardless of text length.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.batches import (
    EncodedWords,
    array_from_buffers,
    hash_strings,
    lengths_to_offsets,
    chunk_texts,
    get_utf8_buffers,
    split_words,
)

_PUNCTUATION_AS_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_AS_SPACE[list(string.punctuation.encode())] = ord(" ")
_UNICODE_PUNCTUATION = "¡¿«»‘’“”„…–—"
_INFORMATIVE_BUCKETS = 8
_WILSON_Z_SCORE = 3.0


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters for the classifier.

    Words hash to 32 bits, so rare words seldom collide with informative ones. To bound the model
    size, only the ``max_buckets`` most frequent buckets that occur in at least ``min_texts``
    training texts get an embedding; all others are zero. During training, a ``word_dropout``
    fraction of words is represented by the stem alone, to simulate unseen word forms. The loss
    assumes a positive fraction ``label_noise`` of incorrect labels, to avoid overfitting to them.
    """

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_chars: int = 5
    min_texts: int = 2
    max_buckets: int = 1 << 17
    steps: int = 400
    batch_texts: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    word_dropout: float = 0.1
    label_noise: float = 0.02
    seed: int = 0


class TextClassifier:
    """Binary text classifier. Predicts a constant unless trained on both labels, 0 and 1."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        config: NetworkConfig = NetworkConfig(),
    ):
        self._network = config
        self._span = max(config.widths)
        self._constant = None
        if labels.all() or not labels.any():
            self._constant = labels.sum() / (len(labels) + 1)
            return
        hashed_texts = [
            buckets[codes]
            for words, buckets in map(self._hashed_words, chunk_texts(texts))
            for codes in np.split(words.codes, words.offsets[1:-1])
        ]
        rng = np.random.default_rng(config.seed)
        self._initialise(hashed_texts, labels, rng)
        self._train([self._rows(buckets) for buckets in hashed_texts], labels, rng)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text. Texts must be non-null."""
        if self._constant is not None or not len(texts):
            return np.full(len(texts), self._constant, float)
        return np.concatenate(
            [self._scores(chunk) for chunk in chunk_texts(texts, 1 << 19)]
        )

    def _scores(self, texts: pa.Array) -> np.ndarray:
        words, buckets = self._hashed_words(texts)
        vectors = self._embeddings[np.vstack([[0, 0], self._rows(buckets)])].sum(axis=1)
        codes, starts = self._padded(words.codes + 1, words.offsets)
        pooled = np.full((len(self._filters), len(texts)), -np.inf, np.float32)
        # Process positions in blocks so activations fit in the CPU cache, even for a huge text.
        for start in range(0, starts[-1], 4096):
            end = min(start + 4096, starts[-1])
            windows = self._windows(vectors[codes[start : end + self._span - 1]])
            conv_out = self._filters @ windows.T
            low = starts.searchsorted(start, "right") - 1
            high = starts.searchsorted(end)
            maxima = np.maximum.reduceat(
                conv_out, np.maximum(starts[low:high] - start, 0), axis=1
            )
            np.maximum(pooled[:, low:high], maxima, out=pooled[:, low:high])
        return self._head(pooled.T)[1]

    def _hashed_words(self, texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
        """Return the encoded words and the (word, stem) hash buckets of each distinct word."""
        data, offsets = get_utf8_buffers(texts)
        words = split_words(
            array_from_buffers(pa.string(), _PUNCTUATION_AS_SPACE[data], offsets)
        )
        terms = pc.utf8_trim(pc.utf8_lower(words.distinct), _UNICODE_PUNCTUATION)
        stems = pc.utf8_slice_codeunits(
            terms, 0, self._network.stem_chars
        ).dictionary_encode()
        stem_hashes = hash_strings(stems.dictionary)[stems.indices.to_numpy()]
        return words, np.column_stack([hash_strings(terms), stem_hashes >> 32]).astype(
            np.uint32
        )

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Map buckets to embedding table rows. Unknown buckets map to row 0, which stays zero."""
        indices = self._buckets.searchsorted(buckets, "right") - 1
        return np.where(self._buckets[indices] == buckets, indices, 0).astype(np.int32)

    def _padded(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad texts so no window spans two; return the result and per-text window offsets."""
        pad_width = self._span - 1
        padded = np.insert(words, np.repeat(offsets, pad_width), 0, axis=0)
        return padded, offsets + pad_width * np.arange(len(offsets))

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        dim = self._network.dimensions
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), self._span * dim
        )
        return np.ascontiguousarray(windows[::dim])

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self._filter_bias, 0)
        logits = (hidden * self._output).sum(axis=1, dtype=float) + self._output_bias
        return hidden, 0.5 + 0.5 * np.tanh(logits / 2)

    def _initialise(
        self,
        hashed_texts: list[np.ndarray],
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Select buckets and initialise weights, seeding embedding dimension 0 with evidence scores.

        Max pooling passes a gradient to only one window per filter. With purely random
        initialisation, the model would pick up spurious words and overfit the training examples.
        """
        config = self._network
        doc_buckets = [np.unique(buckets) for buckets in hashed_texts]
        buckets, doc_freq = np.unique(np.concatenate(doc_buckets), return_counts=True)
        common = np.flatnonzero((doc_freq >= config.min_texts) & (buckets > 0))
        selected = np.sort(
            common[np.argsort(-doc_freq[common], kind="stable")[: config.max_buckets]]
        )
        self._buckets = np.append(np.uint32(0), buckets[selected])
        self._embeddings = np.zeros((len(self._buckets), config.dimensions), np.float32)
        self._embeddings[1:] = rng.normal(0, 0.05, (len(selected), config.dimensions))
        positives = [
            np.unique(self._rows(doc_buckets[i])) for i in np.flatnonzero(labels)
        ]
        self._embeddings[1:, 0] = _compute_evidence_scores(
            [rows[rows > 0] - 1 for rows in positives],
            doc_freq[selected],
            labels.mean(),
        )

        widths = np.repeat(config.widths, config.filters_per_width)[:, None]
        self._reach = (
            np.arange(self._span * config.dimensions) < widths * config.dimensions
        )
        filters = rng.normal(0, 0.3, self._reach.shape)
        filters[:, :: config.dimensions] = 1 / widths
        self._filters = (filters * self._reach).astype(np.float32)
        self._filter_bias = np.zeros(len(widths), np.float32)
        self._output = rng.normal(0.3, 0.1, len(widths)).astype(np.float32)
        self._output_bias = np.full(1, -4, np.float32)

    def _train(
        self, examples: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train on class-balanced batches, using Adam for the layers and SGD for the embeddings."""
        config = self._network
        params = [self._filters, self._filter_bias, self._output, self._output_bias]
        moments = [np.zeros((2, *param.shape)) for param in params]
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(1, config.steps + 1):
            batch = np.hstack(
                [rng.choice(idx, config.batch_texts // 2) for idx in class_indices]
            )
            rows = np.concatenate([examples[i] for i in batch])
            rows[rng.random(len(rows)) < config.word_dropout, 0] = 0
            offsets = lengths_to_offsets(np.array([len(examples[i]) for i in batch]))
            gradients = self._backward(*self._padded(rows, offsets), labels[batch])
            step_size = (
                config.learning_rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            )
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                params, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def _backward(
        self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Backpropagate the log loss, update the embeddings and return the layer gradients."""
        windows = self._windows(
            self._embeddings[rows[:, 0]] + self._embeddings[rows[:, 1]]
        )
        conv_out = self._filters @ windows.T
        argmax = np.array(
            [a + conv_out[:, a:b].argmax(axis=1) for a, b in zip(starts, starts[1:])]
        )
        hidden, scores = self._head(conv_out[np.arange(len(conv_out)), argmax])
        likelihood = np.where(
            labels, 1 - self._network.label_noise, self._network.label_noise
        )
        posterior = (
            scores
            * likelihood
            / (scores * likelihood + (1 - scores) * (1 - likelihood))
        )
        d_logits = ((scores - posterior) / len(labels)).astype(np.float32)
        d_pooled = d_logits[:, None] * self._output * (hidden > 0)
        d_words = (d_pooled[:, :, None] * self._filters).reshape(
            *argmax.shape, self._span, 1, -1
        )
        active_rows = rows[argmax[:, :, None] + np.arange(self._span)]
        np.subtract.at(
            self._embeddings, active_rows, self._network.embedding_rate * d_words
        )
        self._embeddings[0] = 0
        d_filters = np.einsum("tf,tfw->fw", d_pooled, windows[argmax]) * self._reach
        return [
            d_filters,
            d_pooled.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        ]


def _compute_evidence_scores(
    positives: list[np.ndarray], doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each bucket from 0 to 2 by how far its positive rate exceeds the base rate.

    The positive rate is estimated by its Wilson lower bound. ``positives`` holds the buckets of
    each text with label 1, and ``doc_freq`` is each bucket's document frequency over all texts.
    A positive text counts only towards its most informative buckets. Otherwise every rare word in
    a text with many near-duplicates would look predictive.
    """

    def score_buckets(doc_buckets: list[np.ndarray]) -> np.ndarray:
        hits = np.bincount(np.concatenate(doc_buckets), minlength=len(doc_freq))
        trials = hits + misses
        margin = _WILSON_Z_SCORE * np.sqrt(
            hits * misses / np.maximum(trials, 1) + _WILSON_Z_SCORE**2 / 4
        )
        return (
            (hits + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2)
            - base_rate
        ) / (1 - base_rate)

    misses = doc_freq - np.bincount(np.concatenate(positives), minlength=len(doc_freq))
    scores = score_buckets(positives)
    top_buckets = [
        buckets[np.argsort(-scores[buckets])[:_INFORMATIVE_BUCKETS]]
        for buckets in positives
    ]
    return 2 * np.maximum(score_buckets(top_buckets), 0)
