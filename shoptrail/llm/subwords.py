"""A fastText-style bag-of-subwords classifier: averaged embeddings fed to a linear softmax layer.

Each word is represented by itself and its character n-grams, so an out-of-vocabulary misspelling
still shares most embeddings with the original word. See Joulin et al., "Bag of Tricks for Efficient
Text Classification" (2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import strings_from_offsets, segment_sums
from shoptrail.llm.words import HASH_BASE, SPACE, Words

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 22
BUCKETS = 1 << BUCKET_BITS

# Smooth every bag with this many neutral subwords, about one sentence's worth. This gives an empty
# text a defined score and prevents a single subword from dominating a very short text.
PADDING = 200

# An informative subword is a tiny fraction of a bag. Scaling the mean keeps vectors near unit norm.
GAIN = 100.0
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-5


class HashedSubwords:
    """Hashed subword features for a batch of texts, stored once per distinct word.

    `buckets[i]` belongs to the distinct word `owners[i]`. Text t consists of the word ids
    `words[bounds[t] : bounds[t + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        words = Words.folded(texts)
        encoded = strings_from_offsets(words.data, words.starts).dictionary_encode()
        self.words = encoded.indices.to_numpy()
        self.bounds = words.bounds
        self.distinct = len(encoded.dictionary)
        joined_words = " " + "".join(encoded.dictionary.to_numpy(zero_copy_only=False))
        codes = np.frombuffer(joined_words.encode("utf-32-le"), "<u4").astype(np.uint64)
        # Spaces mark word boundaries, so they may appear only at the start or end of an n-gram.
        is_letter = codes != SPACE
        word_idx = np.cumsum(codes == SPACE) - 1
        hashes = [Words([joined_words.encode()]).hashes()]
        word_ids = [np.arange(self.distinct)]
        ngram_hashes = codes[:-1] * np.uint64(HASH_BASE) + codes[1:]
        in_word = np.ones(len(ngram_hashes), bool)
        for length in range(SHORTEST, LONGEST + 1):
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(HASH_BASE) + codes[length - 1 :]
            )
            in_word = in_word[:-1] & is_letter[length - 2 : -1]
            hashes.append(ngram_hashes[in_word])
            word_ids.append(word_idx[: len(ngram_hashes)][in_word])
        mixed_hashes = np.concatenate(hashes) * np.uint64(HASH_BASE)
        self.buckets = (mixed_hashes >> (64 - BUCKET_BITS)).view(np.int64)
        self.owners = np.concatenate(word_ids)

    def totals(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum `values` (one per entry of `buckets`) for each text, or count subwords if omitted."""
        per_word = np.bincount(self.owners, values, self.distinct).astype(float)
        return segment_sums(per_word[self.words], self.bounds)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets and their occurrence counts across all texts."""
        buckets, inverse = np.unique(self.buckets, return_inverse=True)
        word_counts = np.bincount(self.words, minlength=self.distinct)[self.owners]
        return buckets, np.bincount(inverse, word_counts, len(buckets))


@dataclass(frozen=True)
class SubwordBags:
    """Labels and COO features: subword `columns[i]` is fraction `shares[i]` of text `rows[i]`."""

    labels: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class SubwordClassifier:
    """Binary classifier with one embedding per `vocabulary` bucket; other subwords map to zero."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        vocabulary: np.ndarray,
        bags: SubwordBags,
        embedding_dim: int,
        num_steps: int,
    ) -> "SubwordClassifier":
        """Jointly train the embeddings and softmax on cross-entropy loss with full-batch Adam."""
        rng = np.random.default_rng(0)
        num_texts = len(bags.labels)
        # Add pseudocounts (two clean, one flagged) so the prediction is clean without evidence.
        class_counts = np.bincount(bags.labels, minlength=2) + np.array([2, 1])
        parameters = [
            np.zeros((len(vocabulary), embedding_dim)),
            rng.normal(size=(embedding_dim, 2)) / embedding_dim,
            np.log(class_counts / class_counts.sum()),
        ]
        model = cls(vocabulary, *parameters)
        moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        for step in range(1, num_steps + 1 if num_texts else 1):
            mean_margins = np.bincount(
                bags.rows, bags.shares * model._margins()[bags.columns], num_texts
            )
            errors = (model._chances(mean_margins) - bags.labels) / num_texts
            # With two classes, the logit gradients are equal and opposite, so only one is needed.
            entry_grads = GAIN * bags.shares * errors[bags.rows]
            margin_grads = np.bincount(bags.columns, entry_grads, len(vocabulary))
            signs = np.array([-1.0, 1.0])
            gradients = (
                np.outer(margin_grads, model.output @ signs)
                + WEIGHT_DECAY * model.embeddings,
                np.outer(margin_grads @ model.embeddings, signs)
                + WEIGHT_DECAY * model.output,
                errors.sum() * signs,
            )
            learning_rate = LEARNING_RATE * (1 - (step - 1) / num_steps)
            for parameter, gradient, (mean, mean_square) in zip(
                parameters, gradients, moments
            ):
                mean += 0.1 * (gradient - mean)
                mean_square += 0.001 * (gradient**2 - mean_square)
                rms = np.sqrt(mean_square / (1 - 0.999**step)) + 1e-8
                parameter -= learning_rate * mean / (1 - 0.9**step) / rms
        return model

    def margin_table(self) -> np.ndarray:
        """Build a lookup table of each bucket's contribution to the logit difference.

        Logits are linear in the mean embedding, so averaging margins is equivalent to averaging
        embeddings.
        """
        table = np.zeros(BUCKETS, np.float32)
        table[self.vocabulary] = self._margins()
        return table

    def scores(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        """Return each text's probability of label 1. `table` is the model's `margin_table()`."""
        subwords = HashedSubwords(texts)
        margin_sums = subwords.totals(table[subwords.buckets])
        return self._chances(margin_sums / (subwords.totals() + PADDING))

    def _margins(self) -> np.ndarray:
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])

    def _chances(self, mean_margins: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, self.bias[0] - self.bias[1] - GAIN * mean_margins)
        )
