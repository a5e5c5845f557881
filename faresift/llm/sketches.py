"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two documents cancel out in the
XOR of their sketches, so the result reflects only the samples that differ. This makes a short
sketch accurate when similarity is high.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash

from faresift.llm.texts import (
    WHITE_SPACE,
    TextBuffer,
    TokenizedTexts,
    lengths_to_offsets,
    shingle_hashes,
)

# A pair is pruned only if its sketch distance is this many standard deviations past the threshold.
SKETCH_MARGIN = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: documents match at `percent` or more word-shingle Jaccard similarity.

    Candidate pairs collide in at least one of `bands` bands of `rows` MinHash samples. With the
    defaults, the false negative rate is below 1 in 100,000 at the threshold and far lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    sketch_bits: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.sketch_bits % 64
            or self.shingle_words < 1
        ):
            raise ValueError(
                f"{self} needs a percent from 1 to 100 and whole 64-bit sketch words"
            )

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold shares no LSH band."""
        return (1 - (self.percent / 100) ** self.rows) ** self.bands

    @property
    def max_odd_bits(self) -> int:
        """The maximum sketch Hamming distance at which a pair is still verified exactly."""
        n_samples = self.bands * self.rows
        jaccard_distance = 1 - self.percent / 100
        decay = math.exp(-4 * n_samples * jaccard_distance / self.sketch_bits)
        expected = self.sketch_bits * (1 - decay) / 2
        sampling_variance = (
            4 * decay**2 * n_samples * jaccard_distance * (1 - jaccard_distance)
        )
        collision_variance = (
            self.sketch_bits * (1 - decay**2 * (1 - 2 * math.log(decay))) / 4
        )
        return math.ceil(
            expected + SKETCH_MARGIN * math.sqrt(sampling_variance + collision_variance)
        )

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distances / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits * np.log(parity_bias) / (4 * self.bands * self.rows), 0
        )

    def is_reached(self, intersection_size: int, total_size: int) -> bool:
        """Return whether two sets meet the Jaccard threshold. `total_size` is the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def sets(self, texts: TextBuffer) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes.

        A non-empty text with fewer than `shingle_words` words produces a single shingle.
        """
        words = TokenizedTexts.of(texts, WHITE_SPACE)
        word_hashes = words.hashes()
        shingle_size = self.shingle_words
        shingle_sets = []
        shingles = shingle_hashes(word_hashes, shingle_size)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < shingle_size:
                shingle_sets.append(
                    shingle_hashes(word_hashes[start:end], max(end - start, 1))
                )
            else:
                hashes = np.sort(shingles[start : end - shingle_size + 1])
                shingle_sets.append(
                    np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
                )
        return shingle_sets

    def fingerprints(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return each set's 128-bit digest, LSH band keys and sketch bytes. Sets must be non-empty."""
        n_samples = self.bands * self.rows
        rng = np.random.default_rng(self.seed)
        hash_params = rng.integers(
            1 << 64, size=(2, n_samples, 1), dtype=np.uint64
        ) | np.uint64(1)
        starts = lengths_to_offsets([len(hashes) for hashes in shingle_sets])[:-1]
        shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(shingles)
        minhashes = np.empty((n_samples, len(shingle_sets)), np.uint32)
        for minhash, multiplier in zip(minhashes, hash_params[0].astype(np.uint32)):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=minhash
            )

        salted_hashes = (minhashes + hash_params[0]) * hash_params[1]
        band_keys = (
            salted_hashes.reshape(self.bands, self.rows, -1)
            .sum(axis=1)
            .view(np.int64)
            .T
        )
        bit_indices = (salted_hashes >> np.uint64(40)).view(np.int64) % self.sketch_bits
        bit_indices += np.arange(len(shingle_sets)) * self.sketch_bits
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(shingle_sets) * self.sketch_bits
        )
        sketches = np.packbits(flip_counts & 1).reshape(len(shingle_sets), -1)
        return (
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            band_keys,
            sketches,
        )
