"""MinHash signatures, LSH banding and Bayesian pruning for Jaccard similarity of shingle sets."""

import math

import numpy as np

from rostermend.llm.fingerprints import RollingHasher

BYTES_PER_VALUE = 2

_VALUES_PER_PRUNING_STEP = 32
_SHINGLES_PER_PASS = 1024


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles. A shorter text forms a single shingle."""
    words = text.split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


class MinHasher:
    """Computes MinHash signatures with LSH bands sized to detect pairs at the threshold.

    ``tolerance`` bounds both the probability that such a pair collides in no band and the
    posterior probability at which a pair is pruned.
    """

    def __init__(
        self, threshold: float, shingle_words: int, tolerance: float, seed: int = 0
    ):
        if not (0 < threshold <= 1 and 0 < tolerance < 1 and shingle_words > 0):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < tolerance < 1 and shingle_words > 0"
            )
        self.threshold = threshold
        self.shingle_words = shingle_words
        # Similarity 1 has zero probability under a continuous prior, so cap the threshold below it.
        capped_threshold = min(threshold, 0.95)
        self.band_size = max(1, round(math.log(1 / 3, capped_threshold)))
        self.n_bands = math.ceil(
            math.log(tolerance, 1 - capped_threshold**self.band_size)
        )
        n_values = self.band_size * self.n_bands
        self._factors = np.random.default_rng(seed).integers(
            2**32, size=n_values, dtype=np.uint32
        )
        self._factors |= 1
        step_ends = [
            *range(_VALUES_PER_PRUNING_STEP, n_values, _VALUES_PER_PRUNING_STEP),
            n_values,
        ]
        self._fewest_matches = {
            n_compared: next(
                (
                    n
                    for n in range(n_compared)
                    if posterior_tail_probability(capped_threshold, n, n_compared)
                    >= tolerance
                ),
                n_compared,
            )
            for n_compared in step_ends
        }

    def sign(self, text: bytes) -> tuple[int, bytes | None]:
        """Return a text's word count and MinHash signature, or ``(0, None)`` if it has no words."""
        if not (words := text.split()):
            return 0, None
        hashes = RollingHasher.of_words(words).windows(
            min(self.shingle_words, len(words))
        )
        hashes = (hashes >> 32).astype(np.uint32)
        min_hashes = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_PASS):
            permuted = (
                self._factors[:, None] * hashes[start : start + _SHINGLES_PER_PASS]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return len(words), (min_hashes ^ (min_hashes >> 16)).astype("<u2").tobytes()

    def stack(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), "<u2").reshape(
            -1, len(self._factors)
        )

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row pairs that may still meet the threshold after comparing their signatures.

        Signature values are compared in batches, and a pair is dropped as soon as its posterior
        falls below the tolerance (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
        Hashing for Fast Similarity Search", 2012).
        """
        n_matches = np.zeros(len(pairs), np.int64)
        start = 0
        for end, min_matches in self._fewest_matches.items():
            values = signatures[:, start:end]
            n_matches += (values[pairs[:, 0]] == values[pairs[:, 1]]).sum(
                axis=1, dtype=np.uint8
            )
            is_candidate = n_matches >= min_matches
            pairs = pairs[is_candidate]
            n_matches = n_matches[is_candidate]
            start = end
        return pairs

    def first_met_in(
        self, signatures: np.ndarray, pairs: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Drop row pairs that already collide in an earlier band. ``bands`` holds each row's band."""
        band_values = signatures.view(f"V{self.band_size * BYTES_PER_VALUE}")
        retained_pairs = []
        for band in range(self.n_bands):
            reached_own_band = bands[pairs[:, 0]] <= band
            retained_pairs.append(pairs[reached_own_band])
            if not len(pairs := pairs[~reached_own_band]):
                break
            pairs = pairs[
                band_values[pairs[:, 0], band] != band_values[pairs[:, 1], band]
            ]
        return np.concatenate(retained_pairs)


def posterior_tail_probability(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return P(similarity >= threshold) given that ``n_matches`` of ``n_compared`` values match.

    With a uniform prior, the posterior is a beta distribution whose tail is a binomial sum.
    """
    n_trials = n_compared + 1
    return sum(
        math.comb(n_trials, k) * threshold**k * (1 - threshold) ** (n_trials - k)
        for k in range(n_matches + 1)
    )
