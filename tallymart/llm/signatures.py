"""PartEnum signatures for a Jaccard threshold (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity
Joins", 2006).

Sets are compared within size bands, where the threshold bounds the Hamming distance between similar sets. The
feature domain is hashed into partitions, and each partition into sections. There are enough partitions that at
least one contains at most one differing feature. Every leave-one-out subset of a partition's sections is hashed
into a signature, so the subset that excludes the difference gives both sets the same signature.

Using more partitions than strictly necessary allows prefix filtering: a set emits only its rarest signatures,
just enough that the allowed differences cannot invalidate them all. All sets use the same signature ordering, so
two similar sets both emit their first common signature. Signatures that are empty or cover only boilerplate rank
last and are rarely needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallymart.llm.arrays import mix64

SECTIONS = 3
# Multiplier on the minimum required partition count, and the partition count for the smallest sets.
SPARE_FACTOR = 3
MIN_PARTS = 8


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that guarantees a shared signature for sets with Jaccard similarity of at least `threshold`."""

    threshold: Fraction

    def signatures(
        self, set_size: int, shared_features: np.ndarray, doc_freqs: np.ndarray
    ) -> np.ndarray:
        """Compute the signatures of a set of `set_size` features.

        `shared_features` holds the hashes of the features that also occur in other sets, and `doc_freqs` the number
        of sets containing each. The remaining features are unique to this set and count against its distance budget.
        """
        return np.concatenate(
            [
                self._in_band(band_max, set_size, shared_features, doc_freqs)
                for band_max in self.band_tops(set_size)
            ]
        )

    def band_tops(self, set_size: int) -> tuple[int, int]:
        """Return the upper bounds of the band containing `set_size` and the next band; no larger set can be similar."""
        numerator, denominator = self.threshold.as_integer_ratio()
        band_max = 0
        while band_max < set_size:
            band_max = (band_max + 1) * denominator // numerator
        return band_max, (band_max + 1) * denominator // numerator

    def _in_band(
        self,
        band_max: int,
        set_size: int,
        shared_features: np.ndarray,
        doc_freqs: np.ndarray,
    ) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        max_distance = min(
            (set_size + band_max)
            * (denominator - numerator)
            // (denominator + numerator),
            len(shared_features) * (denominator - numerator) // numerator,
        )
        distance_budget = max_distance - (set_size - len(shared_features))
        if distance_budget < 0:
            return np.zeros(0, np.int64)
        num_partitions = max(
            SPARE_FACTOR
            * (band_max * (denominator - numerator) // (denominator + numerator) + 1),
            MIN_PARTS,
        )

        section_ids = shared_features % (num_partitions * SECTIONS)
        section_sums = np.zeros((num_partitions, SECTIONS), np.int64)
        np.add.at(section_sums.ravel(), section_ids, shared_features)
        min_doc_freqs = np.full((num_partitions, SECTIONS), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_freqs.ravel(), section_ids, doc_freqs)

        subset_sums = (section_sums.sum(axis=1, keepdims=True) - section_sums).ravel()
        signatures = (
            mix64(subset_sums) + mix64(np.arange(len(subset_sums)) + (band_max << 32))
        ).view(np.int64)
        freq_upper_bounds = np.min(
            [np.roll(min_doc_freqs, shift, axis=1) for shift in range(1, SECTIONS)],
            axis=0,
        ).ravel()
        order = np.lexsort((signatures, freq_upper_bounds))

        # One difference invalidates all but one of a partition's signatures, so its first- and last-ranked
        # signatures each use up one unit of the distance budget.
        ranks = np.argsort(order).reshape(num_partitions, SECTIONS)
        cutoff_ranks = np.sort(np.concatenate([ranks.min(axis=1), ranks.max(axis=1)]))
        return signatures[order[: cutoff_ranks[distance_budget] + 1]]
