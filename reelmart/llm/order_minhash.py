"""Order MinHash over word shingles.

Based on Marcais et al., "Locality-sensitive hashing for the edit distance" (2019). Each band
samples the shingles with the smallest hashes and keeps them in text order. Repeated shingles are
labelled with their occurrence index. The probability that two texts collide in a band therefore
depends on which shingles they share, how often those occur, and in what order.
"""

from dataclasses import dataclass

import numpy as np

from reelmart.llm.text import Words, mix64, hash_ngrams

_POSITION_MASK = np.uint64(2**32 - 1)
_SELECTED_SENTINEL = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """LSH with a per-band collision probability of about ``s ** sampled`` at similarity *s*.

    With the defaults, the false negative rate at similarity 0.8 is about 1 in 40,000.
    """

    shingle_words: int = 5
    sampled: int = 4
    bands: int = 20

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return a text's shingle hashes in order.

        A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
        """
        return hash_ngrams(words, min(self.shingle_words, max(len(words), 1)))

    def labelled_shingles(self, words: np.ndarray) -> np.ndarray:
        """Return shingle hashes, made unique by mixing in each shingle's occurrence index."""
        shingles = self.shingles(words)
        sorted_shingles = np.sort(shingles)
        if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
            occurrence_indices = np.arange(len(sorted_shingles)) - np.searchsorted(
                sorted_shingles, sorted_shingles
            )
            shingles[np.argsort(shingles, kind="stable")] += mix64(
                occurrence_indices.astype(np.uint64)
            )
        return shingles

    def sketch(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle count and band keys. Keys are 0 for texts without shingles."""
        shingles_by_text = [
            *map(self.labelled_shingles, np.split(words.hashes, words.bounds[1:-1]))
        ]
        sizes = np.array([len(text_shingles) for text_shingles in shingles_by_text])
        shingles = np.concatenate(shingles_by_text)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        positions = np.arange(len(shingles), dtype=np.uint64)
        sample_positions = np.empty((len(starts), self.bands, self.sampled), np.uint64)
        for band, multiplier in enumerate(
            mix64(np.arange(1, self.bands + 1, dtype=np.uint64)) | 1
        ):
            # Store the position in each rank's low bits so that the minimum also gives the argmin.
            ranks = shingles * multiplier & ~_POSITION_MASK | positions
            for i in range(self.sampled):
                min_positions = sample_positions[:, band, i] = (
                    np.minimum.reduceat(ranks, starts) & _POSITION_MASK
                )
                ranks[min_positions[min_positions != _POSITION_MASK]] = (
                    _SELECTED_SENTINEL
                )
        sorted_positions = np.minimum(np.sort(sample_positions), len(shingles))
        sampled_shingles = np.append(shingles, np.uint64(0))[sorted_positions].ravel()
        keys = np.zeros((len(sizes), self.bands), np.uint64)
        band_hashes = hash_ngrams(sampled_shingles, self.sampled)[:: self.sampled]
        keys[sizes > 0] = band_hashes.reshape(-1, self.bands)
        return sizes, keys.view(np.int64)
