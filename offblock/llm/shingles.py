"""Word shingle sets for a batch of texts, with the prefix filtering and verification steps of a Jaccard join."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np

from offblock.llm import arrays
from offblock.llm.count_tree import CountTree, count_vectors
from offblock.llm.texts import Texts

_TOKEN_GROUPS = 128


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets, where set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]`` in ascending order.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle of all its words, and a text with no words produces none.
    """

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def hashed(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build shingle sets whose tokens are 64-bit hashes, comparable across batches."""
        words, offsets = texts.lowered().words()
        symbols, starts, counts = _pad_short_texts(words.hashes(), offsets, width)
        return cls._of(
            arrays.mix64(arrays.rolling_hashes(symbols, width)[starts]), counts
        )

    @classmethod
    def numbered(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build shingle sets whose tokens are collision-free ids, comparable only within this batch."""
        words, offsets = texts.lowered().words()
        symbols, starts, counts = _pad_short_texts(
            words.distinct()[1] + 1, offsets, width
        )
        return cls._of(
            reduce(arrays.refine, (symbols[starts + step] for step in range(width))),
            counts,
        )

    @classmethod
    def _of(cls, tokens: np.ndarray, counts: np.ndarray) -> "ShingleSets":
        offsets = arrays.lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:stop].sort()
        is_first = arrays.run_start_mask(tokens)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            tokens[is_first], arrays.lengths_to_offsets(arrays.sums(is_first, offsets))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return two independent 64-bit hashes of each set."""
        return np.stack(
            [
                arrays.sums(part, self.offsets)
                for part in (self.tokens, arrays.mix64(self.tokens))
            ],
            axis=1,
        )

    def prefixes(
        self, other_counts: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select each set's prefix-filter tokens: those that could be the rarest it shares with a similar set.

        ``other_counts`` is the number of other sets containing each token. Returns the prefix tokens, the
        maximum size of a similar set that shares no rarer token, and the offsets of each set's prefix.
        """
        sizes = self.sizes
        set_ids = arrays.lengths_to_segment_ids(self.sizes)
        frequency_order = np.argsort(set_ids << 16 | other_counts, kind="stable")
        max_unmatched = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        positions = arrays.concat_ranges(
            self.offsets[:-1], np.minimum(max_unmatched + 1, sizes)
        )
        positions = positions[other_counts[frequency_order[positions]] > 0]
        max_overlap = self.offsets[set_ids[positions] + 1] - positions
        max_sizes = (
            max_overlap * threshold.denominator // threshold.numerator
            + max_overlap
            - sizes[set_ids[positions]]
        )
        return (
            self.tokens[frequency_order[positions]],
            max_sizes,
            np.searchsorted(positions, self.offsets),
        )

    def links(
        self,
        is_probe: np.ndarray,
        threshold: Fraction,
        components: np.ndarray | None = None,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs of non-empty sets that include at least one probe, with their Jaccard similarity.

        If ``components`` is given, only pairs that span two connected components are verified and returned.
        """
        sizes = self.sizes
        vectors = count_vectors(self.tokens, sizes, _TOKEN_GROUPS)
        tree = CountTree(vectors)
        last_probe = np.full(int(self.tokens.max()) + 1, -1, np.int32)
        for probe in np.flatnonzero(is_probe):
            candidates = tree.search(vectors[probe], threshold)
            candidates = candidates[(candidates > probe) | ~is_probe[candidates]]
            if components is not None:
                candidates = candidates[components[candidates] != components[probe]]
            if not len(candidates):
                continue

            last_probe[self.tokens[self.offsets[probe] : self.offsets[probe + 1]]] = (
                probe
            )
            is_shared = (
                last_probe[
                    self.tokens[
                        arrays.concat_ranges(
                            self.offsets[candidates], sizes[candidates]
                        )
                    ]
                ]
                == probe
            )
            overlap = arrays.sums(
                is_shared, arrays.lengths_to_offsets(sizes[candidates])
            )
            union = sizes[probe] + sizes[candidates] - overlap
            similar = np.flatnonzero(
                overlap * threshold.denominator >= union * threshold.numerator
            )
            yield from (
                (probe, candidates[row], overlap[row] / union[row]) for row in similar
            )
            if components is not None:
                components = np.where(
                    np.isin(components, components[candidates[similar]]),
                    components[probe],
                    components,
                )


def _pad_short_texts(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short non-empty texts. Return the padded symbols, shingle starts and shingle count per text."""
    lengths = np.diff(offsets)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    padded_offsets = arrays.lengths_to_offsets(padded_lengths)
    counts = np.maximum(padded_lengths - width + 1, 0)
    padded = np.zeros(padded_offsets[-1], symbols.dtype)
    padded[arrays.concat_ranges(padded_offsets[:-1], lengths)] = symbols
    return padded, arrays.concat_ranges(padded_offsets[:-1], counts), counts
