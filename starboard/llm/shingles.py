"""Sets of word shingles, and the prefix signatures by which similar sets find each other."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starboard.llm import batches


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, and the bounds of each set.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
    than ``width`` words has its whole sequence as its one shingle, and one without words has none.
    """
    words = batches.split_words(pc.ascii_lower(texts))
    spelled = words.distinct.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
    )

    # Each text is followed by blanks, which fill up the shingle of a short one.
    padded = np.insert(hashes[words.ids], np.repeat(words.bounds[1:], width), 0)
    rolled = batches.mix64(padded)
    for step in range(1, width):
        rolled = batches.mix64(rolled + np.roll(padded, -step))

    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = rolled[batches.alternating_mask(counts, lengths + width - counts)]
    bounds = batches.sizes_to_offsets(counts)
    for own in np.split(shingles, bounds[1:-1]):
        own.sort()
    distinct = np.ones(len(shingles) + 1, bool)
    distinct[1:-1] = shingles[1:] != shingles[:-1]
    distinct[bounds] = True
    return shingles[distinct[:-1]], batches.sizes_to_offsets(
        batches.segment_counts(distinct, bounds)
    )


@dataclass(frozen=True)
class Similarity:
    """When two texts are linked: their sets of ``words``-word shingles reach a Jaccard threshold.

    ``class_limits`` only tunes the search. A shingle held by at most the first number of distinct
    sets is rare and indexed alone, one up to the second is indexed in pairs, and so on.
    """

    words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (64, 4_096)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold lies above 0 and up to 1"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def links(self, shared, size, other_size):
        """Whether sets with this much in common are linked; takes arrays or columns alike."""
        part, whole = self._ratio
        return shared * whole >= (size + other_size - shared) * part

    def least_shared(self, size: np.ndarray) -> np.ndarray:
        """How many of its shingles a set shares with any set it is linked to, at the least."""
        part, whole = self._ratio
        return -(-size * part // whole)

    def signatures(
        self,
        sizes: np.ndarray,
        bounds: np.ndarray,
        tokens: np.ndarray,
        frequencies: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Set number, signature and reach of every index entry. Linked sets share a signature.

        ``bounds`` cuts ``tokens`` into those that each set shares with any other, in one global
        order, rarest first. Its other tokens precede them and match nothing.

        Tokens fall into cells by class and hash, and a cell of class k yields all its k-token
        combinations. A partner that shares none of them lacks all but k - 1 tokens of each cell.
        The prefix is extended until that would be more than a partner may lack. Larger sets get
        more cells, which keeps the combinations few; the number is set by the size tier of the
        smaller set, so a set is entered once for each tier that its smaller partners may have.

        The reach of an entry is the most that its set can share with a partner for which this is
        the first common signature.
        """
        classes = 1 + np.searchsorted(self.class_limits, frequencies)
        own = np.frexp(sizes)[1] - 1
        lowest = np.frexp(self.least_shared(sizes))[1] - 1
        entries = []
        for step in range(1 + int((own - lowest).max(initial=0))):
            due = own - step >= lowest
            chosen = due[batches.segment_ids(bounds)]
            sets = np.flatnonzero(due)
            within = batches.sizes_to_offsets(np.diff(bounds)[sets])
            owner, signature, reach = self._entries(
                sizes[sets], own[sets] - step, within, tokens[chosen], classes[chosen]
            )
            entries.append((sets[owner], signature, reach))
        return tuple(map(np.concatenate, zip(*entries)))

    def _cell_layout(self, tiers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells per class, about one for each token a partner may lack, and the highest class.

        Every cell of class k lengthens the prefix by k - 1 tokens. Where the smallest set of the
        tier has too few to spare, as at low thresholds, the upper classes are merged.
        """
        smallest = 1 << tiers.astype(np.int64)
        spare = self.least_shared(smallest) - 1
        cells = np.maximum(smallest - spare - 1, 1)
        extension = np.cumsum(np.arange(len(self.class_limits) + 1))
        return cells, np.searchsorted(extension, spare // cells, "right")

    def _entries(
        self,
        sizes: np.ndarray,
        tiers: np.ndarray,
        bounds: np.ndarray,
        tokens: np.ndarray,
        classes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner = batches.segment_ids(bounds)
        hashes = batches.mix64(tokens)
        cells, highest = self._cell_layout(tiers)
        classes = np.minimum(classes, highest[owner])
        cell = (hashes >> np.uint64(33)).astype(np.int64) % cells[owner]
        by_cell = np.lexsort((cell, classes, owner))
        earlier = batches.segment_positions(
            batches.find_run_offsets(cell[by_cell], classes[by_cell], owner[by_cell])
        )

        completes = np.empty(len(tokens), bool)
        completes[by_cell] = earlier >= classes[by_cell] - 1
        proven = batches.sizes_to_offsets(completes)
        reach = (np.diff(bounds) + proven[bounds[:-1]])[owner] - proven[:-1]
        in_prefix = reach >= self.least_shared(sizes)[owner]

        # A combination grows from its last token backwards, by every earlier token of the cell.
        cursor = np.flatnonzero((completes & in_prefix)[by_cell])
        last = by_cell[cursor]
        signature = hashes[last] + tiers.astype(np.uint64)[owner[last]]
        for held in range(1, len(self.class_limits) + 1):
            grows = classes[last] > held
            choices = batches.sizes_to_offsets(np.where(grows, earlier[cursor], 1))
            parent = batches.segment_ids(choices)
            cursor = cursor[parent] - grows[parent] * (
                1 + batches.segment_positions(choices)
            )
            signature = signature[parent] + hashes[by_cell[cursor]] * grows[parent]
            last = last[parent]
        return owner[last], signature.view(np.int64), reach[last]
