"""LSH index for edit distance, based on the CGK embedding (Chakraborty et al., 2016).

The embedding is a random *walk* over a window of words. Each step emits the current word, and a
random bit that depends only on the step and that word decides whether to advance. Two walks
misaligned by an insertion see different bits and are likely to realign, after which their output is
identical. This maps a small edit distance to a small Hamming distance, so sampling a few output
positions gives a hash key on which similar windows often collide.

Each item is indexed with the largest of the ``WINDOW_SIZES`` that fits it. Larger windows would not
help, because a long walk rarely realigns after many edits. Items are indexed at every offset, so
query texts only need a window every few words. Walks are added until the index reaches the target
recall on trial copies of its own items, each with the maximum allowed number of random edits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from runclock.llm.batches import join_sorted_keys

WINDOW_SIZES = (32, 16, 8, 4, 2, 1)
STRIDES_PER_WINDOW = 4
KEYS_PER_WALK = 8
MAX_WALKS = 64

_TRIALS = 2_000
_TRIAL_WORDS = 400_000
# Trial recall must exceed the target by this many standard errors, to avoid stopping on noise.
_MAX_TRIAL_WORDS = 3
_FILTER_BITS = 21


@dataclass(frozen=True)
class Walk:
    """A CGK embedding and the positions sampled from it to form LSH keys.

    Attributes:
        coins: one odd multiplier per step; the walk advances if the top bit of its product with
            the current word is set.
        samples: the step indices sampled for each key.
    """

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, window_size: int, sample_size: int
    ) -> "Walk":
        """Generate a walk over about ``window_size`` words; on average half its steps advance."""
        num_steps = 2 * window_size
        samples = [
            rng.choice(num_steps, sample_size, replace=False)
            for _ in range(KEYS_PER_WALK)
        ]
        multipliers = rng.integers(
            2**32, size=num_steps, dtype=np.uint32
        ) | np.uint32(1)
        return cls(multipliers, np.sort(samples, axis=1))

    def _steps(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield every window's current position and emitted word hash at each step."""
        positions = starts.copy()
        for multiplier in self.coins[: self.samples.max() + 1]:
            hashes = words.take(positions, mode="clip")
            hashes *= multiplier
            yield positions, hashes
            positions += hashes >= 2**31

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute the LSH keys of the windows at ``starts``, one row per sample."""
        embedding = [hashes for _, hashes in self._steps(words, starts)]
        return np.array(
            [sum(embedding[step] for step in steps) for steps in self.samples]
        )

    def sampled_positions(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the sampled word positions, indexed by key, sample and window."""
        return np.array([pos.copy() for pos, _ in self._steps(words, starts)])[
            self.samples
        ]


@dataclass(frozen=True)
class HashTable:
    """Sorted item keys for one walk, with the corresponding start offsets in ``windows``."""

    walk: Walk
    stride: int
    keys: np.ndarray
    windows: np.ndarray
    occupied: np.ndarray
    shift: int

    @classmethod
    def build(
        cls,
        walk: Walk,
        stride: int,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> "HashTable":
        positions = walk.sampled_positions(words, starts)
        # A key that samples the same position twice would produce too many false positives.
        is_valid = (positions[:, -1] < ends) & (np.diff(positions, axis=1) > 0).all(
            axis=1
        )
        keys = walk.keys(words, starts)[is_valid]
        windows = starts[np.nonzero(is_valid)[1]]
        order = np.argsort(keys)
        bits = min(len(keys).bit_length() + 6, _FILTER_BITS)
        occupied = np.zeros(1 << bits, dtype=bool)
        occupied[keys >> 32 - bits] = True
        return cls(
            walk,
            stride,
            keys[order],
            windows[order].astype(np.int32),
            occupied,
            32 - bits,
        )

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of all (query window, item window) pairs that share a key."""
        keys = self.walk.keys(words, starts).ravel()
        candidates = np.flatnonzero(self.occupied.take(keys >> self.shift, mode="clip"))
        probe_idx, entry_idx = join_sorted_keys(keys[candidates], self.keys)
        return (
            starts[candidates[probe_idx] % max(1, len(starts))],
            self.windows[entry_idx],
        )


def build_hash_tables(
    words: np.ndarray,
    bounds: np.ndarray,
    max_edits: np.ndarray,
    target_recall: float,
    sampled_words: int,
    seed: int,
) -> tuple[list[HashTable], float]:
    """Build hash tables for the items ``words[bounds[i]:bounds[i + 1]]`` and estimate recall.

    ``words`` are 32-bit hashes. The returned recall is the minimum across window sizes. Walks are
    also added until every item has a key at every alignment, so exact copies are never missed.
    """
    rng = np.random.default_rng(seed)
    lengths = np.diff(bounds)
    item_idx = np.repeat(np.arange(len(lengths)), lengths)
    ends = bounds[1:][item_idx]
    tables = []
    recalls = [1.0]
    unindexed = lengths > 0
    for window_size in WINDOW_SIZES:
        stride = max(1, window_size // STRIDES_PER_WINDOW)
        mask = unindexed & (lengths >= window_size + stride - 1)
        unindexed &= ~mask
        if not mask.any():
            continue
        starts = np.flatnonzero(
            mask[item_idx] & (np.arange(len(words)) + window_size // 2 <= ends)
        )
        copies, copy_idx, sources = _generate_edited_copies(
            rng, words, bounds, max_edits, mask
        )
        detected = np.zeros(len(sources), dtype=bool)
        aligned = np.zeros((len(lengths), stride), dtype=bool)
        for _ in range(MAX_WALKS):
            walk = Walk.draw(rng, window_size, min(sampled_words, window_size // 2 + 1))
            tables.append(
                table := HashTable.build(walk, stride, words, starts, ends[starts])
            )
            aligned[item_idx[table.windows], table.windows % stride] = True
            copy_pos, item_pos = table.collisions(
                copies, np.arange(0, len(copies), stride)
            )
            detected[
                copy_idx[copy_pos][sources[copy_idx[copy_pos]] == item_idx[item_pos]]
            ] = True
            margin = _MAX_TRIAL_WORDS * detected.std() / np.sqrt(len(detected))
            if detected.mean() - margin >= target_recall and aligned[mask].all():
                break
        recalls.append(float(detected.mean()))
    return tables, min(recalls)


def _generate_edited_copies(
    rng: np.random.Generator,
    words: np.ndarray,
    bounds: np.ndarray,
    max_edits: np.ndarray,
    item_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate randomly edited copies of items sampled from ``item_mask``.

    Returns the concatenated copies, the copy index of each word and the source item of each copy.
    """
    num_trials = int(
        np.clip(_TRIAL_WORDS // np.diff(bounds)[item_mask].mean(), 1, _TRIALS)
    )
    sources = rng.choice(np.flatnonzero(item_mask), num_trials)
    copies = []
    for item in sources:
        copy = words[bounds[item] : bounds[item + 1]].tolist()
        for raw_pos, edit_type, new_word in rng.integers(
            2**32, size=(max_edits[item], 3)
        ).tolist():
            pos = raw_pos % len(copy)
            copy[pos : pos + 1] = ([], [new_word], [new_word, copy[pos]])[edit_type % 3]
        copies.append(copy)
    copy_idx = np.repeat(np.arange(num_trials), [len(copy) for copy in copies])
    return np.concatenate(copies).astype(np.uint32), copy_idx, sources
