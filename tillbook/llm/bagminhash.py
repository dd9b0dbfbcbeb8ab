"""Word shingle multisets (bags) and their BagMinHash signatures (Ertl, KDD 2018).

A shingle that occurs w times covers the first w units of a weight axis. Each unit generates points
from a Poisson process, each point is assigned to a random signature component, and each component
keeps its minimum point. Two bags match in a component if and only if the minimum point of their
union is in their intersection, which has probability equal to their weighted Jaccard similarity.

Units are not simulated individually. The axis is split into ranges 1, 2, 3-4, 5-8 and so on, each
with one process whose rate is the range's width. A point is mapped to a unit in its range by
bisection, one random bit per level, and is accepted if the shingle covers that unit. Points are
generated in ascending order until they cannot update any component, so most shingles need only one.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillbook.llm.batches import hash_strings, lengths_to_offsets, split_words

# Each component is stored as 16 random bits that identify its minimum point.
COMPONENT_TYPE = np.dtype("<u2")

# The increment and multipliers of the SplitMix64 generator.
_STEP, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_ELEMENT_ID_MASK = np.uint64(0xFFFF)
_UNSET = np.iinfo(np.uint64).max
_POINTS_PER_STEP = 1 << 13


def shingle_bags(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return sorted word shingle hashes per text. A text below ``shingle_size`` is one shingle."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padding = np.maximum(shingle_size - word_counts, 0)
    hashes = hash_strings(words.distinct)[words.codes]
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    shingles = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        shingles *= _MIX_A
        shingles += hashes[i : i + len(shingles)]
    bounds = pairwise(lengths_to_offsets(word_counts + padding))
    return [np.sort(shingles[start : end - shingle_size + 1]) for start, end in bounds]


def signatures(bags: list[np.ndarray], n_components: int) -> np.ndarray:
    """Compute the signature matrix, with one row of ``n_components`` values per bag."""
    bag_sizes = np.array([len(bag) for bag in bags])
    bag_ids, states, widths, weights = _init_poisson_processes(bags, bag_sizes)
    min_points = np.full((len(bags), n_components), _UNSET)
    # About 90% of bags fill every component within this limit; the rest retry with a higher one.
    time_limits = n_components * (np.log(n_components) + 2.3) / bag_sizes
    while len(bag_ids):
        _emit_points(min_points, time_limits, bag_ids, states, widths, weights)
        retry = (min_points == _UNSET).any(axis=1)[bag_ids]
        bag_ids = bag_ids[retry]
        states = states[retry]
        widths = widths[retry]
        weights = weights[retry]
        time_limits *= 1.6
    return (min_points & _ELEMENT_ID_MASK).astype(COMPONENT_TYPE)


def numbered(bag: np.ndarray) -> np.ndarray:
    """Convert a bag to a sorted set by giving each occurrence of a shingle a distinct value."""
    return bag + (np.arange(len(bag)) - bag.searchsorted(bag)).astype(np.uint64)


def weighted_jaccard(query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Compute the exact similarity of ``query`` to each candidate. All are ``numbered`` bags."""
    sizes = np.array([len(candidate) for candidate in candidates])
    elements = np.concatenate(candidates)
    in_query = query.take(query.searchsorted(elements), mode="clip") == elements
    intersection_sizes = np.add.reduceat(
        in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return intersection_sizes / (len(query) + sizes - intersection_sizes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)


def _init_poisson_processes(
    bags: list[np.ndarray], bag_sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the bag id, seed, range width and covered units per shingle and overlapping range."""
    shingles = np.concatenate(bags)
    offsets = lengths_to_offsets(bag_sizes)
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_first[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_first)
    weights = np.diff(run_starts, append=len(shingles))
    bag_ids = np.repeat(np.arange(len(bags)), bag_sizes)[run_starts]
    seeds = shingles[run_starts]
    ranges, range_start = [], 0
    while len(bag_ids):
        width = max(range_start, 1)
        seeds = _mix_bits(seeds ^ _MIX_B)
        ranges.append(
            (
                bag_ids,
                seeds,
                np.full(len(bag_ids), width),
                np.minimum(weights - range_start, width),
            )
        )
        range_start += width
        remaining = weights > range_start
        bag_ids = bag_ids[remaining]
        seeds = seeds[remaining]
        weights = weights[remaining]
    return tuple(map(np.concatenate, zip(*ranges)))


def _emit_points(
    min_points: np.ndarray,
    time_limits: np.ndarray,
    bag_ids: np.ndarray,
    states: np.ndarray,
    widths: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Simulate each process up to its bag's time limit, updating ``min_points`` in place."""
    n_components = min_points.shape[1]
    active = np.arange(len(bag_ids))
    limits = time_limits[bag_ids] * widths
    elapsed = np.zeros(len(bag_ids))
    while len(active):
        steps = np.arange(
            1, max(_POINTS_PER_STEP // len(active), 1) + 1, dtype=np.uint64
        )
        next_states = states + steps[:, None] * _STEP
        bits = _mix_bits(next_states)
        wait_times = -np.log(((bits >> 32) + 0.5) / 2**32)
        times = elapsed + (wait_times.cumsum(axis=0) if len(steps) > 1 else wait_times)
        within_limit = times < limits
        point_idx = np.flatnonzero(within_limit)
        process_ids = active[point_idx % len(active)]
        bits = bits.ravel()[point_idx]
        rates = widths[process_ids]
        # Positive doubles sort like their bit patterns. Replace the low bits with the point's id.
        points = (times.ravel()[point_idx] / rates).view(
            np.uint64
        ) & ~_ELEMENT_ID_MASK | bits & _ELEMENT_ID_MASK
        multi_unit_idx = np.flatnonzero(rates > 1)
        units = _mix_bits(bits[multi_unit_idx]).view(np.int64) & (
            rates[multi_unit_idx] - 1
        )
        points[multi_unit_idx[units >= weights[process_ids[multi_unit_idx]]]] = _UNSET
        components = (bits >> 16 & _ELEMENT_ID_MASK).view(np.int64) * n_components >> 16
        np.minimum.at(
            min_points.ravel(), bag_ids[process_ids] * n_components + components, points
        )
        pending = np.flatnonzero(within_limit[-1])
        active = active[pending]
        limits = limits[pending]
        elapsed = times[-1][pending]
        states = next_states[-1][pending]
