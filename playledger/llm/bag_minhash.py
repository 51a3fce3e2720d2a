"""BagMinHash (Ertl, 2018): signatures for estimating the weighted Jaccard similarity of bags.

Each shingle has one Poisson process per unit of weight, seeded by the shingle and the unit, and
each point is assigned to a random signature component. A component keeps the minimum point over
the bag's units. Two bags agree on a component exactly when the minimum point of their union comes
from their intersection, so the collision probability equals their weighted Jaccard similarity.

The processes form binary trees over the weights (0, 1], (1, 2], (2, 4], (4, 8] and so on. A node's
first point is the minimum over all its units, so a subtree whose first point exceeds the sampling
limit is pruned. The computation is vectorized across all bags in a slice.
"""

import math

import numpy as np

from playledger.llm.batches import concat_ranges, splitmix64
from playledger.llm.shingles import ShingleBags

_COMPONENT_BITS = 24


def compute_signatures(bags: ShingleBags, signature_size: int) -> np.ndarray:
    """Return one signature of ``signature_size`` minimum points per bag.

    Points are sampled up to a limit at which 95% of bags have filled every component. The remaining
    bags are resampled with a higher limit. The result does not depend on these limits.
    """
    limits = signature_size * (math.log(signature_size) + 3) / bags.sizes()
    signatures = np.full((len(limits), signature_size), np.inf)
    while len(bags.row):
        _update_minima(signatures, limits, *_split_into_units(bags, limits))
        is_incomplete = np.isinf(signatures).any(axis=1)[bags.row]
        bags = ShingleBags(*(field[is_incomplete] for field in bags))
        limits *= 1.5
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each with its own seed."""
    bits = (
        signatures.astype(np.float32)
        .view(np.uint32)
        .reshape(len(signatures), num_bands, -1)
    )
    hashes = splitmix64(np.arange(num_bands, dtype=np.uint64))
    for component in range(bits.shape[2]):
        hashes = splitmix64(hashes ^ bits[:, :, component])
    return hashes.view(np.int64)


def _split_into_units(bags: ShingleBags, limits: np.ndarray) -> list[np.ndarray]:
    """Expand the trees; return the row, seed and first point of each unit leaf within its limit."""
    tree_counts = np.frexp(bags.weight - 1)[1] + 1
    entry = np.repeat(np.arange(len(tree_counts)), tree_counts)
    low = (1 << concat_ranges(tree_counts)) >> 1
    width = np.maximum(low, 1)
    seed = _node_seed(bags.shingle[entry], low, width)
    point = _exponential_variate(seed) / width
    units = []
    while len(entry):
        row = bags.row[entry]
        in_range = (low < bags.weight[entry]) & (point <= limits[row])
        leaves, internal = np.flatnonzero(in_range & (width == 1)), np.flatnonzero(
            in_range & (width > 1)
        )
        units.append((row[leaves], seed[leaves], point[leaves]))

        # One child inherits the parent's first point. The other child samples a later one.
        entry, low, width, seed, point = (
            np.repeat(field[internal], 2) for field in (entry, low, width, seed, point)
        )
        is_upper_half = np.arange(len(entry)) & 1
        inherits_point = (seed & 1).astype(np.int64) == is_upper_half
        width >>= 1
        low += is_upper_half * width
        seed = _node_seed(bags.shingle[entry], low, width)
        point += np.where(inherits_point, 0, _exponential_variate(seed) / width)
    return [np.concatenate(field) for field in zip(*units)]


def _update_minima(
    signatures: np.ndarray,
    limits: np.ndarray,
    row: np.ndarray,
    seed: np.ndarray,
    point: np.ndarray,
) -> None:
    signature_size = signatures.shape[1]
    flat_signatures = signatures.reshape(-1)
    while len(row):
        component = (
            (seed & (2**_COMPONENT_BITS - 1)) * signature_size >> _COMPONENT_BITS
        ).view(np.int64)
        np.minimum.at(flat_signatures, row * signature_size + component, point)
        seed = splitmix64(seed)
        point = point + _exponential_variate(seed)
        within_limit = np.flatnonzero(point <= limits[row])
        row = row[within_limit]
        seed = seed[within_limit]
        point = point[within_limit]


def _node_seed(shingle: np.ndarray, low: np.ndarray, width: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(shingle) + (2 * low + width).astype(np.uint64))


def _exponential_variate(seed: np.ndarray) -> np.ndarray:
    """Derive an exponential variate from the seed bits not used to select the component."""
    return -np.log(((seed >> _COMPONENT_BITS) + 0.5) * 2.0 ** (_COMPONENT_BITS - 64))
