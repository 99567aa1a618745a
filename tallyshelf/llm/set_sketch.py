"""SetSketch: Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB 2021.

Each element generates an exponentially distributed value per register. A register stores the
minimum over the set as a truncated negative logarithm. The sketch of a union is therefore the
element-wise maximum of the input sketches, and the fraction of matching registers in two sketches
approximates the Jaccard similarity of their sets.
"""

import numpy as np

from tallyshelf.llm.arrays import mix64, row_indices

REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")
# The paper's base and rate for 16-bit registers, suitable for cardinalities from 1 to 10**18.
BASE, RATE = 1.001, 20.0
POINT_BATCH_SIZE = 1 << 16


def sketch_sets(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one row of registers per row of hashed ``elements``; an empty set gives all zeros.

    Each element generates the points of a Poisson process and assigns each to a random register.
    The points are increasing, so an element stops early once it exceeds the largest register
    minimum of its set. Large sets therefore need little more than one point per element.
    """
    minima = np.full((len(bounds) - 1, REGISTERS), np.inf)
    set_ids = row_indices(bounds)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        num_points = min(max(POINT_BATCH_SIZE // len(elements), 1), num_drawn // 2 + 1)
        bits = mix64(
            elements ^ mix64(np.arange(num_drawn, num_drawn + num_points))[:, None]
        )
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        register_indices = set_ids * REGISTERS + (bits.view(np.int64) & (REGISTERS - 1))
        np.minimum.at(
            minima.reshape(-1), register_indices.reshape(-1), points.reshape(-1)
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        num_drawn += num_points
    with np.errstate(divide="ignore"):
        registers = np.floor(1 - np.log(minima / (RATE * REGISTERS)) / np.log(BASE))
    return registers.clip(0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge sketches ``a`` and ``b`` into sketches of the corresponding set unions."""
    return np.maximum(a, b)


def estimate_jaccard(
    a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of rows, for non-empty sets of known size.

    The maximum-likelihood estimator uses the joint counts of greater, smaller and equal registers,
    which is more informative than the equal count alone. It has a closed form for a base this
    close to 1.
    """
    not_greater = REGISTERS - np.count_nonzero(a > b, axis=1)
    not_less = REGISTERS - np.count_nonzero(a < b, axis=1)
    u = size_a / (size_a + size_b)
    v = 1 - u
    term_a = u**2 * not_greater
    term_b = v**2 * not_less
    mismatch_product = (REGISTERS - not_greater) * (REGISTERS - not_less)
    root = np.sqrt((term_a - term_b) ** 2 + 4 * mismatch_product * (u * v) ** 2)
    return (term_a + term_b - root) / (2 * REGISTERS * u * v)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate within ``miss_rate``, or 1 if none."""
    return max(
        (
            width
            for width in range(1, REGISTERS + 1)
            if (1 - similarity**width) ** (REGISTERS // width) <= miss_rate
        ),
        default=1,
    )
