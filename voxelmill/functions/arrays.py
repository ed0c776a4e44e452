"""SQL expression builders for arrays that hold one run's time series or one image."""


def indices(length: str) -> str:
    """Return SQL for the array 0 .. length - 1. The length must be positive."""
    return f"sequence(0, int({length}) - 1)"


def total(array: str, zero: str = "0D") -> str:
    """Return SQL for the sum of an array. The result has the type of ``zero``."""
    return f"aggregate({array}, {zero}, (so_far, item) -> so_far + item)"


def collect_ordered(value: str, order: str) -> str:
    """Return a SQL aggregate that collects a bounded group into an array sorted by ``order``, preserving nulls."""
    return f"sort_array(collect_list(struct({order} AS place, {value} AS item))).item"


def sum_arrays(array: str) -> str:
    """Return a SQL aggregate for the element-wise sum of a few equal-length arrays, such as one per slab of a run."""
    collected = f"collect_list({array})"
    return (
        f"aggregate(slice({collected}, 2, size({collected})), get({collected}, 0),"
        " (so_far, part) -> zip_with(so_far, part, (a, b) -> a + b))"
    )


def quantile(sorted_array: str, probability: float) -> str:
    """Return SQL for the linearly interpolated quantile of a sorted array, or null if it is empty."""
    rank = f"((size({sorted_array}) - 1) * {probability}D)"
    lower = f"get({sorted_array}, int(floor{rank}))"
    upper = f"get({sorted_array}, int(ceil{rank}))"
    return f"({lower} + ({rank} - floor{rank}) * ({upper} - {lower}))"


def upper_fence(p25: str, p75: str) -> str:
    """Return SQL for the upper box-plot outlier threshold, Q3 + 1.5 * IQR."""
    return f"{p75} + 1.5D * ({p75} - {p25})"


def lower_fence(p25: str, p75: str) -> str:
    """Return SQL for the lower box-plot outlier threshold, Q1 - 1.5 * IQR."""
    return f"{p25} - 1.5D * ({p75} - {p25})"


def coordinates(flat_index: str) -> dict[str, str]:
    """Return SQL for the x, y and z coordinates of a flat voxel index. Requires the columns ``nx`` and ``ny``."""
    return {
        "x": f"int(({flat_index}) % nx)",
        "y": f"int((({flat_index}) div nx) % ny)",
        "z": f"int(({flat_index}) div (nx * ny))",
    }
