"""Validation of operator parameters."""


def check_k(k: int) -> int:
    """A result size: a non-negative integer (0 gives an empty result)."""
    if not isinstance(k, int) or isinstance(k, bool) or k < 0:
        raise ValueError(f"k must be a non-negative integer, got {k!r}")
    return k
