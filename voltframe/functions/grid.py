"""Threshold grids: evenly spaced points with both ends included."""

from __future__ import annotations


def linspace(low: float, high: float, points: int) -> list[float]:
    """``points`` doubles from ``low`` to ``high``: low + i * step, the last set to high."""
    if points < 1:
        raise ValueError("a grid needs at least one point")
    if points == 1:
        return [float(low)]
    step = (float(high) - float(low)) / (points - 1)
    values = [float(low) + i * step for i in range(points)]
    values[-1] = float(high)
    return values


def threshold_grid(*segments: tuple[float, float, int]) -> list[float]:
    """Concatenate grid segments in order, keeping repeated points."""
    values: list[float] = []
    for low, high, points in segments:
        values += linspace(low, high, points)
    if any(b < a for a, b in zip(values, values[1:])):
        raise ValueError("grid segments must not decrease")
    return values
