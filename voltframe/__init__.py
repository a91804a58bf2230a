"""voltframe: appliance detection from whole-building power readings, on Spark.

The package turns raw meter readings into aligned one-minute tables, builds
lag, difference and rolling features, trains per-supply and pooled models,
tunes decision thresholds against recall targets, cleans short false
activations and reports per-appliance accuracy.  Every step is a DataFrame
transformation, so many buildings are processed at once.
"""

__all__ = ["session"]
