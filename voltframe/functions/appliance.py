"""Appliance names: catalog device text and detector spellings to one form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four appliances the on-site detector scores, in report order.
DETECTED = ("kettle", "microwave", "fridge freezer", "toaster")

# Watt limits (>=) for an ON minute, used by the neural-network jobs and evaluation.
ON_WATTS = {"kettle": 10.0, "microwave": 30.0, "fridge freezer": 60.0, "toaster": 25.0}
# Watt limits (>=) of the plain multi-label logistic job.
ON_WATTS_LOGISTIC = {"kettle": 10.0, "microwave": 10.0, "fridge freezer": 30.0, "toaster": 10.0}
# Watt limits (>=) of the tuned multi-label logistic job.
ON_WATTS_LOGISTIC_TUNED = {"kettle": 10.0, "microwave": 20.0, "fridge freezer": 50.0, "toaster": 20.0}
DEFAULT_ON_WATTS = 10.0

# Recall targets per appliance: neural-network training and pooled threshold choice.
RECALL_TARGETS = {"kettle": 0.85, "microwave": 0.70, "fridge freezer": 0.75, "toaster": 0.70}
# Recall targets of the tuned multi-label logistic job.
RECALL_TARGETS_LOGISTIC = {"kettle": 0.85, "microwave": 0.70, "fridge freezer": 0.70, "toaster": 0.70}
DEFAULT_RECALL_TARGET = 0.70

SITE_TYPE = "mains"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def device_type(device: Column) -> Column:
    """Normalized appliance type of a catalog ``device`` text.

    The trimmed text, or the ``type`` entry when the text is a JSON object
    (empty when that entry is absent or not text), trimmed and lower-cased.
    """
    text = strip_space(device)
    parsed = F.try_parse_json(text)
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    entry = F.try_variant_get(parsed, "$.type", "variant")
    entry_is_text = F.coalesce(F.schema_of_variant(entry) == "STRING", F.lit(False))
    entry_text = F.when(entry_is_text, F.try_variant_get(parsed, "$.type", "string")).otherwise(F.lit(""))
    raw = F.when(F.coalesce(is_object, F.lit(False)), entry_text).otherwise(text)
    return F.lower(strip_space(raw))


def appliance_name(col: Column) -> Column:
    """Detector or user spelling to the catalog form: trimmed, lower case, spaces."""
    return F.lower(strip_space(F.regexp_replace(col, "_", " ")))


def appliance_key(name: str) -> str:
    """Column-name form of an appliance: ``fridge freezer`` -> ``fridge_freezer``."""
    return name.strip().lower().replace(" ", "_")


def setting(mapping: dict[str, float], name: Column, default: float) -> Column:
    """Per-appliance setting looked up from a literal map, with a default."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(float(value))]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, name), F.lit(float(default)))
