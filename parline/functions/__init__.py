"""Native Column functions: JSON access over variants and the scalar rules."""

from parline.functions import json, scalars

__all__ = ["json", "scalars"]
