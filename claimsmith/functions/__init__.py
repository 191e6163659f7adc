"""Column-level functions: money, text cleaning, parsing, logs and hashing.

All of them are built from Spark's built-in expressions, so they run in
the JVM (no Python per row) and work the same in batch and streaming plans.
"""

from claimsmith.functions.money import (
    exact_amount, fee_exact, fee_rounded, fee_unrounded, nan_to_null, to_double)
from claimsmith.functions.logs import log_action, log_message
from claimsmith.functions.hashing import md5_mod

__all__ = [
     "exact_amount", "fee_exact",
    "fee_rounded", "fee_unrounded", "log_action",
    "log_message", "md5_mod", "nan_to_null",
     "to_double",
]
