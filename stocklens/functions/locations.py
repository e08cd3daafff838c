"""Null-safe predicates on stock location flags. Null flags count as false, so no predicate returns null."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col

# Each staging reason has a matching `is_staging_<reason>` flag on the location.
STAGING_REASONS = (
    "adjustment",
    "combine",
    "fg",
    "po",
    "production",
    "qc",
    "return",
    "rma",
    "so",
    "to",
)


def is_internal() -> Column:
    return col("location_usage").eqNullSafe("internal")


def is_transit() -> Column:
    """Check whether the location holds goods in transit to a customer or to the branch."""
    return _is_flag_set("is_transit_so") | _is_flag_set("is_transit_to")


def is_staged_for(reason: str) -> Column:
    """Check whether the location is a staging area for `reason`.

    Adjustments count only at internal locations, since they are also posted to virtual ones that hold no goods.
    """
    is_flagged = _is_flag_set(f"is_staging_{reason}")
    return is_flagged & is_internal() if reason == "adjustment" else is_flagged


def is_staging(internal_only: bool = False) -> Column:
    is_staged = reduce(operator.or_, map(is_staged_for, STAGING_REASONS))
    return is_staged & is_internal() if internal_only else is_staged


def _is_flag_set(flag: str) -> Column:
    return col(flag).eqNullSafe(True)
