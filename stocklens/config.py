"""Business constants and report configuration options."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date

# Most metrics are at product-branch grain; "key" refers to this pair throughout the code.
KEY = ("product_code", "branch_code")

# Default report date for jobs. `publish_report` and the CLI default to today instead.
DEFAULT_AS_OF = date(2025, 9, 1)

# Trailing sales window lengths in days, and the window used to compute days of cover.
SALES_HORIZONS = (7, 14, 30, 60, 90, 180)
COVER_HORIZON = 60

# Sentinel days of supply for stock with no sales, so that it sorts as the slowest-moving.
INFINITE_COVER_DAYS = 9_999_999

# Fallback order-to-delivery lead time in days, used when it cannot be derived from purchase history.
DEFAULT_LEAD_DAYS = 14.0


@dataclass(frozen=True)
class Conventions:
    """Configuration of the two source ERP systems."""

    # Product code prefix for merchandise; materials and services use other prefixes.
    merchandise_prefix: str = "P"
    # Branch code prefix for distribution centres; all other branches are shops.
    distribution_centre_prefix: str = "DC"
    # Virtual locations in system B: the source of purchases and the destination of sales.
    supplier_location: int = 8
    buyer_location: int = 9
    # Offset in hours from system A's UTC receipt timestamps to local warehouse time.
    receipt_shift_hours: int = 7


@dataclass(frozen=True)
class Corrections:
    """Opt-in fixes for five legacy report behaviours that dashboards may depend on."""

    # Derive the last transfer date from arrived transfers. Otherwise only in-transit transfers are
    # considered, which have no arrival date, so all stock is classified as "old stock".
    arrived_transfers: bool = False
    # Compute lead times in elapsed days instead of subtracting day-of-month values.
    elapsed_lead_times: bool = False
    # Count staged stock at internal locations only. Otherwise this filter applies only to adjustments.
    internal_staging: bool = False
    # Prefer a non-null date when another source has the same key with a null date.
    ignore_null_dates: bool = False
    # Sum on-hand rows per key instead of emitting one report row for each.
    sum_on_hand: bool = False

    @classmethod
    def all(cls) -> Corrections:
        return cls(**{field.name: True for field in fields(cls)})
