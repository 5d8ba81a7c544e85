"""Report settings.

Every site, dock, threshold and clock the report depends on lives here, so a
run for another warehouse layout or another day is a change of configuration,
not of code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

# The reporting clock the bundled jobs use when no other is given.
REPORTING_CLOCK = datetime(2025, 11, 1, 0, 0, 0)

# Location types that make up each site, in report column order.
DEFAULT_SITES: tuple[tuple[str, tuple[int, ...]], ...] = (
    ("reno", (6,)),
    ("indy", (8,)),
    ("indy_putaway", (9,)),
    ("brooklyn", (1, 2, 3, 4, 7)),
)

# Display names of the four sites, used by sourcing and ranking reports.
SITE_LABELS: dict[str, str] = {
    "reno": "Reno",
    "indy": "Indy",
    "indy_putaway": "Indy Putaway",
    "brooklyn": "Brooklyn",
}

# Dock names (exact text, case and spaces significant) summed into each dock bucket.
DEFAULT_DOCK_BUCKETS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("reno_transit", ("Dock Transit To Reno",)),
    ("reno_staging", ("Reno Staging",)),
    ("indy_transit", ("Indy Transit",)),
    ("indy_stage", ("Indy Stage",)),
    (
        "brooklyn_docks",
        (
            "Dock 2",
            "Dock 5",
            "Dock 7",
            "Dock 2 Overflow",
            "Dock 5 Overflow",
            "Dock 7 Overflow",
            "Dock 2 Prod",
            "Dock 2 Pre-pack",
            "Dock Returns",
            "Dock Bin Audit",
            "Dock Rebalance From Reno",
            "Rebalance Indy",
            "Backorder",
            "IN TRANSIT",
        ),
    ),
)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the fulfilment report and the jobs built from its parts."""

    as_of: datetime = field(default_factory=lambda: REPORTING_CLOCK)
    queue_id: int = 38
    order_lookback_days: int = 365
    coverage_lookback_days: int = 120
    sites: tuple[tuple[str, tuple[int, ...]], ...] = DEFAULT_SITES
    coverage_location_type: int = 8
    coverage_quantity_above: int = 1
    dock_location_type: int = 11
    pick_location_types: tuple[int, int] = (1, 7)
    reserve_location_types: tuple[int, ...] = (2, 3, 4)
    dock_sku_below: int = 800_000_000_000
    task_sku_below: int = 900_000_000_000
    move_work_types: tuple[int, ...] = (1, 4, 9, 10)
    pallet_parent_ids: tuple[int, ...] = (384698,)
    excluded_parent_ids: tuple[int, ...] = (41179,)
    unnamed_dock: str = "IN TRANSIT"
    dock_buckets: tuple[tuple[str, tuple[str, ...]], ...] = DEFAULT_DOCK_BUCKETS

    def at(self, as_of: datetime) -> "ReportConfig":
        """The same settings judged against another clock."""
        return replace(self, as_of=as_of)

    @property
    def site_names(self) -> list[str]:
        return [name for name, _ in self.sites]

    @property
    def site_location_types(self) -> list[int]:
        return sorted({t for _, types in self.sites for t in types})

    @property
    def bucket_names(self) -> list[str]:
        return [name for name, _ in self.dock_buckets]
