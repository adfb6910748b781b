"""Configuration options that affect a build's results."""

from dataclasses import dataclass, is_dataclass, replace
from typing import TypeVar

from stockwarden.risk.projection import Restock

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class Options:
    """Overrides for the default business rules.

    Attributes:
        grouped_money: parse ``1,499.00`` and ``1.499,00`` as amounts instead of quarantining their rows.
        latest_shipments_only: deduplicate shipments, keeping the latest update per shipment and order.
        require_supplier_name: quarantine suppliers without a name.
        movement_types: movement types included in the inventory reconciliation. Defaults to all, although
            sales and receipts also come from their own fact tables.
        bending_trend: use the changepoint model for ``sales_forecast`` and the risk tables.
        restock: the what-if delivery in the daily depletion projection.
        blank_warehouse_fields: treat an empty capacity or active flag as null instead of
            failing the job. Required for tables loaded from CSV, which cannot represent null.
    """

    grouped_money: bool = False
    latest_shipments_only: bool = False
    require_supplier_name: bool = False
    movement_types: tuple[str, ...] | None = None
    bending_trend: bool = False
    restock: Restock = Restock()
    blank_warehouse_fields: bool = False


# Sentinel, compared by identity: use the options recorded in the source directory's stored tables, if any.
DEFAULT_OPTIONS = Options()


def apply_overrides(settings: Settings, overrides: object) -> Settings:
    """Return a copy of ``settings`` with overrides from a parsed JSON object applied recursively."""
    if not is_dataclass(settings):
        return tuple(overrides) if isinstance(overrides, list) else overrides
    fields = {
        name: apply_overrides(getattr(settings, name, None), value)
        for name, value in overrides.items()
    }
    return replace(settings, **fields)
