"""Raw feed data for tests. All IDs, names and corrupted values are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stockwarden.sources.feeds import FEEDS, feed_columns

_AUDIT_VALUES = [
    "DESK",
    "2024-07-20 00:00:00",
    "2024-07-20 06:00:00",
    "BATCH_202407_RAW",
]

# One valid row per feed, in extract column order; together they form a scenario for one SKU in one warehouse.
_VALID_ROWS = {
    "sales": [
        "SO-1",
        "1",
        "2024-07-10",
        "SKU-1",
        "DC-1",
        "5",
        "5",
        "10.00",
        "0",
        "CAD",
        "COMPLETED",
        "",
        "2024-07-15",
    ],
    "fulfillments": ["SO-1", "1", "2024-07-11 10:30:00", "DC-1", "SHIPPED", "5"],
    "movements": [
        "MV-1",
        "2024-07-10",
        "SKU-1",
        "DC-1",
        "CUSTOMER",
        "SALE",
        "-5",
        "SO-1",
        "",
    ],
    "snapshots": ["2024-07-10", "DC-1", "SKU-1", "15", "0", "0", "2024-07-10 23:55:00"],
    "purchase_orders": "PO-1 1 2024-07-01 VN-1 SKU-1 DC-1 20 4.00 CAD 2024-07-08 2024-07-03 OPEN".split(),
    "shipments": [
        "SH-1",
        "PO-1",
        "TK-1",
        "Haulier",
        "2024-07-03",
        "2024-07-04",
        "2024-07-08",
        "DC-1",
    ],
    "receipts": [
        "GR-1",
        "PO-1",
        "SKU-1",
        "DC-1",
        "2024-07-08",
        "2024-07-09",
        "20",
        "0",
        "R1",
    ],
    "telemetry": ["TK-1", "SH-1", '{"status": "IN_TRANSIT", "events": []}'],
    "product_scd": [
        "SKU-1",
        "Tools",
        "Brand",
        "Box",
        "ACTIVE",
        "2024-06-01",
        "",
        "True",
    ],
    "policy_scd": [
        "VN-1",
        "SKU-1",
        "DC-1",
        "2",
        "10",
        "20",
        "5",
        "4.00",
        "CAD",
        "2024-06-01",
        "",
        "True",
    ],
    "fx_rates": ["2024-07-01", "GBP", "CAD", "1.75"],
    "suppliers": ["VN-1", "Vendor", "Sweden", "Europe/Stockholm", "ACTIVE"],
    "warehouses": ["DC-1", "Depot", "North", "UTC", "1000", "True"],
}

_RANDOM_ROW_COUNTS = {
    "product_scd": 60,
    "policy_scd": 300,
    "fx_rates": 60,
    "suppliers": 12,
    "warehouses": 12,
}
_CODES = {
    "status": ["OPEN", "COMPLETED", "PARTIAL", "CANCELLED", "CLOSED"],
    "cancel_reason": ["", "OUT_OF_STOCK", 'said "no",\nthen left'],
    "event_type": ["SHIPPED", "SHIPPED", "ALLOCATED"],
    "movement_type": "SALE TRANSFER_OUT TRANSFER_IN DAMAGE RECEIPT RETURN OPENING_BALANCE CYCLE_COUNT OTHER".split(),
    "currency_code": ["CAD", "GBP", "JPY", "PLN"],
    "base_currency": ["CAD", "GBP", "JPY"],
    "target_currency": ["CAD", "CAD", "CAD", "CHF"],
    "exchange_rate": ["1.755", "0.0091234", "0", "2", "1,5"],
    "is_current": ["True", "False", "Y"],
    "active_flag": ["True", " false "],
    "batch_id": ["BATCH_1_RAW"] * 20 + ["batch_2", "MANUAL"],
}
_ID_RANGES = {
    "order": 300,
    "movement": 400,
    "po": 90,
    "shipment": 900,
    "receipt": 200,
    "transfer": 15,
    "tracking": 250,
}
_EVENTS = "PO_CONFIRMED SUPPLIER_HANDOVER HUB_SCAN CUSTOMS_HOLD CUSTOMS_CLEARED DOCK_RECEIVED dock_received".split()


def field_names(feed: str) -> list[str]:
    """Return a feed's column names without the ``_raw`` suffix."""
    return [name.removesuffix("_raw") for name in feed_columns(feed)]


def feed_table(feed: str, overrides: list[dict]) -> pa.Table:
    """Build an Arrow table with one row per override dict, using the feed's valid row for defaults."""
    defaults = dict(
        zip(field_names(feed), _VALID_ROWS[feed] + _AUDIT_VALUES, strict=True)
    )
    assert all(override.keys() <= defaults.keys() for override in overrides)
    columns = [
        [override.get(name, value) for override in overrides]
        for name, value in defaults.items()
    ]
    arrays = [
        pa.array(
            [None if value is None else str(value) for value in column], pa.string()
        )
        for column in columns
    ]
    return pa.table(arrays, names=feed_columns(feed))


def raw(spark: SparkSession, feed: str, *overrides: dict) -> DataFrame:
    """Return the result of ``feed_table`` as a DataFrame."""
    return spark.createDataFrame(feed_table(feed, list(overrides)))


def write_feeds(source_dir: Path, **overrides: list[dict]) -> str:
    """Write the raw tables to a source directory; omitted feeds are written empty."""
    tables = {feed: feed_table(feed, overrides.get(feed, [])) for feed in FEEDS}
    sites = []
    for feed in ("suppliers", "warehouses"):
        table = tables.pop(feed)
        sites.append(
            table.append_column(
                "extract_name", pa.array([feed] * table.num_rows, pa.string())
            )
        )
    tables["site_master"] = pa.concat_tables(sites, promote_options="default")
    source_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, source_dir / f"raw_{name}.parquet")
    history_schema = pa.schema(
        {"item_id": pa.int64(), "sale_date": pa.date32(), "units": pa.int64()}
    )
    pq.write_table(history_schema.empty_table(), source_dir / "demand_history.parquet")
    return str(source_dir)


def day(offset: int) -> str:
    """Return the ISO date ``offset`` days after Monday, 1 July 2024."""
    return (datetime(2024, 7, 1) + timedelta(days=offset)).strftime("%Y-%m-%d")


def generate_random_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows with low-cardinality keys and timestamps, so ties, overlaps, nulls and duplicates are common."""
    rng = random.Random(seed)
    feeds = {}
    for feed in FEEDS:
        rows = [
            {
                name: _corrupt_value(rng, name, _value(rng, name))
                for name in field_names(feed)
            }
            for _ in range(_RANDOM_ROW_COUNTS.get(feed, 900))
        ]
        feeds[feed] = rows + rng.sample(rows, len(rows) // 10)
    return feeds


def _value(rng: random.Random, name: str) -> str:
    if name in _CODES:
        return rng.choice(_CODES[name])
    if name in ("record_updated_at", "ingestion_timestamp"):
        return rng.choice(
            ["2024-09-01 00:00:00", "2024-09-02 00:00:00.5", "2024-12-05"] * 5
            + ["2024-09-03T00:00:00Z"]
        )
    if name == "effective_to" and rng.random() < 0.5:
        return ""
    if name.endswith(("date", "timestamp")) or name.startswith("effective"):
        offset = (
            rng.randrange(-30, 30, 10)
            if name == "effective_from"
            else rng.randrange(70)
        )
        timestamp = datetime(2024, 7, 1) + timedelta(
            days=offset, hours=rng.choice([0, 0, 12, 23])
        )
        return timestamp.strftime(
            rng.choice(
                ["%Y-%m-%d %H:%M:%S"] * 8 + ["%Y-%m-%dT%H:%M:%S.25+05:30", "%d/%m/%Y"]
            )
        )
    if name.endswith("foreign"):
        return rng.choice(
            ["12.5", "3.000000001", "0", "99.99"] * 5 + ["£7,25", "1,499.00", "-2"]
        )
    if name.endswith("line"):
        return str(rng.randint(1, 4))
    if name == "quantity":
        return str(rng.randint(-6, 9))
    if name.endswith(("qty", "days", "units")):
        return str(rng.choice([0, 0, 1, 2, 3, 5, 8, 40] * 2 + [-1]))
    if name in ("moq", "reorder_point", "safety_stock"):
        return rng.choice(["0", "2.5", "12", "40.25", "1e2", "-3.5"])
    if name == "carrier_payload":
        return _random_payload(rng)
    if name.endswith("warehouse_id"):
        return f"DC-{rng.randrange(3)}"
    entity = name.removesuffix("_id")
    return f"{entity.upper()}-{rng.randrange(12 if entity == 'sku' else _ID_RANGES.get(entity, 3))}"


def _random_payload(rng: random.Random) -> str:
    def generate_event() -> dict:
        seconds = 1_720_000_000 + 40_000 * rng.randrange(100)
        return {
            "epoch_time": rng.choice(
                [seconds] * 6 + [str(seconds), seconds * 1000, None]
            ),
            "event": rng.choice([*_EVENTS, None]),
            "location": rng.choice(["Hub", " hub ", {"gate": 1}]),
            "exception_code": rng.choice(["NONE", "WEATHER", "", None]),
        }

    payload = json.dumps(
        {
            "status": " in_transit",
            "events": [generate_event() for _ in range(rng.randrange(5))],
        }
    )
    return payload[:-9] if rng.random() < 0.05 else payload


def _corrupt_value(rng: random.Random, name: str, value: str) -> str | None:
    if rng.random() > 0.05 or name in ("capacity_units", "active_flag"):
        return value
    padded = value if name == "carrier_payload" else f"\t{value}\u00a0"
    return rng.choice(
        [None, "", "N/A", "n/a", value.lower(), value.lower(), padded, padded]
    )
