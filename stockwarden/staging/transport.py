"""Staging for inbound shipments and carrier tracking calls."""

from pyspark.sql import DataFrame

from stockwarden.functions import payloads, text
from stockwarden.functions.fields import IDENTIFIER, TIME, UNIX_TIME, VERBATIM
from stockwarden.operators.latest import keep_latest
from stockwarden.operators.quarantine import absent, blank, quarantine
from stockwarden.operators.typed import cast_columns
from stockwarden.sources.feeds import AUDIT_COLUMNS
from stockwarden.staging.audit import AUDIT_RULES, audit_fields

SHIPMENT_KEY = ("shipment_id", "po_id")

SHIPMENT_FIELDS = {
    "shipment_id": IDENTIFIER,
    "po_id": IDENTIFIER,
    "tracking_id": IDENTIFIER,
    "carrier_id": IDENTIFIER,
    "supplier_handover_date": TIME,
    "ship_date": TIME,
    "expected_arrival_date": TIME,
    "destination_warehouse_id": IDENTIFIER,
    **audit_fields(source_system=IDENTIFIER),
}

# Shipment validation rules, keyed by exception reason; the first match is reported.
SHIPMENT_RULES = {
    "MISSING_SHIPMENT_ID": blank("shipment_id"),
    "MISSING_PO_ID": blank("po_id"),
    "MISSING_TRACKING_ID": blank("tracking_id"),
    "MISSING_CARRIER_ID": blank("carrier_id"),
    "MISSING_SUPPLIER_HANDOVER_DATE": absent("supplier_handover_date"),
    "MISSING_SHIP_DATE": absent("ship_date"),
    "MISSING_EXPECTED_ARRIVAL_DATE": absent("expected_arrival_date"),
    "MISSING_DESTINATION_WAREHOUSE_ID": blank("destination_warehouse_id"),
    **AUDIT_RULES,
    "INVALID_TIMETRAVEL_ARRIVAL": "expected_arrival_date < ship_date",
    "INVALID_TIMETRAVEL_SHIP_DATE": "ship_date < supplier_handover_date",
}

MILESTONE_KEY = ("tracking_id", "event_name")

# One call may report the same event name several times (e.g. hub scans); keep the latest event.
MILESTONE_RECENCY_COLUMNS = (
    "record_updated_at",
    "event_timestamp",
    "ingestion_timestamp",
)

CARRIER_CALL_FIELDS = {
    "tracking_id": IDENTIFIER,
    "shipment_id": IDENTIFIER,
    "carrier_payload": VERBATIM,
    **audit_fields(source_system=IDENTIFIER),
}

# Milestone validation rules, keyed by exception reason; the first match is reported.
MILESTONE_RULES = {
    "MISSING_TRACKING_ID": absent("tracking_id"),
    "MISSING_EVENT_TIMESTAMP": absent("event_timestamp"),
}


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Cast and validate every shipment record, including older versions and duplicates."""
    return quarantine(cast_columns(raw, SHIPMENT_FIELDS), SHIPMENT_RULES)


def latest_shipments(shipments: DataFrame) -> DataFrame:
    """Return the latest clean record per shipment and order, valid or not, with a ``copies`` count."""
    return keep_latest(shipments, SHIPMENT_KEY, count_as="copies")


def clean_telemetry(raw: DataFrame) -> DataFrame:
    """Flatten the JSON payloads, then keep and validate the latest record per tracking ID and milestone.

    A call with a malformed payload or no events produces one row with null event fields.
    """
    events = _explode_events(cast_columns(raw, CARRIER_CALL_FIELDS))
    return quarantine(
        keep_latest(events, MILESTONE_KEY, MILESTONE_RECENCY_COLUMNS), MILESTONE_RULES
    )


def _explode_events(calls: DataFrame) -> DataFrame:
    """Explode each call into one row per event. The payload is parsed once and is not copied to the event rows."""
    status = payloads.extract_scalar_text("payload", f"{payloads.ROOT_PATH}.status")
    events = payloads.extract_array("payload", f"{payloads.ROOT_PATH}.events")
    return (
        calls.selectExpr(
            "*", f"{payloads.parse_json_document('carrier_payload')} AS payload"
        )
        .selectExpr(
            "*",
            f"{text.let('status', status, text.normalised('status'))} AS delivery_status",
        )
        .selectExpr("*", f"explode_outer({events}) AS event")
        .selectExpr(
            "tracking_id",
            "shipment_id",
            "delivery_status",
            f"{payloads.extract_scalar_text('event', '$.event')} AS event_name",
            f"{payloads.extract_scalar_text('event', '$.location')} AS location",
            f"{payloads.extract_scalar_text('event', '$.exception_code')} AS exception_code",
            f"{payloads.extract_integer_text('event', '$.epoch_time')} AS event_timestamp",
            *AUDIT_COLUMNS,
        )
        .withColumn("event_timestamp", UNIX_TIME.read("event_timestamp"))
    )
