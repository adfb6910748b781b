"""Field types and validation rules for the four trailing audit columns of every feed."""

from stockwarden.functions.fields import BATCH, TEXT, TIME, FieldType
from stockwarden.operators.quarantine import absent, blank
from stockwarden.operators.typed import Fields

AUDIT_TIME_RULES = {
    "MISSING_RECORD_UPDATED_AT": absent("record_updated_at"),
    "MISSING_INGESTION_TIMESTAMP": absent("ingestion_timestamp"),
}

AUDIT_RULES = {
    "MISSING_SOURCE_SYSTEM": blank("source_system"),
    **AUDIT_TIME_RULES,
    "MISSING_BATCH_ID": blank("batch_id"),
}


def audit_fields(
    time_type: FieldType = TIME, source_system: FieldType = TEXT
) -> Fields:
    """Return the audit field types for the formats used by the feed's source system."""
    return {
        "source_system": source_system,
        "record_updated_at": time_type,
        "ingestion_timestamp": time_type,
        "batch_id": BATCH,
    }
