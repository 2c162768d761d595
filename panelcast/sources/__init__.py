"""Sources and sinks: explicit-schema readers for both feed dialects and the CSV form."""
from panelcast.sources.schemas import (
    CURATED_COLUMNS,
    FEED_RENAMES,
    MEASURES,
    PARSED_COLUMNS,
    RAW_FEED_SCHEMA,
    RAW_READINGS_SCHEMA,
)
from panelcast.sources.tables import (
    read_feed,
    read_model_specs,
    read_readings,
    table_path,
)

__all__ = [
    "CURATED_COLUMNS",
    "FEED_RENAMES",
    "MEASURES",
    "PARSED_COLUMNS",
    "RAW_FEED_SCHEMA",
    "RAW_READINGS_SCHEMA",
    "read_feed",
    "read_model_specs",
    "read_readings",
    "table_path",
]
