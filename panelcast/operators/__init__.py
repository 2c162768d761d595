"""DataFrame -> DataFrame building blocks: ingest, curation, panel windows, encoders, statistics, reports."""
