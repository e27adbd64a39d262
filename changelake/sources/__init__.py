"""Readers and writers: exported change documents, the keyed topic, the
Parquet stage and the warehouse tables."""
