"""Readers: landed tables, CSV and NDJSON drops, and marketplace API bodies."""
