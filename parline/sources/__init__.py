"""Scans, parsers and sinks: landed tables, responses, pages, exports, versions."""
