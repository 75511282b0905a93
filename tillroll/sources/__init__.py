"""Readers for the retail tables, parsers for raw text exports, and file sinks."""
