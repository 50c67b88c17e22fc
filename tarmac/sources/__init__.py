"""Declared schemas and readers for the project's tables and raw files."""
