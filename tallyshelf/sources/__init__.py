"""Readers for stored tables and for delivered record files."""
