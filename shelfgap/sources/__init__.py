"""Readers for tables and raw files, and the stored tables and exports that jobs write."""
