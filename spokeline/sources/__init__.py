"""Readers for landed tables, ZIP archives, CSV files and JSON documents."""
