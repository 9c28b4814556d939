"""Sinks: staged CSV outputs, partitioned tables, rejected rows and published reports."""
