"""Scans of landed raw files, the zone lookup and cleaned datasets, and sinks."""
