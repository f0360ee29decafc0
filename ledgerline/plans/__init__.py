"""Warehouse-level jobs: building, loading, publishing and auditing the layers,
and the ready-to-run jobs over a folder of raw tables."""
