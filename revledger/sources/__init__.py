"""Readers and writers for input tables, snapshots, the catalog table and atomically published datasets."""
