"""Readers and writers for landing files, stored tables, the data quality log and scratch space."""
