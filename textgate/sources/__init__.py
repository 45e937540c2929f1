"""Readers and writers for declared tables, CSV and JSON Lines files, reports and scratch space."""
