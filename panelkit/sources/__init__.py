"""Readers and writers for input tables, delivered extracts, text model files and job outputs."""
