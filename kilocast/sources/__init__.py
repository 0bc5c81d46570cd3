"""Readers and writers for input tables, feed responses, CSV files, stored tables and saved models."""
