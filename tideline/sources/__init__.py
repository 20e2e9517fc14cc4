"""Readers that parse tables of raw files and web responses into typed rows."""
