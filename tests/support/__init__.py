"""Shared test utilities: synthetic tables, file writers and reference implementations independent of the library."""
