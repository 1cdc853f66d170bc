"""Readers that load folders of files into DataFrames."""
