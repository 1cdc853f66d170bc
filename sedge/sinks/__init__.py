"""Writers for files and updatable tables."""
