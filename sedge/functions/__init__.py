"""Column-level functions for geometries, projections, grids and labels."""
