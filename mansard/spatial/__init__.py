"""Geospatial jobs on point coordinates and polygons."""
