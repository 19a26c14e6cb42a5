"""Readers for the source tables and for landed GeoJSON, shapefile, HTML, CSV and JSON files."""
