"""Writers for the files that the dashboard loads: JSON documents, GeoJSON and vector tiles."""
