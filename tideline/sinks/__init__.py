"""Writers for tables, raster collections and GIS files."""
