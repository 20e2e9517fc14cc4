SELECT * FROM shapefile_records
