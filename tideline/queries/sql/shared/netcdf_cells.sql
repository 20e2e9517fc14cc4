-- Every cell of the gridded variables in the readable NetCDF files.
WITH cells AS (
    SELECT *, axes[-1].size AS width, axes[-2].size AS height, place % width AS px, place // width % height AS py
    FROM netcdf_entries WHERE len(axes) >= 2
)
SELECT c.file_path, c.name AS variable, (c.place // (width * height) + 1)::INTEGER AS band,
       px::INTEGER AS px, py::INTEGER AS py, x.number AS lon, y.number AS lat,
       if(isfinite(c.number) AND c.number IS DISTINCT FROM c.fill, c.number * c.scale + c.shift, NULL) AS value
FROM cells c
JOIN netcdf_entries x ON x.file_path = c.file_path AND x.name = c.axes[-1].name AND x.place = px
JOIN netcdf_entries y ON y.file_path = c.file_path AND y.name = c.axes[-2].name AND y.place = py
