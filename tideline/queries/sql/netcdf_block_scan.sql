SELECT * FROM netcdf_cells WHERE variable IN ('TSM_mean', 'no3', 'po4', 'o2') AND band <= 5
