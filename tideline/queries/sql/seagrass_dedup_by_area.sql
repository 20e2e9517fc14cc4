SELECT fid, iso3, gis_area_k, species, surveyed_on, n_copies,
       row_number() OVER (PARTITION BY iso3 ORDER BY n_copies DESC, fid) AS frequency_rank
FROM seagrass JOIN kept_beds USING (fid)
