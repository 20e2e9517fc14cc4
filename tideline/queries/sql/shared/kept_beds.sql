-- The first seagrass row per country and reported area.
SELECT min(fid) AS fid, count(*) AS n_copies
FROM seagrass
WHERE iso3 IS NOT NULL AND NOT isnan(gis_area_k)
GROUP BY iso3, gis_area_k
