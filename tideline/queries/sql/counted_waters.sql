SELECT fid, geoname, coalesce(eez.iso_ter1, patch_code) AS iso_ter1, eez.iso_ter1 IS NULL AS patched
FROM eez LEFT JOIN study_lists ON list_name = 'patch' AND item = geoname
WHERE pol_type = '200NM'
  AND coalesce(eez.iso_ter1, patch_code) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM study_lists s WHERE s.list_name = 'exclude' AND s.item = geoname)
