-- Recording codes shared by several recordings once case, hyphens and white space are ignored.
SELECT upper(regexp_replace(isrc, '[-\s]', '', 'g')) AS isrc_norm,
       COUNT(DISTINCT mr_id) AS recordings, MIN(mr_id) AS first_mr_id
FROM recording WHERE isrc IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT mr_id) >= 2
