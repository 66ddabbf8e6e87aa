-- Link rows whose ends do not exist as the entity kind the link type names.
WITH releases AS (SELECT DISTINCT to_id AS id FROM catalog_link WHERE link_type = 'product_release'),
checked AS (
    SELECT l.link_type, l.from_id, l.to_id,
           CASE l.link_type
               WHEN 'recording_product' THEN l.from_id NOT IN (SELECT mr_id FROM recording)
               WHEN 'product_release' THEN l.from_id NOT IN (SELECT mp_id FROM product)
               WHEN 'release_album' THEN l.from_id NOT IN (SELECT id FROM releases)
               ELSE false END AS from_missing,
           CASE l.link_type
               WHEN 'recording_product' THEN l.to_id NOT IN (SELECT mp_id FROM product)
               WHEN 'release_album' THEN l.to_id NOT IN (SELECT mrelg_id FROM album)
               ELSE false END AS to_missing
    FROM catalog_link l
)
SELECT link_type, from_id, to_id,
       CASE WHEN from_missing AND to_missing THEN 'both' WHEN from_missing THEN 'from' ELSE 'to' END AS missing_end
FROM checked WHERE from_missing OR to_missing
