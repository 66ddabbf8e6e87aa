-- Majority label path per eligible album over all its linked products.
WITH eligible AS (
    SELECT w.mrelg_id, CAST(w.units AS DOUBLE) AS units, CAST(COALESCE(w.ps, 0) AS BIGINT) AS product_sales
    FROM (
        SELECT item_id AS mrelg_id,
               SUM(CAST(equivalent_quantity AS DECIMAL(28,12))) AS units,
               SUM(CASE WHEN metric_category = 'ProductSales' THEN quantity END) AS ps
        FROM daily_fact
        WHERE item_type = 'MRELG' AND country_code = 'US'
          AND report_date BETWEEN DATE '2025-08-11' AND DATE '2025-08-18'
        GROUP BY item_id
    ) w
    WHERE w.units >= 10
      AND w.mrelg_id IN (SELECT mrelg_id FROM album
                         WHERE release_type = 'Album' AND compilation_type IS NOT NULL
                           AND compilation_type <> 'Multi Artist')
),
pr AS (SELECT DISTINCT from_id AS mp_id, to_id AS mrel_id FROM catalog_link WHERE link_type = 'product_release'),
ra AS (SELECT DISTINCT from_id AS mrel_id, to_id AS mrelg_id FROM catalog_link WHERE link_type = 'release_album'),
rp AS (SELECT DISTINCT from_id AS mr_id, to_id AS mp_id FROM catalog_link WHERE link_type = 'recording_product'),
product_albums AS (
    SELECT DISTINCT pr.mp_id, ra.mrelg_id FROM pr JOIN ra USING (mrel_id)
    WHERE ra.mrelg_id IN (SELECT mrelg_id FROM eligible)
),
recording_albums AS (
    SELECT DISTINCT rp.mr_id, pa.mrelg_id FROM rp JOIN product_albums pa USING (mp_id)
),
edges AS (
    SELECT child_bu_id, parent_bu_id, level FROM unit_closure
    WHERE start_date <= DATE '2025-08-20' AND end_date > DATE '2025-08-20'
),
ranked AS (
    SELECT e.child_bu_id, c.name AS label_name, c.start_date AS cs, c.end_date AS ce,
           e.parent_bu_id, p.name AS pn,
           ROW_NUMBER() OVER (PARTITION BY e.child_bu_id
                              ORDER BY e.level DESC, c.start_date DESC, p.start_date DESC, e.parent_bu_id,
                                       c.name ASC NULLS LAST, p.name ASC NULLS LAST) AS rn,
           MAX(c.start_date) OVER (PARTITION BY e.child_bu_id) AS latest
    FROM edges e
    JOIN business_unit c ON c.bu_id = e.child_bu_id
    JOIN business_unit p ON p.bu_id = e.parent_bu_id
),
hierarchy AS (
    SELECT child_bu_id AS bu_id, label_name,
           MAX(CASE WHEN rn = 1 THEN pn END) AS level_1_distributor,
           MAX(CASE WHEN rn = 1 THEN parent_bu_id END) AS level_1_distributor_bu_id,
           MAX(CASE WHEN rn = 2 THEN pn END) AS level_2_distributor,
           MAX(CASE WHEN rn = 2 THEN parent_bu_id END) AS level_2_distributor_bu_id,
           MAX(CASE WHEN rn = 3 THEN pn END) AS level_3_distributor,
           MAX(CASE WHEN rn = 3 THEN parent_bu_id END) AS level_3_distributor_bu_id,
           cs AS start_date, ce AS end_date
    FROM ranked WHERE cs = latest
    GROUP BY child_bu_id, label_name, cs, ce
    QUALIFY ROW_NUMBER() OVER (PARTITION BY child_bu_id ORDER BY ce DESC, label_name ASC NULLS LAST) = 1
),
owned AS (
    SELECT entity_id AS mp_id, bu_id AS owner_bu_id, SUM(share * 100) AS percent_owned
    FROM rights
    WHERE entity_type = 'MP' AND right_type = 'VALID' AND bu_role = 'OWNER' AND end_date > DATE '2025-08-20'
    GROUP BY entity_id, bu_id
),
product_ownership AS (
    SELECT o.mp_id,
           CASE WHEN json_valid(p.external_ids) AND json_type(p.external_ids) = 'OBJECT'
                THEN json_extract_string(p.external_ids, '$.ICPN[0]') END AS icpn,
           'US' AS country_code, o.owner_bu_id,
           h.level_1_distributor, h.level_1_distributor_bu_id, h.level_2_distributor, h.level_2_distributor_bu_id,
           h.level_3_distributor, h.level_3_distributor_bu_id,
           p.release_date,
           COALESCE(p.release_date + INTERVAL 18 MONTH >= DATE '2025-08-20', false) AS is_current,
           o.percent_owned
    FROM owned o JOIN product p ON p.mp_id = o.mp_id LEFT JOIN hierarchy h ON h.bu_id = o.owner_bu_id
),
paths AS (
    SELECT DISTINCT mp_id,
           COALESCE(level_1_distributor, 'N/A') AS level_1_distributor,
           COALESCE(level_1_distributor_bu_id, 'N/A') AS level_1_distributor_bu_id,
           COALESCE(level_2_distributor, 'N/A') AS level_2_distributor,
           COALESCE(level_2_distributor_bu_id, 'N/A') AS level_2_distributor_bu_id,
           COALESCE(level_3_distributor, 'N/A') AS level_3_distributor,
           COALESCE(level_3_distributor_bu_id, 'N/A') AS level_3_distributor_bu_id
    FROM product_ownership WHERE country_code = 'US' AND owner_bu_id IS NOT NULL
),
votes AS (
    SELECT pa.mrelg_id, p.level_1_distributor, p.level_1_distributor_bu_id, p.level_2_distributor,
           p.level_2_distributor_bu_id, p.level_3_distributor, p.level_3_distributor_bu_id,
           COUNT(DISTINCT p.mp_id) AS votes
    FROM paths p JOIN product_albums pa USING (mp_id)
    GROUP BY ALL
),
vote_ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY mrelg_id ORDER BY votes DESC,
        level_1_distributor_bu_id, level_2_distributor_bu_id, level_3_distributor_bu_id,
        level_1_distributor, level_2_distributor, level_3_distributor) AS rn
    FROM votes
)
SELECT mrelg_id, level_1_distributor, level_1_distributor_bu_id, level_2_distributor, level_2_distributor_bu_id,
       level_3_distributor, level_3_distributor_bu_id, CAST(votes AS BIGINT) AS votes
FROM vote_ranked WHERE rn = 1
