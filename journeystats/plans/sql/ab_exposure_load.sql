-- Usable distinct exposures.
WITH e AS (SELECT * FROM ab_exposures QUALIFY row_number() OVER (PARTITION BY exposure_id) = 1)
SELECT exposure_id, fullvisitorid, exposed_at, Views, CASE WHEN Conversions = 'oui' THEN 1 ELSE 0 END AS converted
FROM e WHERE Views IN ('original', 'page_a', 'page_b') AND Conversions IN ('oui', 'non')
