-- Exposures, conversions and rate per variant over the whole log.
WITH e AS (SELECT * FROM ab_exposures QUALIFY row_number() OVER (PARTITION BY exposure_id) = 1)
SELECT Views, CAST(count(*) AS BIGINT) AS exposures,
       CAST(sum(CASE WHEN Conversions = 'oui' THEN 1 ELSE 0 END) AS BIGINT) AS conversions,
       sum(CASE WHEN Conversions = 'oui' THEN 1 ELSE 0 END) / count(*) AS rate
FROM e WHERE Views IN ('original', 'page_a', 'page_b') AND Conversions IN ('oui', 'non') GROUP BY Views
