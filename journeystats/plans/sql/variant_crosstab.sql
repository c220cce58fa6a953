-- Variant by label counts over the full grid of levels.
WITH e AS (SELECT * FROM ab_exposures QUALIFY row_number() OVER (PARTITION BY exposure_id) = 1),
k AS (SELECT * FROM e WHERE Views IS NOT NULL AND Conversions IS NOT NULL),
v AS (SELECT DISTINCT Views FROM k), c AS (SELECT DISTINCT Conversions FROM k)
SELECT v.Views, c.Conversions, CAST(count(k.exposure_id) AS BIGINT) AS n
FROM v CROSS JOIN c LEFT JOIN k ON k.Views = v.Views AND k.Conversions = c.Conversions
GROUP BY v.Views, c.Conversions
