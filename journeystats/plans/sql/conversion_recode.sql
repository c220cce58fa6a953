-- Conversion labels recoded to 1/0.
WITH e AS (SELECT * FROM ab_exposures QUALIFY row_number() OVER (PARTITION BY exposure_id) = 1)
SELECT exposure_id, Views, CASE WHEN Conversions = 'oui' THEN 1 WHEN Conversions = 'non' THEN 0 END AS converted FROM e
