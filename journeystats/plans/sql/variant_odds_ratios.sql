-- Odds ratios with 95% Wald bounds.
WITH e AS (SELECT * FROM ab_exposures QUALIFY row_number() OVER (PARTITION BY exposure_id) = 1),
cells AS (
  SELECT Views, CAST(sum(CASE WHEN Conversions = 'oui' THEN 1 ELSE 0 END) AS DOUBLE) AS a,
         CAST(sum(CASE WHEN Conversions = 'non' THEN 1 ELSE 0 END) AS DOUBLE) AS b
  FROM e WHERE Views IN ('original', 'page_a', 'page_b') AND Conversions IN ('oui', 'non') GROUP BY Views
),
base AS (SELECT a AS a0, b AS b0 FROM cells WHERE Views = 'original'),
terms AS (
  SELECT CASE WHEN Views = 'original' THEN 'intercept' ELSE Views END AS term,
         CASE WHEN Views = 'original' THEN CASE WHEN a0 > 0 AND b0 > 0 THEN ln(a0 / b0) END
              WHEN a0 > 0 AND b0 > 0 AND a > 0 AND b > 0 THEN ln(a / b) - ln(a0 / b0) END AS estimate,
         CASE WHEN Views = 'original' THEN CASE WHEN a0 > 0 AND b0 > 0 THEN sqrt(1 / a0 + 1 / b0) END
              WHEN a0 > 0 AND b0 > 0 AND a > 0 AND b > 0 THEN sqrt(1 / a0 + 1 / b0 + 1 / a + 1 / b) END AS std_error
  FROM cells, base
)
SELECT term, exp(estimate) AS odds_ratio, exp(estimate - 1.959964 * std_error) AS ci_lower,
       exp(estimate + 1.959964 * std_error) AS ci_upper FROM terms
