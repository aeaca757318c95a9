-- Per experiment: converted and abandoned sessions per arm and conversion rates; copies of an
-- assignment count once; unknown conversions and other arms are left out.
WITH counted AS (
  SELECT DISTINCT assignment_id, experiment, arm, converted FROM ab_assignments
  WHERE converted IS NOT NULL AND arm IN ('control', 'treatment')
),
c AS (
  SELECT experiment,
         count(*) FILTER (WHERE arm = 'control' AND converted) AS a,
         count(*) FILTER (WHERE arm = 'control' AND NOT converted) AS b,
         count(*) FILTER (WHERE arm = 'treatment' AND converted) AS c,
         count(*) FILTER (WHERE arm = 'treatment' AND NOT converted) AS d
  FROM counted GROUP BY experiment
)
SELECT experiment,
       CAST(a AS BIGINT) AS control_converted, CAST(b AS BIGINT) AS control_abandoned,
       CAST(c AS BIGINT) AS treatment_converted, CAST(d AS BIGINT) AS treatment_abandoned,
       CASE WHEN a + b > 0 THEN a / (a + b) END AS control_rate,
       CASE WHEN c + d > 0 THEN c / (c + d) END AS treatment_rate
FROM c
