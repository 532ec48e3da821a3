batches AS (SELECT DISTINCT strftime(LastUpdated, '%Y-%m-%d') AS run_id FROM inventory WHERE LastUpdated IS NOT NULL),
per_day AS (
    SELECT strftime(date, '%Y-%m-%d') AS run_id, COUNT(*) AS n FROM gold_inventory WHERE date IS NOT NULL GROUP BY 1
),
vals AS (
    SELECT b.run_id, 'gold_inventory_rows' AS metric, CAST(coalesce(p.n, 0) AS BIGINT) AS value
    FROM batches b LEFT JOIN per_day p ON b.run_id = p.run_id
),
stats AS (
    SELECT *, COUNT(value) OVER w AS n, AVG(value) OVER w AS m, STDDEV_SAMP(value) OVER w AS sd
    FROM vals
    WINDOW w AS (PARTITION BY metric ORDER BY run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT run_id, metric, value,
       CASE WHEN n >= 2 THEN m END AS mean_prev,
       CASE WHEN n >= 2 THEN sd END AS sd_prev,
       CASE WHEN n < 2 THEN false WHEN sd = 0 THEN value <> m ELSE abs(value - m) > 3 * sd END AS flagged
FROM stats
