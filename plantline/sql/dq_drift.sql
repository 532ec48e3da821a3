batches AS (
    SELECT strftime(LastUpdated, '%Y-%m-%d') AS run_id,
           COUNT(*) FILTER (WHERE r10) AS c10, COUNT(*) FILTER (WHERE r11) AS c11, COUNT(*) FILTER (WHERE r12) AS c12
    FROM inv_flags WHERE LastUpdated IS NOT NULL GROUP BY 1
),
counts AS (
    SELECT run_id, 'QuantityOnHand_nonnegative' AS rule_name, CAST(c10 AS BIGINT) AS issue_count FROM batches
    UNION ALL SELECT run_id, 'ProductID_exists', CAST(c11 AS BIGINT) FROM batches
    UNION ALL SELECT run_id, 'PlantID_exists', CAST(c12 AS BIGINT) FROM batches
),
stats AS (
    SELECT *,
           COUNT(issue_count) OVER w AS n,
           AVG(issue_count) OVER w AS m,
           STDDEV_SAMP(issue_count) OVER w AS sd
    FROM counts
    WINDOW w AS (PARTITION BY rule_name ORDER BY run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT run_id, rule_name, issue_count,
       CASE WHEN n >= 2 THEN m END AS mean_prev,
       CASE WHEN n >= 2 THEN sd END AS sd_prev,
       CASE WHEN n < 2 THEN false
            WHEN sd = 0 THEN issue_count <> m
            ELSE abs(issue_count - m) > 3 * sd END AS flagged
FROM stats
