batches AS (
    SELECT strftime(LastUpdated, '%Y-%m-%d') AS run_id,
           COUNT(*) FILTER (WHERE r10) AS c10, COUNT(*) FILTER (WHERE r11) AS c11, COUNT(*) FILTER (WHERE r12) AS c12
    FROM inv_flags WHERE LastUpdated IS NOT NULL GROUP BY 1
),
counts AS (
    SELECT run_id, 'QuantityOnHand_nonnegative' AS rule_name, CAST(c10 AS BIGINT) AS issue_count FROM batches
    UNION ALL SELECT run_id, 'ProductID_exists', CAST(c11 AS BIGINT) FROM batches
    UNION ALL SELECT run_id, 'PlantID_exists', CAST(c12 AS BIGINT) FROM batches
)
SELECT run_id, rule_name, issue_count,
       lag(issue_count) OVER (PARTITION BY rule_name ORDER BY run_id) AS prev_count,
       issue_count - lag(issue_count) OVER (PARTITION BY rule_name ORDER BY run_id) AS change
FROM counts
