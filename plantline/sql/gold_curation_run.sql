summary AS (
    SELECT (SELECT COUNT(*) FROM gold_production) AS gold_production_rows,
           (SELECT COUNT(*) FROM gold_quality) AS gold_quality_rows,
           (SELECT COUNT(*) FROM gold_inventory) AS gold_inventory_rows
)
SELECT 'run-0001' AS run_id, gold_production_rows, gold_quality_rows, gold_inventory_rows, TIMESTAMP '2026-12-01 00:00:00' AS logged_at FROM summary
