daily AS (
    SELECT PlantID, RunDate AS date, SUM(ActualQuantity) AS a, SUM(ScrapQuantity) AS s
    FROM run_lineage WHERE PlantID IS NOT NULL AND RunDate IS NOT NULL
    GROUP BY ALL
)
SELECT d.PlantID, d.date,
       CAST(SUM(w.a) AS BIGINT) AS actual_7d,
       CAST(SUM(w.s) AS BIGINT) AS scrap_7d,
       CAST(COUNT(*) AS INTEGER) AS days_with_output_7d
FROM daily d JOIN daily w
  ON w.PlantID = d.PlantID AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY d.PlantID, d.date
