d AS (
    SELECT InspectionDate AS date, PlantID, ProductID, SUM(DefectCount) AS total_defects
    FROM insp_lineage GROUP BY ALL
),
p AS (
    SELECT RunDate AS date, PlantID, ProductID, SUM(ActualQuantity) AS total_actual_qty
    FROM run_lineage GROUP BY ALL
)
SELECT d.date, d.PlantID, d.ProductID, CAST(d.total_defects AS BIGINT) AS total_defects,
       CAST(p.total_actual_qty AS BIGINT) AS total_actual_qty,
       CASE WHEN p.total_actual_qty IS NULL OR p.total_actual_qty = 0 THEN NULL
            ELSE CAST(d.total_defects AS DOUBLE) / CAST(p.total_actual_qty AS DOUBLE) END AS defect_rate
FROM d LEFT JOIN p
  ON d.date IS NOT DISTINCT FROM p.date AND d.PlantID IS NOT DISTINCT FROM p.PlantID
 AND d.ProductID IS NOT DISTINCT FROM p.ProductID
