p AS (
    SELECT RunDate AS date, PlantID, SUM(ActualQuantity) AS a, SUM(ScrapQuantity) AS s
    FROM run_lineage WHERE RunDate IS NOT NULL AND PlantID IS NOT NULL GROUP BY ALL
),
q AS (
    SELECT InspectionDate AS date, PlantID, SUM(DefectCount) AS d
    FROM insp_lineage WHERE InspectionDate IS NOT NULL AND PlantID IS NOT NULL GROUP BY ALL
),
v AS (
    SELECT LastUpdated AS date, PlantID, SUM(QuantityOnHand) AS h
    FROM inv_clean WHERE LastUpdated IS NOT NULL AND PlantID IS NOT NULL GROUP BY ALL
),
k AS (SELECT date, PlantID FROM p UNION SELECT date, PlantID FROM q UNION SELECT date, PlantID FROM v)
SELECT k.date, k.PlantID,
       CAST(p.a AS BIGINT) AS total_actual_qty, CAST(p.s AS BIGINT) AS total_scrap_qty,
       CAST(q.d AS BIGINT) AS total_defects, CAST(v.h AS BIGINT) AS qty_on_hand
FROM k
LEFT JOIN p ON p.date = k.date AND p.PlantID = k.PlantID
LEFT JOIN q ON q.date = k.date AND q.PlantID = k.PlantID
LEFT JOIN v ON v.date = k.date AND v.PlantID = k.PlantID
