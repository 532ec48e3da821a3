typed AS (
    SELECT PlantID,
           CASE WHEN DefectType IS NULL OR trim(DefectType, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160)) = '' THEN 'unknown'
                ELSE lower(trim(DefectType, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) || chr(160))) END AS defect_type,
           DefectCount
    FROM insp_lineage WHERE PlantID IS NOT NULL
),
per_type AS (
    SELECT PlantID, defect_type, CAST(SUM(DefectCount) AS BIGINT) AS total_defects
    FROM typed GROUP BY ALL
),
ranked AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY PlantID ORDER BY total_defects DESC, defect_type ASC) AS INTEGER) AS rank,
           SUM(total_defects) OVER (PARTITION BY PlantID) AS plant_total,
           SUM(total_defects) OVER (PARTITION BY PlantID ORDER BY total_defects DESC, defect_type ASC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM per_type
)
SELECT PlantID, defect_type, total_defects, rank,
       CASE WHEN plant_total = 0 THEN NULL ELSE CAST(total_defects AS DOUBLE) / CAST(plant_total AS DOUBLE) END AS share,
       CASE WHEN plant_total = 0 THEN NULL ELSE CAST(running AS DOUBLE) / CAST(plant_total AS DOUBLE) END AS cum_share
FROM ranked
