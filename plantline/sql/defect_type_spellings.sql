written AS (
    SELECT DefectType AS defect_type, COUNT(*) AS inspections,
           lower(regexp_replace(regexp_replace(strip_accents(DefectType), '\p{Cf}', '', 'g'), '^[\s\p{Z}\x{85}\x0B]+|[\s\p{Z}\x{85}\x0B]+$', '', 'g')) AS plain
    FROM qualityinspections WHERE DefectType IS NOT NULL GROUP BY DefectType
)
SELECT defect_type, inspections,
       first_value(defect_type) OVER (PARTITION BY plain ORDER BY inspections DESC, defect_type) AS usual_spelling
FROM written
