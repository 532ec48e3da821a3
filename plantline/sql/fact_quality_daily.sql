SELECT date, PlantID, ProductID, substring(DefectType, 1, 100) AS DefectType, total_defects FROM gold_quality
