SELECT date, PlantID, ProductID, total_actual_qty, total_scrap_qty FROM gold_production
