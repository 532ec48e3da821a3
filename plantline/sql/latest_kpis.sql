SELECT * FROM kpi
ORDER BY date DESC NULLS LAST, PlantID ASC NULLS FIRST, ProductID ASC NULLS FIRST,
         PlantName ASC NULLS FIRST, ProductName ASC NULLS FIRST, Category ASC NULLS FIRST,
         total_actual_qty ASC NULLS FIRST, total_scrap_qty ASC NULLS FIRST
LIMIT 10
