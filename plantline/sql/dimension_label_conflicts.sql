pairs AS (
    SELECT DISTINCT 'plants' AS table_name, PlantID AS id, substring(PlantName, 1, 100) AS a, substring(Location, 1, 100) AS b FROM plants
    UNION ALL
    SELECT DISTINCT 'products', ProductID, substring(ProductName, 1, 100), substring(Category, 1, 100) FROM products
)
SELECT table_name, id, COUNT(*) AS label_versions FROM pairs GROUP BY table_name, id HAVING COUNT(*) >= 2
