orders AS (SELECT DISTINCT WorkOrderID, PlantID, ProductID FROM wo_clean),
known AS (
    SELECT o.*,
           EXISTS (SELECT 1 FROM plants p WHERE p.PlantID = o.PlantID) AS plant_known,
           EXISTS (SELECT 1 FROM products p WHERE p.ProductID = o.ProductID) AS product_known
    FROM orders o
)
SELECT * FROM known WHERE NOT plant_known OR NOT product_known
