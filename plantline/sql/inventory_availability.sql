dated AS (SELECT * FROM inv_clean WHERE LastUpdated IS NOT NULL),
latest AS (SELECT PlantID, ProductID, MAX(LastUpdated) AS latest_date FROM dated GROUP BY ALL),
pos AS (
    SELECT l.PlantID, l.ProductID, SUM(d.QuantityOnHand) AS qty_on_hand
    FROM latest l JOIN dated d
      ON d.PlantID = l.PlantID AND d.ProductID = l.ProductID AND d.LastUpdated = l.latest_date
    GROUP BY ALL
)
SELECT PlantID, COUNT(*) AS products_tracked, COUNT(*) FILTER (WHERE qty_on_hand > 0) AS products_in_stock,
       CAST(COUNT(*) FILTER (WHERE qty_on_hand > 0) AS DOUBLE) / COUNT(*) AS in_stock_share
FROM pos GROUP BY PlantID
