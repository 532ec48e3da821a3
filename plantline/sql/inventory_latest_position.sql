dated AS (SELECT * FROM inv_clean WHERE LastUpdated IS NOT NULL),
latest AS (SELECT PlantID, ProductID, MAX(LastUpdated) AS latest_date FROM dated GROUP BY ALL)
SELECT l.PlantID, l.ProductID, l.latest_date, CAST(SUM(d.QuantityOnHand) AS BIGINT) AS qty_on_hand
FROM latest l JOIN dated d
  ON d.PlantID = l.PlantID AND d.ProductID = l.ProductID AND d.LastUpdated = l.latest_date
GROUP BY ALL
