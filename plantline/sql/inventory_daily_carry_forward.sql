daily AS (
    SELECT PlantID, ProductID, LastUpdated AS date, SUM(QuantityOnHand) AS qty
    FROM inv_clean WHERE LastUpdated IS NOT NULL GROUP BY ALL
),
firsts AS (SELECT PlantID, ProductID, MIN(date) AS first_date FROM daily GROUP BY ALL),
calendar AS (
    SELECT f.PlantID, f.ProductID, CAST(g.d AS DATE) AS date
    FROM firsts f, generate_series(f.first_date, DATE '2026-11-29', INTERVAL 1 DAY) AS g(d)
    WHERE f.first_date <= DATE '2026-11-29'
)
SELECT c.PlantID, c.ProductID, c.date,
       CAST((SELECT d.qty FROM daily d WHERE d.PlantID = c.PlantID AND d.ProductID = c.ProductID AND d.date <= c.date
             ORDER BY d.date DESC LIMIT 1) AS BIGINT) AS qty_on_hand,
       EXISTS (SELECT 1 FROM daily d WHERE d.PlantID = c.PlantID AND d.ProductID = c.ProductID AND d.date = c.date) AS counted
FROM calendar c
