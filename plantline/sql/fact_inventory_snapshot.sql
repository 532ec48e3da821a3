SELECT date, PlantID, ProductID, qty_on_hand FROM gold_inventory
