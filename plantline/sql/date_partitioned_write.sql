SELECT * FROM gold_production
