SELECT * FROM dim_plant
