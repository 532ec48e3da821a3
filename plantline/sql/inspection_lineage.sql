SELECT * FROM insp_lineage
