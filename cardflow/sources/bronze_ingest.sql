-- The raw layer: every landed row with its file lineage.
SELECT * FROM bronze
