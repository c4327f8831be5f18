-- One row per snapshot key (rows sharing a key are copies).
SELECT DISTINCT * FROM saas_snapshots
