WITH fw AS (SELECT DISTINCT * FROM fm_weights),
el AS (SELECT field, unnest(v) AS x FROM fw WHERE v IS NOT NULL),
sp AS (SELECT 'sparse' AS kind, field AS name, sqrt(sum(x * x)) AS strength FROM el GROUP BY field),
de AS (SELECT 'dense' AS kind, field AS name, abs(w) AS strength FROM fw WHERE token IS NULL AND field <> '__bias__'),
pr AS (SELECT 'pair' AS kind, a.name || '|' || b.name AS name, a.strength * b.strength AS strength
       FROM sp a JOIN sp b ON a.name < b.name ORDER BY strength DESC, name LIMIT 10),
al AS (SELECT * FROM sp UNION ALL SELECT * FROM de UNION ALL SELECT * FROM pr)
SELECT kind, name, strength, CAST(row_number() OVER (PARTITION BY kind ORDER BY strength DESC, name) AS INTEGER) AS rank FROM al
