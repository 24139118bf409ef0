WITH periods AS (
    SELECT line_id, idCard, tree, unnest(['d7', 'd15', 'm1', 'm3', 'm6', 'm12', 'fst', 'lst']) AS period
    FROM br_checked
),
matches AS (
    SELECT * REPLACE (try(tree ->> period) AS tree), unnest(['id', 'cell']) AS matched_by FROM periods
),
lenders AS (
    SELECT * REPLACE (try(tree ->> matched_by) AS tree), unnest(try(json_keys(tree ->> matched_by))) AS lender
    FROM matches
),
metrics AS (
    SELECT * REPLACE (tree ->> lender AS tree), unnest(try(json_keys(tree ->> lender))) AS metric FROM lenders
)
SELECT line_id, idCard, period, matched_by, lender, metric, tree ->> metric AS value
FROM metrics
