SELECT
    grouping(product_type, scene, platform)::INTEGER AS rolled_up,
    product_type, scene, platform,
    count(*) AS calls,
    count(*) FILTER (decision = 'accept') AS accepted,
    count(*) FILTER (decision = 'review') AS reviewed,
    count(*) FILTER (decision = 'reject') AS rejected,
    rejected / nullif(accepted + reviewed + rejected, 0) AS reject_rate
FROM (
    SELECT
        decision,
        reduce([doc::TEXT, 'RiskStrategy', 'product_type'], lambda v, k: try(v ->> k)) AS product_type,
        reduce([doc::TEXT, 'RiskStrategy', 'scene'], lambda v, k: try(v ->> k)) AS scene,
        reduce([doc::TEXT, 'RiskStrategy', 'platform'], lambda v, k: try(v ->> k)) AS platform
    FROM br_calls
)
GROUP BY CUBE (product_type, scene, platform)
HAVING count(*) > 0
