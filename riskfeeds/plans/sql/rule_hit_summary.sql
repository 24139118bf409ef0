WITH calls AS (
    SELECT
        line_id,
        decision,
        reduce([doc::TEXT, 'RiskStrategy', 'strategy_id'], lambda v, k: try(v ->> k)) AS strategy_id,
        try_cast(doc ->> 'Rule' AS JSON) -> '$.hit_rules.ruleapplyloan' AS rules,
        count(*) OVER (PARTITION BY strategy_id) AS strategy_calls
    FROM br_calls
),
fired AS (
    SELECT *, rules -> rule_code AS hit, count(*) OVER (PARTITION BY line_id) AS together
    FROM (SELECT *, unnest(json_keys(rules)) AS rule_code FROM calls)
    WHERE json_type(hit) = 'OBJECT'
)
SELECT
    strategy_id,
    rule_code,
    count(*) AS hits,
    count(*) FILTER (together = 1) AS sole_hits,
    count(*) FILTER (decision = 'reject') AS rejected,
    count(*) / max(strategy_calls) AS hit_rate,
    avg(try_cast(regexp_extract(hit ->> 'weight', '^[0-9]{1,9}$') AS INTEGER)) AS mean_weight
FROM fired
GROUP BY ALL
