SELECT
    line_id,
    idCard,
    swift_number,
    strategy ->> 'product_type' AS product_type,
    strategy ->> 'strategy_version' AS strategy_version,
    strategy ->> 'final_decision' AS final_decision,
    strategy ->> 'strategy_id' AS strategy_id,
    strategy ->> 'product_name' AS product_name,
    strategy ->> 'platform' AS platform,
    strategy ->> 'scene' AS scene,
    strategy ->> '$.Rule.decision' AS strategy_rule_decision,
    strategy ->> '$.Rule.weight' AS strategy_rule_weight,
    rules ->> '$.result.final_decision' AS rule_decision,
    rules ->> '$.result.final_weight' AS rule_weight,
    rules ->> '$.hit_rules.ruleapplyloan.QJF076.weight' AS qjf076_weight,
    rules ->> '$.hit_rules.ruleapplyloan.QJF076.name_rule' AS qjf076_name_rule,
    rules ->> '$.hit_rules.ruleapplyloan.QJF077.weight' AS qjf077_weight,
    rules ->> '$.hit_rules.ruleapplyloan.QJF077.name_rule' AS qjf077_name_rule,
    flags ->> 'applyloanstr' AS flag_applyloanstr,
    flags ->> 'riskstrategy' AS flag_riskstrategy,
    flags ->> 'ruleapplyloan' AS flag_ruleapplyloan
FROM (
    SELECT
        *,
        try_cast(doc ->> 'RiskStrategy' AS JSON) AS strategy,
        try_cast(doc ->> 'Rule' AS JSON) AS rules,
        try_cast(doc ->> 'Flag' AS JSON) AS flags
    FROM br_checked
)
WHERE doc IS NOT NULL
