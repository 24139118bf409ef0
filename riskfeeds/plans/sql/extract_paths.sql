SELECT
    line_id,
    reduce([doc::TEXT, 'channel'], lambda v, k: try(v ->> k)) AS channel,
    reduce([doc::TEXT, 'ApplyLoanStr', 'd7', 'id', 'nbank', 'allnum'], lambda v, k: try(v ->> k)) AS d7_applications,
    reduce([doc::TEXT, 'ApplyLoanStr', 'd15', 'cell', 'nbank', 'orgnum'], lambda v, k: try(v ->> k)) AS d15_lenders,
    reduce([doc::TEXT, 'ApplyLoanStr', 'm12', 'cell', 'bank', 'tra_orgnum'], lambda v, k: try(v ->> k)) AS m12_banks,
    reduce([doc::TEXT, 'ApplyLoanStr', 'lst', 'cell', 'nbank', 'inteday'], lambda v, k: try(v ->> k))
        AS days_since_last,
    reduce([doc::TEXT, 'RiskStrategy', 'Rule', 'decision'], lambda v, k: try(v ->> k)) AS rule_decision,
    reduce([doc::TEXT, 'Rule', 'hit_rules', 'ruleapplyloan', 'QJF077', 'weight'], lambda v, k: try(v ->> k))
        AS qjf077_weight,
    len([l FOR l IN levels IF l IS NOT NULL AND try(json_type(l)) IS DISTINCT FROM 'OBJECT']) > 0 AS broken
FROM (
    SELECT
        *,
        [
            reduce([doc::TEXT, 'ApplyLoanStr'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'd7'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'd7', 'id'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'd7', 'id', 'nbank'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'd15'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'd15', 'cell'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'd15', 'cell', 'nbank'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'm12'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'm12', 'cell'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'm12', 'cell', 'bank'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'lst'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'lst', 'cell'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'ApplyLoanStr', 'lst', 'cell', 'nbank'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'RiskStrategy'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'RiskStrategy', 'Rule'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'Rule'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'Rule', 'hit_rules'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'Rule', 'hit_rules', 'ruleapplyloan'], lambda v, k: try(v ->> k)),
            reduce([doc::TEXT, 'Rule', 'hit_rules', 'ruleapplyloan', 'QJF077'], lambda v, k: try(v ->> k))
        ] AS levels
    FROM br_lines
    WHERE doc IS NOT NULL
)
