SELECT
    swift_number,
    line_id,
    reduce([doc::TEXT, 'RiskStrategy', 'strategy_id'], lambda v, k: try(v ->> k)) AS strategy_id,
    decision,
    count(*) OVER (PARTITION BY strategy_id, decision) AS stratum_calls,
    stratum_calls / least(stratum_calls, 20) AS weight
FROM br_calls
WHERE decision IN ('accept', 'review', 'reject')
QUALIFY row_number() OVER (PARTITION BY strategy_id, decision ORDER BY sha256('review-1:' || swift_number)) <= 20
