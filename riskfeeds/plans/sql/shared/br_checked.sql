SELECT
    *,
    doc ->> 'idCard' AS idCard,
    doc ->> 'swift_number' AS swift_number,
    doc ->> 'ApplyLoanStr' AS tree,
    lower(reduce([doc::TEXT, 'RiskStrategy', 'final_decision'], lambda v, k: try(v ->> k))) AS decision,
    coalesce(reduce([tree, 'm3', 'id', 'nbank', 'tot_mons'], lambda v, k: try(v ->> k)), '') AS tot_mons_str,
    coalesce(reduce([tree, 'm6', 'cell', 'nbank', 'oth_orgnum'], lambda v, k: try(v ->> k)), '') AS oth_orgnum_str,
    coalesce(reduce([tree, 'm12', 'id', 'nbank', 'nsloan_orgnum'], lambda v, k: try(v ->> k)), '')
        AS m12_nsloan_orgnum_str,
    coalesce(reduce([tree, 'm12', 'cell', 'nbank', 'night_allnum'], lambda v, k: try(v ->> k)), '')
        AS m12_night_allnum_str,
    [
        tree,
        reduce([tree, 'm3'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm3', 'id'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm3', 'id', 'nbank'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm6'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm6', 'cell'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm6', 'cell', 'nbank'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm12'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm12', 'id'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm12', 'id', 'nbank'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm12', 'cell'], lambda v, k: try(v ->> k)),
        reduce([tree, 'm12', 'cell', 'nbank'], lambda v, k: try(v ->> k))
    ] AS levels,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN idCard IS NULL THEN 'no_id'
        WHEN len([l FOR l IN levels IF l IS NOT NULL AND try(json_type(l)) IS DISTINCT FROM 'OBJECT']) > 0
            THEN 'bad_level'
    END AS reason
FROM br_lines
