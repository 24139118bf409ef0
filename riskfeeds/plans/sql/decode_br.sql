SELECT
    line_id,
    doc ->> 'realName' AS realName,
    doc ->> 'code' AS code,
    doc ->> 'swift_number' AS swift_number,
    doc ->> 'idCard' AS idCard,
    doc ->> 'mobile' AS mobile,
    doc ->> 'RiskStrategy' AS RiskStrategy,
    doc ->> 'ApplyLoanStr' AS ApplyLoanStr,
    doc ->> 'Rule' AS Rule,
    doc ->> 'Flag' AS Flag
FROM br_lines
WHERE doc IS NOT NULL
