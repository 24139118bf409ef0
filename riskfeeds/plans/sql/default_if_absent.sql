SELECT
    line_id,
    doc ->> 'idCard' AS idCard,
    ([''] || [(e ->> 'ave_repay_amount_level') FOR e IN items IF (e ->> 'slice_name') = 'm1'])[-1] AS m1_level,
    ([''] || [(e ->> 'ave_repay_amount_level') FOR e IN items IF (e ->> 'slice_name') = 'm3'])[-1] AS m3_level,
    ([''] || [(e ->> 'ave_repay_amount_level') FOR e IN items IF (e ->> 'slice_name') = 'm6'])[-1] AS m6_level,
    ([''] || [(e ->> 'ave_repay_amount_level') FOR e IN items IF (e ->> 'slice_name') = 'm12'])[-1] AS m12_level
FROM (SELECT *, doc -> '$.data.mb_infos[0].credit_info.refInfos[*]' AS items FROM tz_lines)
WHERE doc IS NOT NULL
