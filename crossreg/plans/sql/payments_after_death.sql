-- Payments for months after the latest month in which a death record says their person died.
WITH died AS (
    SELECT id_persona, max(CASE
        WHEN regexp_full_match(ffall, '[0-9]{4}') THEN CAST(ffall AS INT) * 12 + 11
        WHEN regexp_full_match(ffall, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN year(TRY_CAST(ffall AS DATE)) * 12 + month(TRY_CAST(ffall AS DATE)) - 1 END) AS month
    FROM death_records GROUP BY id_persona),
payments AS (
    SELECT 'wage_jobs' AS source, line_no, id_persona, periodo_base, monto FROM wage_jobs
    UNION ALL SELECT 'pension_payments', line_no, id_persona, periodo_base, monto FROM pension_payments
    UNION ALL SELECT 'social_benefits', line_no, id_persona, periodo_base, monto FROM social_benefits),
dated AS (
    SELECT *, CAST(periodo_base[1:4] AS INT) * 12 + CAST(periodo_base[5:6] AS INT) - 1 AS paid
    FROM payments WHERE regexp_full_match(periodo_base, '[0-9]{4}(0[1-9]|1[0-2])'))
SELECT source, line_no, p.id_persona, periodo_base, monto,
       printf('%04d%02d', month // 12, month % 12 + 1) AS death_month, paid - month AS months_after
FROM dated p JOIN died USING (id_persona)
WHERE paid > month
