-- Benefits for months with a job; the spell of employment is found by walking its months one by one.
WITH RECURSIVE months AS (
    SELECT DISTINCT id_persona, CAST(periodo_base[1:4] AS INT) * 12 + CAST(periodo_base[5:6] AS INT) - 1 AS month
    FROM wage_jobs WHERE regexp_full_match(periodo_base, '[0-9]{4}(0[1-9]|1[0-2])')),
spells AS (
    SELECT id_persona, month AS first, month FROM months m
    WHERE NOT EXISTS (SELECT 1 FROM months e WHERE e.id_persona = m.id_persona AND e.month = m.month - 1)
    UNION ALL
    SELECT id_persona, s.first, m.month FROM spells s JOIN months m USING (id_persona) WHERE m.month = s.month + 1),
ends AS (SELECT id_persona, first, max(month) AS last FROM spells GROUP BY ALL)
SELECT line_no, b.id_persona, registry, periodo_base, monto,
       printf('%04d%02d', first // 12, first % 12 + 1) AS employed_from,
       printf('%04d%02d', last // 12, last % 12 + 1) AS employed_to, last - first + 1 AS employed_months
FROM social_benefits b JOIN spells USING (id_persona) JOIN ends USING (id_persona, first)
WHERE regexp_full_match(periodo_base, '[0-9]{4}(0[1-9]|1[0-2])')
  AND month = CAST(periodo_base[1:4] AS INT) * 12 + CAST(periodo_base[5:6] AS INT) - 1
