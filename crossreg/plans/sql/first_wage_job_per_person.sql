-- First employment row of each person in file order.
SELECT id_persona, sector, tipo_empleo_publico, base, situacion_laboral, periodo_base, monto,
       cuit_empleador, deno_empleador, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY id_persona ORDER BY line_no) AS rn
      FROM wage_jobs WHERE id_persona IS NOT NULL) w
WHERE rn = 1
