-- Old screening: one candidate per person_data row; asset, company and death flags test
-- the raw registers; only the first job and first pension (smallest line_no) are tested.
WITH first_job AS (
    SELECT id_persona, base, monto FROM (
        SELECT *, row_number() OVER (PARTITION BY id_persona ORDER BY line_no) AS rn
        FROM wage_jobs) w WHERE rn = 1),
first_pension AS (
    SELECT id_persona, monto FROM (
        SELECT *, row_number() OVER (PARTITION BY id_persona ORDER BY line_no) AS rn
        FROM pension_payments) q WHERE rn = 1),
candidates AS (
    SELECT p.line_no, p.id_persona, p.cuit, p.ndoc, p.deno, p.sexo, p.fnac, p.grado_confiab,
        CASE WHEN EXISTS (SELECT 1 FROM property_titles x WHERE x.id_persona = p.id_persona)
             THEN 'Si' ELSE 'No' END AS inmuebles,
        CASE WHEN EXISTS (SELECT 1 FROM vehicle_titles x WHERE x.id_persona = p.id_persona)
             THEN 'Si' ELSE 'No' END AS muebles,
        CASE WHEN fj.base = 105 THEN 'Si' ELSE 'No' END AS servicio_domestico,
        CASE WHEN fj.monto > 70981 AND NOT isnan(fj.monto) THEN 'Si' ELSE 'No' END AS dependiente,
        CASE WHEN EXISTS (SELECT 1 FROM company_roles x WHERE x.id_persona = p.id_persona)
             THEN 'Si' ELSE 'No' END AS juridicas,
        CASE WHEN fq.monto > 70981 AND NOT isnan(fq.monto) THEN 'Si' ELSE 'No' END AS jub_pen,
        CASE WHEN EXISTS (SELECT 1 FROM death_records x WHERE x.id_persona = p.id_persona)
             THEN 'Si' ELSE 'No' END AS fallecido
    FROM person_data p
    LEFT JOIN first_job fj ON fj.id_persona = p.id_persona
    LEFT JOIN first_pension fq ON fq.id_persona = p.id_persona)
SELECT * FROM candidates
WHERE 'Si' IN (inmuebles, muebles, servicio_domestico, dependiente, juridicas, jub_pen, fallecido)
