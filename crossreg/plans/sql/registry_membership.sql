-- One row per enrolled person with a presence flag per registry.
SELECT e.id_persona,
    EXISTS (SELECT 1 FROM person_data x WHERE x.id_persona = e.id_persona) AS in_person_data,
    EXISTS (SELECT 1 FROM social_benefits x WHERE x.id_persona = e.id_persona AND x.registry = 'PNC') AS pnc,
    EXISTS (SELECT 1 FROM pension_payments x WHERE x.id_persona = e.id_persona) AS jub_pen,
    EXISTS (SELECT 1 FROM wage_jobs x WHERE x.id_persona = e.id_persona) AS empleo_dep,
    EXISTS (SELECT 1 FROM social_benefits x WHERE x.id_persona = e.id_persona AND x.registry = 'ASIGNACIONES') AS asig_fam,
    EXISTS (SELECT 1 FROM death_records x WHERE x.id_persona = e.id_persona) AS fallecidos,
    EXISTS (SELECT 1 FROM company_roles x WHERE x.id_persona = e.id_persona) AS juridicas,
    EXISTS (SELECT 1 FROM social_benefits x WHERE x.id_persona = e.id_persona AND x.registry = 'RUBPS') AS rubps,
    EXISTS (SELECT 1 FROM vehicle_titles x WHERE x.id_persona = e.id_persona) AS vehicles,
    EXISTS (SELECT 1 FROM property_titles x WHERE x.id_persona = e.id_persona) AS properties
FROM (SELECT DISTINCT id_persona FROM enrollees WHERE id_persona IS NOT NULL) e
