-- For every archive and expected table: the first regular member (in archive order) whose
-- path contains the table name, whether one was found, and its data lines (rows after line 1).
WITH expected(table_name) AS (VALUES ('DATOS'), ('EMBARCACIONES'), ('AERONAVES'), ('EMPLEO_DEPENDIENTE'), ('EMPLEO_INDEPENDIENTE'), ('FALLECIDOS'), ('INMUEBLES'), ('JUBILACIONES_PENSIONES'), ('PADRON_AUTOMOTORES'), ('PERSONAS_JURIDICAS'), ('PNC'), ('RUBPS'), ('ASIGNACIONES'), ('B00'), ('TCA_100'), ('TCA_200'), ('TCA_302'), ('TCA_5249'), ('TCA_5375'), ('TCA_5396'), ('TCA_5397'), ('TCA_5399'), ('TCA_5402'), ('TCA_5406'), ('TCA_5407'), ('TCA_5411'), ('TCA_5453'), ('TCA_5501'), ('TCA_5550'), ('TCA_5588'), ('TCA_5604'), ('TCA_5605'), ('TCA_5678')),
archives AS (SELECT DISTINCT archive FROM delivery_lines),
members AS (
    SELECT archive, member_no, min(member) AS member, bool_or(is_dir) AS is_dir,
           count(*) FILTER (WHERE line_no > 1) AS data_lines
    FROM delivery_lines GROUP BY archive, member_no),
routed AS (
    SELECT m.archive, e.table_name, m.member, m.data_lines,
           row_number() OVER (PARTITION BY m.archive, e.table_name ORDER BY m.member_no) AS rn
    FROM members m JOIN expected e ON strpos(m.member, e.table_name) > 0
    WHERE NOT m.is_dir)
SELECT a.archive, e.table_name, r.member, r.member IS NOT NULL AS found,
       CAST(coalesce(r.data_lines, 0) AS BIGINT) AS data_lines
FROM archives a CROSS JOIN expected e
LEFT JOIN routed r ON r.archive = a.archive AND r.table_name = e.table_name AND r.rn = 1
