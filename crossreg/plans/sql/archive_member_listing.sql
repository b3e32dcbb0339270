-- One row per archive member with its kind and number of lines.
SELECT archive, min(received_at) AS received_at, member_no, min(member) AS member,
       bool_or(is_dir) AS is_dir, count(line_no) AS lines
FROM delivery_lines
GROUP BY archive, member_no
