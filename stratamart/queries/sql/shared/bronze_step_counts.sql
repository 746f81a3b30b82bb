-- Per load step: its files and lines, and the most bad lines in one file of this step and of the steps before it.
SELECT *,
       coalesce(max(worst) OVER (ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS worst_before
FROM (
    SELECT step_no, table_name, count(file_id) AS files, coalesce(sum(good), 0)::BIGINT AS good,
           coalesce(sum(bad), 0)::BIGINT AS bad, coalesce(max(bad), 0) AS worst
    FROM load_order
    LEFT JOIN (SELECT DISTINCT feed AS table_name, file_id FROM feed_file_lines) USING (table_name)
    LEFT JOIN (SELECT feed AS table_name, file_id, count(*) - count(reason) AS good, count(reason) AS bad
               FROM feed_faults GROUP BY ALL) USING (table_name, file_id)
    GROUP BY ALL)
