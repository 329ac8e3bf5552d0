WITH names AS (
    SELECT host_id, host_name, load_date, min(arrival) + (SELECT coalesce(max(host_sk), 0) FROM dim_host) AS host_sk
    FROM arriving_rows GROUP BY host_id, host_name, load_date
    UNION ALL
    SELECT host_id, nullif(nullif(regexp_replace(host_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'nan'),
           NULL, host_sk
    FROM current_hosts
), changes AS (
    SELECT * FROM names
    WINDOW history AS (PARTITION BY host_id ORDER BY host_sk)
    QUALIFY load_date IS NOT NULL
        AND (lag(host_sk) OVER history IS NULL OR lag(host_name) OVER history IS DISTINCT FROM host_name)
), added AS (
    SELECT host_id, host_sk, host_name, load_date + INTERVAL 12 HOUR AS effective_from,
           lead(load_date) OVER (PARTITION BY host_id ORDER BY host_sk) + INTERVAL 12 HOUR AS effective_to
    FROM changes
), closed AS (
    SELECT c.host_sk, min(a.effective_from) AS closed_at
    FROM current_hosts c JOIN added a USING (host_id) GROUP BY c.host_sk
), versions AS (
    SELECT d.* REPLACE (coalesce(closed_at, effective_to) AS effective_to,
                        is_current AND closed_at IS NULL AS is_current)
    FROM dim_host d LEFT JOIN closed c ON c.host_sk = d.host_sk
    UNION ALL BY NAME
    SELECT *, effective_to IS NULL AS is_current FROM added
)
SELECT host_id, (row_number() OVER (PARTITION BY host_id ORDER BY host_sk))::INT AS version_no,
       host_sk, host_name, effective_from, effective_to, is_current
FROM versions
