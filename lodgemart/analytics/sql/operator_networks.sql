WITH RECURSIVE holdings AS (
    SELECT DISTINCT host_id, listing_id,
           CASE WHEN regexp_matches(license, '[0-9]')
                THEN upper(regexp_replace(license, '[^A-Za-z0-9]', '', 'g')) END AS number
    FROM resolved_snapshots WHERE host_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.host_id, b.host_id AS other_id FROM holdings a JOIN holdings b USING (number)
), reached AS (
    SELECT host_id, host_id AS origin FROM holdings
    UNION
    SELECT l.other_id, r.origin FROM reached r JOIN links l USING (host_id) WHERE r.origin < l.other_id
), members AS (
    SELECT host_id, min(origin) AS operator_id FROM reached GROUP BY host_id
), operators AS (
    SELECT operator_id, count(DISTINCT host_id) AS operator_hosts, count(DISTINCT listing_id) AS operator_listings
    FROM members JOIN holdings USING (host_id) GROUP BY operator_id
)
SELECT host_id, operator_id, operator_hosts, operator_listings FROM members JOIN operators USING (operator_id)
