SELECT upper(regexp_replace(license, '[^A-Za-z0-9]', '', 'g')) AS license_key, count(*) AS listings,
       count(DISTINCT host_id) AS hosts, min(listing_id) AS first_listing_id,
       count(DISTINCT host_id) > 1 AS across_hosts
FROM latest_snapshots
WHERE regexp_matches(license, '[0-9]')
GROUP BY license_key
HAVING count(*) >= 2
