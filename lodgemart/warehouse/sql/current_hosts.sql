-- Each host's current version.
SELECT * FROM dim_host WHERE is_current QUALIFY host_sk = max(host_sk) OVER (PARTITION BY host_id)
