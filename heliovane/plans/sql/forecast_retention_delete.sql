-- Per province, how many old long-lead forecasts go and what remains.
SELECT
    province,
    count(*) FILTER (expired) AS n_deleted,
    count(*) FILTER (NOT expired) AS n_remaining,
    min(version) FILTER (NOT expired) AS oldest_version,
    max(version) FILTER (NOT expired) AS newest_version
FROM (SELECT *, coalesce(version < TIMESTAMP '2025-05-12' AND version_diff >= 2, false) AS expired FROM power_forecasts)
GROUP BY province
