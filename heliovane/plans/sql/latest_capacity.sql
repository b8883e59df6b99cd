-- The newest positive capacity per province and technology, or 0.
SELECT province, technology, coalesce(capacity, 0) AS capacity, year, month
FROM (SELECT DISTINCT province, technology FROM monthly_capacity)
LEFT JOIN (
    SELECT * FROM monthly_capacity
    WHERE capacity > 0 AND isfinite(capacity)
    QUALIFY row_number() OVER (PARTITION BY province, technology ORDER BY year DESC, month DESC) = 1
) USING (province, technology)
