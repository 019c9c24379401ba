-- "summary" with one row per date and its hours as lists.
SELECT date_et, list(count::BIGINT ORDER BY hour) AS counts,
    list(impact_factor ORDER BY hour) AS impacts
FROM summary
GROUP BY date_et
