-- One row per local start date, 24 hours wide. The measure is 'counts' or 'impact_factor'.
SELECT
    :measure AS measure,
    date(start_date_et) AS date_et,
    sum(if(:measure = 'counts', if(h0 != 0, 1d, 0d), coalesce(h0, 0d))) AS h0,
    sum(if(:measure = 'counts', if(h1 != 0, 1d, 0d), coalesce(h1, 0d))) AS h1,
    sum(if(:measure = 'counts', if(h2 != 0, 1d, 0d), coalesce(h2, 0d))) AS h2,
    sum(if(:measure = 'counts', if(h3 != 0, 1d, 0d), coalesce(h3, 0d))) AS h3,
    sum(if(:measure = 'counts', if(h4 != 0, 1d, 0d), coalesce(h4, 0d))) AS h4,
    sum(if(:measure = 'counts', if(h5 != 0, 1d, 0d), coalesce(h5, 0d))) AS h5,
    sum(if(:measure = 'counts', if(h6 != 0, 1d, 0d), coalesce(h6, 0d))) AS h6,
    sum(if(:measure = 'counts', if(h7 != 0, 1d, 0d), coalesce(h7, 0d))) AS h7,
    sum(if(:measure = 'counts', if(h8 != 0, 1d, 0d), coalesce(h8, 0d))) AS h8,
    sum(if(:measure = 'counts', if(h9 != 0, 1d, 0d), coalesce(h9, 0d))) AS h9,
    sum(if(:measure = 'counts', if(h10 != 0, 1d, 0d), coalesce(h10, 0d))) AS h10,
    sum(if(:measure = 'counts', if(h11 != 0, 1d, 0d), coalesce(h11, 0d))) AS h11,
    sum(if(:measure = 'counts', if(h12 != 0, 1d, 0d), coalesce(h12, 0d))) AS h12,
    sum(if(:measure = 'counts', if(h13 != 0, 1d, 0d), coalesce(h13, 0d))) AS h13,
    sum(if(:measure = 'counts', if(h14 != 0, 1d, 0d), coalesce(h14, 0d))) AS h14,
    sum(if(:measure = 'counts', if(h15 != 0, 1d, 0d), coalesce(h15, 0d))) AS h15,
    sum(if(:measure = 'counts', if(h16 != 0, 1d, 0d), coalesce(h16, 0d))) AS h16,
    sum(if(:measure = 'counts', if(h17 != 0, 1d, 0d), coalesce(h17, 0d))) AS h17,
    sum(if(:measure = 'counts', if(h18 != 0, 1d, 0d), coalesce(h18, 0d))) AS h18,
    sum(if(:measure = 'counts', if(h19 != 0, 1d, 0d), coalesce(h19, 0d))) AS h19,
    sum(if(:measure = 'counts', if(h20 != 0, 1d, 0d), coalesce(h20, 0d))) AS h20,
    sum(if(:measure = 'counts', if(h21 != 0, 1d, 0d), coalesce(h21, 0d))) AS h21,
    sum(if(:measure = 'counts', if(h22 != 0, 1d, 0d), coalesce(h22, 0d))) AS h22,
    sum(if(:measure = 'counts', if(h23 != 0, 1d, 0d), coalesce(h23, 0d))) AS h23
FROM {facts}
WHERE start_date_et IS NOT NULL
GROUP BY date_et
