WITH facts AS (FROM wide_facts), $hourly, $summary, $matrix
SELECT
    date_et,
    counts[0 + 1] AS h0, counts[1 + 1] AS h1, counts[2 + 1] AS h2, counts[3 + 1] AS h3,
    counts[4 + 1] AS h4, counts[5 + 1] AS h5, counts[6 + 1] AS h6, counts[7 + 1] AS h7,
    counts[8 + 1] AS h8, counts[9 + 1] AS h9, counts[10 + 1] AS h10, counts[11 + 1] AS h11,
    counts[12 + 1] AS h12, counts[13 + 1] AS h13, counts[14 + 1] AS h14, counts[15 + 1] AS h15,
    counts[16 + 1] AS h16, counts[17 + 1] AS h17, counts[18 + 1] AS h18, counts[19 + 1] AS h19,
    counts[20 + 1] AS h20, counts[21 + 1] AS h21, counts[22 + 1] AS h22, counts[23 + 1] AS h23
FROM matrix
