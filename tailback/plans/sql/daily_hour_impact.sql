WITH facts AS (FROM wide_facts), $hourly, $summary, $matrix
SELECT
    date_et,
    impacts[0 + 1] AS h0, impacts[1 + 1] AS h1, impacts[2 + 1] AS h2, impacts[3 + 1] AS h3,
    impacts[4 + 1] AS h4, impacts[5 + 1] AS h5, impacts[6 + 1] AS h6, impacts[7 + 1] AS h7,
    impacts[8 + 1] AS h8, impacts[9 + 1] AS h9, impacts[10 + 1] AS h10, impacts[11 + 1] AS h11,
    impacts[12 + 1] AS h12, impacts[13 + 1] AS h13, impacts[14 + 1] AS h14,
    impacts[15 + 1] AS h15, impacts[16 + 1] AS h16, impacts[17 + 1] AS h17,
    impacts[18 + 1] AS h18, impacts[19 + 1] AS h19, impacts[20 + 1] AS h20,
    impacts[21 + 1] AS h21, impacts[22 + 1] AS h22, impacts[23 + 1] AS h23
FROM matrix
