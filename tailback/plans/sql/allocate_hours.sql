WITH clocked AS (FROM wide_facts), $allocated
SELECT
    id,
    cells[0 + 1] AS h0, cells[1 + 1] AS h1, cells[2 + 1] AS h2, cells[3 + 1] AS h3,
    cells[4 + 1] AS h4, cells[5 + 1] AS h5, cells[6 + 1] AS h6, cells[7 + 1] AS h7,
    cells[8 + 1] AS h8, cells[9 + 1] AS h9, cells[10 + 1] AS h10, cells[11 + 1] AS h11,
    cells[12 + 1] AS h12, cells[13 + 1] AS h13, cells[14 + 1] AS h14, cells[15 + 1] AS h15,
    cells[16 + 1] AS h16, cells[17 + 1] AS h17, cells[18 + 1] AS h18, cells[19 + 1] AS h19,
    cells[20 + 1] AS h20, cells[21 + 1] AS h21, cells[22 + 1] AS h22, cells[23 + 1] AS h23
FROM allocated
