-- 24 rows for each row of "facts".
SELECT *, start_date_et::DATE AS date_et, unnest(range(24))::INT AS hour, unnest([
    h0, h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19,
    h20, h21, h22, h23]) AS cell
FROM facts
