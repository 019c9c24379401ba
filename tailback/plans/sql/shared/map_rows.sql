-- The map with its mileposts as numbers and as whole thousandths of a mile.
WITH numbers AS (
    SELECT
        * EXCLUDE (ctl_beg, ctl_end),
        if(regexp_full_match(COLUMNS('ctl_.*'), ' *[+-]?(\d+\.?\d*|\.\d+) *'),
           COLUMNS('ctl_.*'), NULL)
    FROM segment_map
)
SELECT
    * REPLACE (ctl_beg::DOUBLE AS ctl_beg, ctl_end::DOUBLE AS ctl_end),
    round(ctl_beg::DECIMAL(30, 12) * 1000)::BIGINT AS beg_tick,
    round(ctl_end::DECIMAL(30, 12) * 1000)::BIGINT AS end_tick
FROM numbers
