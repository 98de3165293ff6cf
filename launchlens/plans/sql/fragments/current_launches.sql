-- Current launch rows: per id the latest delivery, exact repeats once; ids with two different rows at
-- their latest delivery time are left out.
cur AS (
    SELECT * EXCLUDE (_rn, _versions)
    FROM (
        SELECT d.*,
               row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS _rn,
               count(*) OVER (PARTITION BY id, received_at) AS _versions
        FROM (SELECT DISTINCT * FROM launch_records) d
    )
    WHERE _rn = 1 AND _versions = 1
)
