-- Monthly igpm levels and the December 2021 base level.
igpm AS (
    SELECT month, min(value) AS value FROM price_index WHERE index_name = 'igpm' GROUP BY month
),
igpm_base AS (
    SELECT value AS base FROM igpm WHERE month = DATE '2021-12-01'
)
