-- uses: development_rows
, observed AS (
    SELECT ano, zoneamento_grupo AS g, ln(preco_m2_deflacionado) AS y, ln(area_util / n_unidades) AS a, vagas / n_unidades AS s
    FROM dev_zone
    WHERE ano >= 2009 AND n_unidades <> 0 AND area_util / n_unidades > 0 AND preco_m2_deflacionado > 0
      AND isfinite(preco_m2_deflacionado) AND isfinite(area_util / n_unidades) AND isfinite(vagas / n_unidades)
),
centred AS (
    SELECT y - avg(y) OVER w AS y, a - avg(a) OVER w AS a, s - avg(s) OVER w AS s
    FROM observed WINDOW w AS (PARTITION BY ano, g)
),
fitted AS (
    SELECT count(*) AS n, count(*) - 2 - (SELECT count(*) FROM (SELECT DISTINCT ano, g FROM observed)) AS df,
           sum(a * a) AS aa, sum(s * s) AS ss, sum(a * s) AS as_, sum(a * y) AS ay, sum(s * y) AS sy
    FROM centred
),
slopes AS (
    SELECT *, (ss * ay - as_ * sy) / (aa * ss - as_ * as_) AS b1, (aa * sy - as_ * ay) / (aa * ss - as_ * as_) AS b2
    FROM fitted
),
errors AS (SELECT s.*, (SELECT sum((y - b1 * a - b2 * s) ** 2) FROM centred) / df AS variance FROM slopes s)
SELECT 'ln_area' AS term, b1 AS coefficient, sqrt(variance * ss / (aa * ss - as_ * as_)) AS std_error, n FROM errors
UNION ALL
SELECT 'spaces_per_unit', b2, sqrt(variance * aa / (aa * ss - as_ * as_)), n FROM errors
