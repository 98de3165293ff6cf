-- uses: locations
-- Inverse transverse Mercator (Kruger series, fourth order) on GRS80, UTM zone 23 south.
SELECT x, y, degrees(radians(-45) + atan2((exp(etap) - exp(-etap)) / 2, cos(xip))) AS lon,
       degrees(chi + d1 * sin(2 * chi) + d2 * sin(4 * chi) + d3 * sin(6 * chi) + d4 * sin(8 * chi)) AS lat
FROM (
    SELECT *, asin(sin(xip) / ((exp(etap) + exp(-etap)) / 2)) AS chi
    FROM (
        SELECT *,
            xi - b1 * sin(2 * xi) * (exp(2 * eta) + exp(-2 * eta)) / 2 - b2 * sin(4 * xi) * (exp(4 * eta) + exp(-4 * eta)) / 2
               - b3 * sin(6 * xi) * (exp(6 * eta) + exp(-6 * eta)) / 2 - b4 * sin(8 * xi) * (exp(8 * eta) + exp(-8 * eta)) / 2 AS xip,
            eta - b1 * cos(2 * xi) * (exp(2 * eta) - exp(-2 * eta)) / 2 - b2 * cos(4 * xi) * (exp(4 * eta) - exp(-4 * eta)) / 2
               - b3 * cos(6 * xi) * (exp(6 * eta) - exp(-6 * eta)) / 2 - b4 * cos(8 * xi) * (exp(8 * eta) - exp(-8 * eta)) / 2 AS etap
        FROM (
            SELECT l.x, l.y, (l.y - 10000000) / (0.9996 * k.a) AS xi, (l.x - 500000) / (0.9996 * k.a) AS eta, k.*
            FROM loc l, (
                SELECT 6378137.0 / (1 + n) * (1 + n * n / 4 + n * n * n * n / 64) AS a,
                       n / 2 - 2 * n * n / 3 + 37 * n * n * n / 96 - n * n * n * n / 360 AS b1,
                       n * n / 48 + n * n * n / 15 - 437 * n * n * n * n / 1440 AS b2,
                       17 * n * n * n / 480 - 37 * n * n * n * n / 840 AS b3,
                       4397 * n * n * n * n / 161280 AS b4,
                       2 * n - 2 * n * n / 3 - 2 * n * n * n + 116 * n * n * n * n / 45 AS d1,
                       7 * n * n / 3 - 8 * n * n * n / 5 - 227 * n * n * n * n / 45 AS d2,
                       56 * n * n * n / 15 - 136 * n * n * n * n / 35 AS d3,
                       4279 * n * n * n * n / 630 AS d4
                FROM (SELECT (1 / 298.257222101) / (2 - 1 / 298.257222101) AS n)
            ) k
        )
    )
)
