-- uses: described_listings
WITH terms AS (
    SELECT *, sqrt(2 / 298.257222101e0 - 1 / 298.257222101e0 ^ 2) AS e,
           [radians(angle) FOR angle IN [41.0333333333333e0, 40.6666666666667e0, 40.1666666666667e0, latitude]] AS phi
    FROM described_listings
    WHERE in_box
), cone AS (
    SELECT *, [cos(p) / sqrt(1 - (e * sin(p)) ^ 2) FOR p IN phi] AS m,
           [tan(pi() / 4 - p / 2) / ((1 - e * sin(p)) / (1 + e * sin(p))) ^ (e / 2) FOR p IN phi] AS t
    FROM terms
), scaled AS (
    SELECT *, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, 6378137 / 0.304800609601219e0 * m[1] / (n * t[1] ^ n) AS f
    FROM cone
)
SELECT source_table, row_no,
       984250 + f * t[4] ^ n * sin(n * radians(longitude + 74)) AS x,
       f * t[3] ^ n - f * t[4] ^ n * cos(n * radians(longitude + 74)) AS y
FROM scaled
