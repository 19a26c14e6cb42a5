-- The constants of EPSG:2272: eccentricity, cone constant, scale and the apex of the cone in feet.
SELECT sqrt(2 / 298.257222101e0 - 1 / 298.257222101e0 ^ 2) AS e, 0.6487931516193333e0 AS n,
       40473646.69929528e0 AS k, 1968500e0 AS apex_x, 24984181.5212514e0 AS apex_y
