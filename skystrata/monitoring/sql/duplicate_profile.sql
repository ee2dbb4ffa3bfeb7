SELECT
    copies,
    count(*) AS flights,
    count(*) * (copies - 1) AS surplus_rows,
    count(*) FILTER (contents > 1) AS changed_flights
FROM (SELECT count(*) AS copies, count(DISTINCT content) AS contents FROM bronze_versions GROUP BY flight)
GROUP BY copies
