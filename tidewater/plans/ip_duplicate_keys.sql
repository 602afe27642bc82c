-- Addresses held by more than one IP host row.
SELECT ip_address, count(*) AS host_rows,
       count(DISTINCT (ip_address, hostname, spi, network, region)) AS distinct_rows,
       count(DISTINCT hostname) AS hostnames
FROM ip_hosts WHERE ip_address IS NOT NULL
GROUP BY ip_address HAVING count(*) > 1
