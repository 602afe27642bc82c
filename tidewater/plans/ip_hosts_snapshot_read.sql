-- Every stored IP host row, repeats kept.
SELECT ip_address, hostname, spi, network, region FROM ip_hosts
