"""Reports covering demand, routes, the fleet, the station network and data quality."""
