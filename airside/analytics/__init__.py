"""Reports on seats, passengers, traffic, the fleet and the route network."""
