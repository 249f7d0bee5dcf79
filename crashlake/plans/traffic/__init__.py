"""Traffic data and its joins to accidents: city sensors, road sections and the national feed."""
