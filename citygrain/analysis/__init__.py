"""Reports on data quality, joinability, demand, geography and tourism."""
