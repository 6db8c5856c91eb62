"""Jobs composed from the operators: cleaning, the star schema, reports and the full refresh."""
