"""Plans: the warehouse composed from operators, the job entry points and the nightly run."""
