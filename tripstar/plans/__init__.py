"""Plans: reports and the jobs that load, check and lay out the warehouse."""
