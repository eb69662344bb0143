"""Column expressions and format constants shared by the jobs."""
