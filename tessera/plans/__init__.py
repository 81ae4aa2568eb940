"""Jobs: operators wired to the landed tables, one function of (spark, base) per job."""
