"""Jobs over a folder of tables: each function takes (spark, data_dir), reads
the tables it needs with their declared schemas and returns the result plan.
Jobs with side outputs take output folders as well."""
