"""Bronze, silver and gold data jobs for an online shop, built on plain PySpark."""
