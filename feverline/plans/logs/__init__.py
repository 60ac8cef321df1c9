"""Daily totals, audits and candidate signals derived from raw hourly page-count logs."""
