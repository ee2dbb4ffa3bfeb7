"""Platform monitoring reports: data quality, drift, completeness and workflow runs."""
