"""Data quality checks for unenforced warehouse constraints, and audits of the cleaning step."""
