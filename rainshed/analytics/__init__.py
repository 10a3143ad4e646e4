"""Reports, dashboard queries and data-quality checks on the Silver tables and the star schema."""
