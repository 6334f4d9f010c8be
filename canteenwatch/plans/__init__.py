"""Business plans: dimensions, the three KPI domains, dashboards and data-quality reports."""
