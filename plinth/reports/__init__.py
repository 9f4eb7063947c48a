"""Read-only datasets for dashboards and for the finance and collections teams."""
