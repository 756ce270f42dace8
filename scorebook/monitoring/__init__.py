"""Health and data quality monitoring for the feed and the load table."""
