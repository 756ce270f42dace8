"""Change history derived from successive snapshots in the load table."""
