"""Table schemas, landing readers, sinks and catalog loads."""
