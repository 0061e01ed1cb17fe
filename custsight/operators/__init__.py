"""DataFrame -> DataFrame operators for customer analytics."""
