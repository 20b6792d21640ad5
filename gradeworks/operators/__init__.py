"""DataFrame -> DataFrame operators for the warehouse and service domains."""
