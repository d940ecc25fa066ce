"""DataFrame -> DataFrame operators that make up the warehouse's data products."""
