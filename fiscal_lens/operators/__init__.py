"""DataFrame -> DataFrame building blocks of the cost-table jobs."""
