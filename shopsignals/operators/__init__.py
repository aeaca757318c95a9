"""DataFrame -> DataFrame building blocks of the clickstream jobs."""
