"""Writers: the batch-publishing warehouse, staging tables and JDBC."""
