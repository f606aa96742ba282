"""auditlake: PostgreSQL audit-log loading and audit reports on Spark."""
