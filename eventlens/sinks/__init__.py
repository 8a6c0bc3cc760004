"""Writers: idempotent batch tables, text reports, topics and key-value stores."""
