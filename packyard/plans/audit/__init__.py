"""Reports that trace a pack's status back to the audit log and its raw fields."""
