"""Production and compliance reports: job yields and material traceability across jobs."""
