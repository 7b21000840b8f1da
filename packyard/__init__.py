"""PySpark jobs for a timber trader's purchasing and stock analytics."""
