"""Writers: topic, lake, catalog tables and delimited exports."""
