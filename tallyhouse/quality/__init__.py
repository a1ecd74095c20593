"""Data quality reports and checks for Silver, Gold and the marts."""
