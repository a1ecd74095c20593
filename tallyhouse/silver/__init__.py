"""Silver layer: standardised tables in which anomalies are flagged and corrected, never deleted."""
