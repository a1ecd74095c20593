"""Analyses that explain the KPIs. They read extracts via the Silver layer and write no tables."""
