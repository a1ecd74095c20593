"""Data marts: KPI views over Gold, labelled by certainty level. Dashboards read only this layer.

Rates are published as a numerator and a denominator so that dashboards can re-aggregate them.
Estimated and confirmed values are always kept in separate columns.
"""
