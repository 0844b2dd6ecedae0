"""Reports and dashboard metrics.

Reports that take ``approaches`` expect one row per key, from ``Warehouse.current``, a current-state table,
or ``get_current_rows`` applied to any history. Reports that take ``history`` expect all versions.
"""
