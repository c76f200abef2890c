"""martlens: marketplace warehouse analytics on Spark DataFrames.

Every analysis is a plain function over a :class:`~martlens.sources.warehouse.Warehouse`
(a set of lazily loaded DataFrames) and returns a DataFrame; nothing is collected to the
driver except small, bounded control values (a handful of cut points, a convergence count).
"""

from martlens.sources.warehouse import Warehouse, load_warehouse

__all__ = ["Warehouse", "load_warehouse"]
