"""All analyses by name, for tests."""

from martlens.plans import basket, checks, customers, delivery, marketing, products, profiling, publish, reviews, sales, sketches, stock
from martlens.streaming import jobs

ANALYSES = {fn.__name__: fn for fn in (publish.sales_mart_build, publish.customer_mart_build, publish.sales_cube_build)}
for module in (sales, customers, products, delivery, reviews, profiling, checks, basket, sketches, marketing, stock, jobs):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__wrapped__", None) is not None and fn.__module__ == module.__name__:
            ANALYSES[name] = fn
