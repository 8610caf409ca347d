"""DataFrame-to-DataFrame transformations, independent of storage location.

Layers: ``cleaning``, ``customers``, ``sales``, ``products``.
Reports: ``retention``, ``returns``, ``baskets``, ``sessions``, ``segment_reports``, ``changes``.
Quality: ``audit``, ``profiling``, ``reconciliation``, ``uploads``, ``deliveries``.
Building blocks for large tables and groups: ``rows``, ``lookup``, ``running``, ``quantiles``,
``components``, ``periods``, ``sketches``.

Arguments named ``silver`` hold cleaned lines. Those named ``sales`` may still contain duplicates.
"""
