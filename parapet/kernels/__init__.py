"""NumPy kernels that process a single Arrow batch, for the few operations with no Spark built-in.

Points are represented as complex numbers, ``x + y*1j``. Kernels do not match rows: joins,
grouping and ranking are done by Spark in ``parapet.operators``.
"""
