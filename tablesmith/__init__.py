"""tablesmith: composable Spark operators for preparing and validating tables.

Every operator is a plain function ``op(df, ...) -> DataFrame`` built from native
Spark expressions, so Catalyst can push filters, prune columns and fuse steps.
Operators can be called directly, chained with ``DataFrame.transform`` or run
from a declarative JSON spec (see :mod:`tablesmith.plans.pipeline`).

Importing the package has no side effects: no session is started and nothing
is registered until a caller asks for it.
"""

__version__ = "0.1.0"
