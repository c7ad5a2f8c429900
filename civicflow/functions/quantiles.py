"""Column expressions for sketch-based quantiles of hundredths of an hour.

Resolution hours are aggregated as integer hundredths, so a quantile read
from a sketch converts back to ``decimal(10,2)`` hours exactly.  Exact
quantiles are computed by the ``operators.group_quantiles`` operator.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from civicflow.functions.times import hundredths_to_hours

# Size parameter of the KLL sketches used by the approximate summaries: rank
# error about 0.01% of n in practice, well inside a 0.1% bound; groups of
# fewer values than this are kept exactly.
DEFAULT_SKETCH_K = 4096


def sketch_hours(sketch: Column, values: Column, fraction: float) -> Column:
    """Hours at ``fraction`` of a merged KLL sketch of hundredths; null when it saw no value."""
    return F.when(values > 0, hundredths_to_hours(
        F.kll_sketch_get_quantile_bigint(sketch, F.lit(fraction))))
