"""Materialize expensive intermediate results."""

from pyspark.sql import DataFrame

from churnforge.runtime.scratch import materialize
from churnforge.runtime.session import session_defaults

_WRITE_CONF = {
    # Without this, shuffle files stay on executor disks until garbage collection triggers their cleanup, so a
    # multi-step job needs disk space for all of them at once.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch has several copies in memory, in the JVM and in Python, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame with defaults that reduce disk and memory use. Session settings take precedence.

    Staging an aggregate before a join also helps with skew: both sides of the join become plain shuffles,
    which adaptive query execution can split on a hot key.
    """
    with session_defaults(df.sparkSession, _WRITE_CONF):
        return materialize(df, label)
