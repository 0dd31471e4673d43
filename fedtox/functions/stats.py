"""Statistical column expressions evaluated on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function I_x(a, b), via Apache Commons Math."""
    return F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t: ``I_{df/(df+t^2)}(df/2, 1/2)``."""
    x = df / (df + t * t)
    return F.when(t.isNull() | df.isNull(), F.lit(None).cast("double")).otherwise(
        regularized_beta(x, df / 2.0, F.lit(0.5))
    )
