"""Name a value inside an expression and use it several times.

A column that is used several times in one expression is substituted, and so
computed, each time.  For costly values (the tokens of a body, the parts of a
URL) :func:`let` binds the value to a lambda variable, so one evaluation of the
expression computes it once.  A filter and a projection that both hold the
expression still evaluate it separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once in each evaluation."""
    return F.get(F.transform(F.array(value), body), 0)
