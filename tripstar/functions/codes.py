"""Code -> label lookups over fixed label maps."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def code_label(code: Column | str, labels: dict[int, str], key_type: DataType | str) -> Column:
    """Label of ``code`` in ``labels``; an unknown code gives null.

    Map keys are cast to the code's type, so a raw double code 1.0 finds
    label 1 while 1.5 finds nothing.
    """
    code = F.col(code) if isinstance(code, str) else code
    pairs = chain.from_iterable((F.lit(k).cast(key_type), F.lit(v)) for k, v in labels.items())
    return F.try_element_at(F.create_map(*pairs), code)
