"""Edge case tests for column functions."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DecimalType

from keymend.functions import binary, numbers, text
from tests.support import settings

NON_BMP_CHAR = "\U0001d538"


def test_total_ignores_nulls_and_strict_sum_propagates_them(table):
    df = table("amount decimal(19,5)", [(Decimal(5),), (None,)])
    assert tuple(
        df.agg(numbers.total("amount"), numbers.strict_sum("amount")).first()
    ) == (5, None)


def test_overflow_fails_without_ansi_mode(spark, table):
    df = table("amount decimal(29,5)", [(Decimal(10**14),)])
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(PySparkException, match="overflows decimal"):
            df.select(numbers.cast_or_fail("amount", DecimalType(19, 5))).collect()
