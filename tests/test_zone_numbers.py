"""Zone keys as numbers: signs and zeros are read, anything else stops the job."""

import pytest

from fleetzones.operators.zones import zone_number


def test_signs_and_leading_zeros(spark):
    keys = spark.createDataFrame([("007",), ("-7",), ("+7",), ("9223372036854775807",)], "bh string")
    assert [r[0] for r in keys.select(zone_number("bh")).collect()] == [7, -7, 7, 9223372036854775807]


@pytest.mark.parametrize("key", ["7a", "", " 7", "7\n", "12345678901234567890", None])
def test_other_keys_fail(spark, key):
    with pytest.raises(Exception, match="zone key is not an integer"):
        spark.createDataFrame([(key,)], "bh string").select(zone_number("bh")).collect()
