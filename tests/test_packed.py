"""Packed text takes less room and comes back as it was."""

from pyspark.sql import functions as F

from tokenledger.functions import with_packed, with_unpacked

# Made-up addresses: usual ones, and text that only looks like one.
TEXTS = ["0x" + "ab" * 20, "0x" + "AB" * 20, "0x" + "aB" * 20, "0xabc", "0x", "0xzz", "0X00", "ab" * 21, "", " ", "w1", "\x01\xab", "é0x", None]


def test_packed_text_comes_back(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, account string")
    packed = with_packed(df, "account")
    assert packed.select("account").distinct().count() == len(TEXTS)
    assert [row.account for row in with_unpacked(packed, "account").orderBy("id").collect()] == TEXTS
    assert packed.where("id = 0").select(F.length("account")).first()[0] == 21
